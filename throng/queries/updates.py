"""Queries that show how inserts, updates and deletes affect the census and its releases."""

from functools import partial
from secrets import randbits

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import INCOME
from throng.jobs.maintenance import FrequencyStore, write_merged
from throng.jobs.outputs import write_table
from throng.jobs.republish import republish
from throng.operators.changes import RECORD_ID, group_turnover
from throng.plans.anonymize import ProfileCounts, specialize
from throng.plans.criteria import KAnonymity
from throng.queries.office import ROLE_COLUMNS, K, TableCatalog
from throng.toolkit.execution import run_concurrently
from throng.toolkit.folders import new_scratch_path
from throng.toolkit.spread import SkewPartitioner


def merge_census_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all changes into the census and return one row per remaining record."""
    catalog = TableCatalog(spark, folder)
    return write_merged(
        catalog.census,
        catalog.table("census_changes"),
        ROLE_COLUMNS,
        new_scratch_path(spark, "merged"),
    )


def frequency_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the census changes to the stored frequency table and return the updated counts."""
    catalog = TableCatalog(spark, folder)
    store = FrequencyStore(
        catalog.census, ROLE_COLUMNS, new_scratch_path(spark, "frequencies")
    )
    store.apply(catalog.table("census_changes"))
    return store.counts()


def release_check_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each group under the fine cut still satisfies k-anonymity after the changes."""
    catalog = TableCatalog(spark, folder)
    return group_turnover(
        catalog.census, catalog.table("census_changes"), catalog.cut("fine"), INCOME, K
    )


def republish_after_changes(
    spark: SparkSession, folder: str, seed: int | None = None
) -> DataFrame:
    """Return a second release's groups, with counts of rows retained, removed and added since the first.

    Both releases are written. Each of the three counts is either 0 or at least k. Anyone who knows `seed`
    can identify the rows suppressed to mask the changes, so the caller must keep it secret. If it is
    omitted, a random seed is generated and not stored.
    """
    catalog = TableCatalog(spark, folder)
    records = catalog.matched_rows().distinct(
        RECORD_ID, SkewPartitioner.of(catalog.census, [RECORD_ID])
    )
    initial = specialize(ProfileCounts.of(records, INCOME), KAnonymity(K))
    updated = republish(
        initial,
        catalog.census,
        catalog.table("census_changes"),
        randbits(63) if seed is None else seed,
    )
    output_path = new_scratch_path(spark, "republished")
    releases = {"first": initial.release(), "second": updated.release}
    run_concurrently(
        spark,
        [
            partial(write_table, df, f"{output_path}/{name}")
            for name, df in releases.items()
        ],
    )
    return updated.groups.where("row_count > 0")
