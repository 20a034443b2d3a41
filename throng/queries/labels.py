"""Row-level queries that match census values to the taxonomy and generalize them."""

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import INCOME, QIDS
from throng.jobs.publish import quarantine_incomplete_rows
from throng.operators.generalize import (
    generalize,
    generalize_to_level,
    generalize_to_levels,
)
from throng.queries.office import ROLE_COLUMNS, TableCatalog
from throng.toolkit.folders import new_scratch_path


def generalize_by_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quasi-identifier's label under the standard cut alongside its raw value."""
    catalog = TableCatalog(spark, folder)
    return generalize(
        catalog.census.select("record_id", *ROLE_COLUMNS), catalog.cut("standard")
    )


def generalize_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Generalize each quasi-identifier to its ancestor two levels below the root."""
    catalog = TableCatalog(spark, folder)
    return generalize_to_level(
        catalog.census.select("record_id", *QIDS), catalog.taxonomy, 2
    ).drop(*QIDS)


def subtree_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up `workclass` at three levels of the `Employed` subtree. Values outside the subtree map to null."""
    catalog = TableCatalog(spark, folder)
    employed_subtree = catalog.taxonomy.branch("workclass", "Employed")
    levels = {f"level_{level}": level for level in range(3)}
    return generalize_to_levels(
        catalog.census.select("record_id", "workclass"), employed_subtree, levels
    )


def suppress_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows eligible for release as stored, and write incomplete rows to a quarantine table."""
    catalog = TableCatalog(spark, folder)
    df = catalog.census.select("record_id", *ROLE_COLUMNS)
    return quarantine_incomplete_rows(
        df, catalog.taxonomy, INCOME, new_scratch_path(spark, "suppressed")
    ).rows
