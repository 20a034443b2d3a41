"""Queries for taxonomies learned from the census instead of written by hand."""

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import INCOME
from throng.learning.clustering import learned_taxonomy, merge_leaves
from throng.learning.intervals import learn_intervals
from throng.plans.anonymize import anonymize
from throng.plans.comparison import compare
from throng.queries.office import K, TableCatalog

INTERVAL_COLUMNS = ("age", "capital_gain", "capital_loss", "hours_per_week")
INTERVAL_LEVELS = 3


def learn_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merge order of each quasi-identifier's values, starting with those most similar in income."""
    return merge_leaves(TableCatalog(spark, folder).matched_rows())


def learned_taxonomy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how much information releases retain with learned and hand-written taxonomies at the same k."""
    catalog = TableCatalog(spark, folder)
    taxonomies = {
        "hand_written": catalog.taxonomy,
        "learned": learned_taxonomy(catalog.matched_rows()),
    }
    return compare(
        {
            name: anonymize(catalog.census, taxonomy, INCOME, K)
            for name, taxonomy in taxonomies.items()
        }
    )


def learn_numeric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Learn interval trees for the numeric columns, choosing splits that maximize information gain on income."""
    return learn_intervals(
        TableCatalog(spark, folder).census,
        INTERVAL_COLUMNS,
        INCOME,
        min_rows=K,
        levels=INTERVAL_LEVELS,
    )
