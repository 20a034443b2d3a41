"""Queries that measure how much data utility the stored cuts preserve."""

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import HIGH_INCOME, INCOME, LOW_INCOME
from throng.learning.bayes import Examples, compare_cuts, predict_held_out
from throng.operators import utility
from throng.queries.office import K, TableCatalog
from throng.taxonomy import Cut

# Every fifth record is held out for testing.
NUM_FOLDS = 5


def information_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return the information loss for each approved cut and quasi-identifier."""
    catalog = TableCatalog(spark, folder)
    return utility.detail_lost(catalog.complete_rows(), catalog.cuts())


def retained_income_information(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well the groups of each approved cut separate the income classes."""
    catalog = TableCatalog(spark, folder)
    return utility.class_information(catalog.complete_rows(), catalog.cuts())


def count_estimate_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return the error in counts by education and occupation when estimated from the standard cut."""
    catalog = TableCatalog(spark, folder)
    return utility.estimate_errors(
        catalog.complete_rows(), catalog.cut("standard"), ["education", "occupation"]
    )


def release_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate the standard release by education, occupation and sex, with all subtotals."""
    catalog = TableCatalog(spark, folder)
    groups_df = utility.released_groups(
        catalog.complete_rows(), catalog.cut("standard"), K, HIGH_INCOME
    )
    crosstab_df = utility.crosstab(groups_df, ["education", "occupation", "sex"])
    return crosstab_df.withColumnRenamed("target_share", "high_income_share")


def income_model_by_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate income classifiers trained under each approved cut and on the raw values."""
    catalog = TableCatalog(spark, folder)
    return compare_cuts(
        _build_examples(catalog), catalog.cuts() | {"raw": Cut.finest(catalog.taxonomy)}
    )


def income_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each held-out record's probability of high income with a model trained under the fine cut."""
    catalog = TableCatalog(spark, folder)
    return predict_held_out(_build_examples(catalog), catalog.cut("fine"))


def _build_examples(catalog: TableCatalog) -> Examples:
    return Examples.of(
        catalog.census,
        catalog.taxonomy,
        INCOME,
        (LOW_INCOME, HIGH_INCOME),
        "record_id",
        NUM_FOLDS,
    )
