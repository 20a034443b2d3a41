"""Queries that search for a cut under various privacy criteria. They return groups and write no output."""

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import INCOME
from throng.operators.bands import Band
from throng.plans.anonymize import (
    Anonymization,
    ProfileCounts,
    Strategy,
    anonymize,
    sweep_k,
)
from throng.plans.comparison import compare_strategies
from throng.plans.criteria import DistinctUnits, Diversity, KAnonymity, OutlierBudget
from throng.plans.numeric import anonymize_with_intervals
from throng.plans.trace import trace
from throng.queries.office import K, TableCatalog

K_CHOICES = (2, 5, 10, 25, 50, 100, 250, 1_000, 10_000)
OUTLIER_BUDGET = 0.05
MAX_INCOME_SHARE = 0.95
NUMERIC_QIDS = ("age", "hours_per_week", "capital_gain", "capital_loss")
AGE_BANDS = Band.over(
    Band.over(Band(17, 26), Band(27, 39)),
    Band.over(Band(40, 59), Band(60, 90)),
)


def specialization_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cut selected by the search, with the number of complete rows under each node."""
    return _search(spark, folder, KAnonymity(K)).cut_table()


def specialization_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full sequence of splits from roots to leaves, with k after each split."""
    profile_counts = ProfileCounts.of(
        TableCatalog(spark, folder).matched_rows(), INCOME
    )
    return trace(profile_counts.eligible, profile_counts.plan())


def k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much detail is retained for each k in `K_CHOICES`."""
    return sweep_k(
        ProfileCounts.of(TableCatalog(spark, folder).matched_rows(), INCOME), K_CHOICES
    )


def strategy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare search strategies by the anonymity achieved and the income information retained."""
    return compare_strategies(
        ProfileCounts.of(TableCatalog(spark, folder).matched_rows(), INCOME),
        KAnonymity(K),
    )


def anonymize_skip_unsafe_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the groups after specializing until no further split preserves k-anonymity."""
    result = _search(spark, folder, KAnonymity(K), Strategy.SKIP_UNSAFE)
    return result.groups().selectExpr("*", f"{result.splits} AS splits")


def anonymize_with_outlier_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return anonymized groups, allowing limited suppression of rows in undersized groups to retain more detail."""
    result = _search(spark, folder, OutlierBudget(K, OUTLIER_BUDGET))
    outlier_count = result.figures.outlier_rows
    return result.groups().selectExpr(
        "*", f"{result.splits} AS splits", f"{outlier_count}L AS outlier_rows"
    )


def anonymize_diverse(spark: SparkSession, folder: str) -> DataFrame:
    """Return anonymized groups with each income class's share capped at `MAX_INCOME_SHARE`."""
    result = _search(spark, folder, Diversity(K, MAX_INCOME_SHARE))
    return result.groups().selectExpr("*", f"{result.splits} AS splits")


def anonymize_by_household(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of at least k distinct households, since members of one household give each other no anonymity."""
    result = _search(spark, folder, DistinctUnits(K, "household_id"))
    return result.groups().selectExpr(
        "* EXCEPT (row_count, unit_count)", "unit_count AS household_count", "row_count"
    )


def anonymize_with_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return anonymized groups with fixed age bands as a ninth quasi-identifier."""
    catalog = TableCatalog(spark, folder)
    banded_df = catalog.census.selectExpr("*", f"{AGE_BANDS.leaf('age')} AS age_band")
    return anonymize(
        banded_df, catalog.taxonomy + AGE_BANDS.taxonomy("age_band"), INCOME, K
    ).groups()


def anonymize_numeric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return anonymized groups that also include age, hours and capital as intervals chosen by the search."""
    catalog = TableCatalog(spark, folder)
    return anonymize_with_intervals(
        catalog.census, catalog.taxonomy, NUMERIC_QIDS, INCOME, K
    ).groups()


def _search(
    spark: SparkSession,
    folder: str,
    criterion: KAnonymity,
    strategy: Strategy = Strategy.LAST_VALID,
) -> Anonymization:
    catalog = TableCatalog(spark, folder)
    return anonymize(catalog.census, catalog.taxonomy, INCOME, criterion, strategy)
