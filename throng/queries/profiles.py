"""Data profiling queries for the census before anonymization."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import INCOME, LAYOUT, QIDS, find_rule_violations
from throng.operators import frequency, profiling, sketches
from throng.queries.office import ROLE_COLUMNS, TableCatalog

# Midpoint between the mandatory reporting threshold for a profile (0.2%) and the noise threshold (0.1%).
MIN_FREQUENT_SHARE = 0.0015


def frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct combination of raw quasi-identifiers and income with a row count and row ID."""
    roles_df = frequency.select_role_columns(
        TableCatalog(spark, folder).census, QIDS, INCOME
    )
    return frequency.with_row_id(frequency.frequency_table(roles_df, ROLE_COLUMNS))


def measure_k_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the k-anonymity of the raw census."""
    return frequency.measure_k(
        TableCatalog(spark, folder).census, QIDS, required=[INCOME]
    )


def census_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count, distinct count, range and most frequent value of each census column."""
    return profiling.profile_columns(TableCatalog(spark, folder).census, LAYOUT.names)


def census_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find records that violate a range check or cross-column validation rule."""
    catalog = TableCatalog(spark, folder)
    return find_rule_violations(catalog.census, catalog.codebook(), "record_id")


def unmatched_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return values with no taxonomy match and the number of rows that fixing each would recover."""
    return profiling.unmatched_values(TableCatalog(spark, folder).matched_rows())


def approx_distinct_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts for every subset of two, nine or all ten identifying columns."""
    columns = (*QIDS, "age", "area_id")
    column_sets = [
        subset
        for size in (2, len(columns) - 1, len(columns))
        for subset in combinations(columns, size)
    ]
    return sketches.distinct_combinations(
        TableCatalog(spark, folder).census, column_sets
    )


def approx_frequent_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent quasi-identifier combinations, which cause data skew in aggregations."""
    catalog = TableCatalog(spark, folder)
    return sketches.frequent_profiles(
        catalog.census, catalog.taxonomy, INCOME, MIN_FREQUENT_SHARE
    )


def approx_numeric_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate deciles of the numeric columns as a starting point for binning."""
    columns = ("age", "fnlwgt", "capital_gain", "capital_loss", "hours_per_week")
    return sketches.numeric_quantiles(
        TableCatalog(spark, folder).census, columns, range(10, 100, 10)
    )
