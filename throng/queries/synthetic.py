"""Synthetic tables for scale testing, sized relative to the census."""

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import INCOME, LAYOUT, build_record_rules
from throng.operators.fitted import generate_fitted
from throng.operators.synthesis import ROW_NO, generate
from throng.queries.office import SEED, TableCatalog


def synthetic_census(spark: SparkSession, folder: str) -> DataFrame:
    """Generate as many records as the census has, sampled uniformly using only the record rules."""
    catalog = TableCatalog(spark, folder)
    return generate(
        spark, catalog.census.count(), build_record_rules(catalog.codebook()), SEED
    ).select(ROW_NO, *LAYOUT.names)


def expand_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Generate twice the number of complete rows, preserving the census's skew and correlations with income."""
    return generate_fitted(
        TableCatalog(spark, folder).complete_rows(), INCOME, factor=2, seed=SEED
    )
