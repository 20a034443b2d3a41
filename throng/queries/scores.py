"""Queries for the counts and scores used to select splits."""

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import HIGH_INCOME, INCOME, LOW_INCOME, QIDS
from throng.operators import scoring
from throng.operators.node_tables import best_splits
from throng.operators.sketches import sample_table, sampled_gains
from throng.queries.office import SEED, TableCatalog

PREVIEW_FRACTION = 0.1


def node_support(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows under each taxonomy node, in total and by income class."""
    income_classes = {"low_income_rows": LOW_INCOME, "high_income_rows": HIGH_INCOME}
    return scoring.node_support(
        TableCatalog(spark, folder).matched_rows(), income_classes
    )


def split_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by node, child and income for all quasi-identifiers."""
    return scoring.split_statistics(TableCatalog(spark, folder).matched_rows(), INCOME)


def split_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the entropy, information gain, anonymity loss and score of each node's split."""
    return scoring.split_scores(TableCatalog(spark, folder).matched_rows())


def best_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-scoring candidate split for each stored cut."""
    catalog = TableCatalog(spark, folder)
    return best_splits(
        catalog.table("cut_nodes"),
        catalog.nodes(),
        scoring.split_scores(catalog.matched_rows()),
        QIDS,
    )


def approx_split_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each split's information gain from a 10% random sample."""
    catalog = TableCatalog(spark, folder)
    sample = sample_table(
        catalog.census, catalog.path("census"), PREVIEW_FRACTION, SEED
    )
    return sampled_gains(sample, catalog.taxonomy, INCOME)
