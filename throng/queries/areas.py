"""Queries on the geographic hierarchy, a taxonomy that grows with the census."""

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import INCOME
from throng.jobs.publish import publish_jointly
from throng.operators.hierarchy import (
    ancestors_at,
    anonymize_column,
    describe_nodes,
    score_nodes,
)
from throng.plans.joint import specialize_jointly
from throng.queries.office import K, TableCatalog
from throng.toolkit.folders import new_scratch_path


def area_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's path from its province, flagging orphans and cycles."""
    return describe_nodes(_edges(TableCatalog(spark, folder))).withColumnRenamed(
        "node_id", "area_id"
    )


def area_generalize_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Generalize each census row's home area to its ancestor two levels below the province."""
    catalog = TableCatalog(spark, folder)
    generalized = ancestors_at(
        catalog.census.select("record_id", "area_id"),
        "area_id",
        _edges(catalog),
        level=2,
    )
    return generalized.selectExpr("record_id", "ancestor_id AS area_id_generalized")


def area_split_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the split score of each non-leaf area."""
    catalog = TableCatalog(spark, folder)
    scores = score_nodes(catalog.census, "area_id", INCOME, _edges(catalog))
    return scores.selectExpr(
        "node_id AS area_id", "row_count", "info_gain", "anonymity_loss", "score"
    )


def area_anonymize(spark: SparkSession, folder: str) -> DataFrame:
    """Generalize each census row's home area to the most specific area that satisfies k-anonymity."""
    catalog = TableCatalog(spark, folder)
    anonymized = anonymize_column(
        catalog.census.select("record_id", "area_id"), "area_id", _edges(catalog), K
    )
    return anonymized.selectExpr(
        "record_id", "published_id AS published_area_id", "group_size"
    )


def anonymize_with_area(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a release by group and income, with the home area as a ninth quasi-identifier."""
    catalog = TableCatalog(spark, folder)
    result = specialize_jointly(
        catalog.census, catalog.taxonomy, INCOME, "area_id", _edges(catalog), K
    )
    return publish_jointly(
        result, INCOME, "published_area_id", new_scratch_path(spark, "with-area")
    ).rows


def _edges(catalog: TableCatalog) -> DataFrame:
    return catalog.table("areas").selectExpr("area_id AS node_id", "parent_id")
