"""Queries that validate and compare taxonomies, cuts and split plans."""

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import QIDS
from throng.operators.node_tables import (
    diff_nodes,
    label_counts,
    node_paths,
    replay_splits,
    validate_cuts,
)
from throng.queries.office import TableCatalog
from throng.sources.documents import (
    flatten_documents,
    read_documents,
    validate_documents,
)

NEXT_EDITION = "revised"


def taxonomy_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status and tree sizes of each taxonomy document."""
    return validate_documents(TableCatalog(spark, folder).table("taxonomy_docs"))


def taxonomy_edges(spark: SparkSession, documents_folder: str) -> DataFrame:
    """Return the edge table, with sibling order, for all valid documents in a folder of JSON files."""
    nodes_df = flatten_documents(read_documents(spark, documents_folder))
    return nodes_df.select("taxonomy", "attribute", "node", "parent_node", "ordinal")


def taxonomy_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path from the root to each node in every valid document."""
    return node_paths(
        flatten_documents(TableCatalog(spark, folder).table("taxonomy_docs"))
    )


def taxonomy_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels added, removed or moved in the next edition, with their census row counts."""
    catalog = TableCatalog(spark, folder)
    return diff_nodes(
        catalog.nodes(), catalog.nodes(NEXT_EDITION), label_counts(catalog.census, QIDS)
    )


def cut_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Check each stored cut for gaps, overlaps and unknown nodes, and count the affected census rows."""
    catalog = TableCatalog(spark, folder)
    return validate_cuts(
        catalog.table("cut_nodes"),
        catalog.nodes(),
        label_counts(catalog.census, QIDS),
        QIDS,
    )


def specialize_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each manually defined split plan and return the resulting cut and node labels."""
    catalog = TableCatalog(spark, folder)
    return replay_splits(catalog.table("split_plans"), catalog.nodes(), QIDS)
