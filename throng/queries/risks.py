"""Re-identification and disclosure risk audits for the stored cuts."""

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import HIGH_INCOME, INCOME, QIDS
from throng.operators import lattice, risk
from throng.operators.generalize import generalize
from throng.operators.linkage import link_to_records, link_to_release
from throng.operators.microdata import ROWS
from throng.operators.utility import released_groups
from throng.queries.office import REGISTER_QIDS, K, TableCatalog

SIZE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def equivalence_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the equivalence classes and their row counts under the standard cut."""
    catalog = TableCatalog(spark, folder)
    return (
        catalog.complete_rows()
        .under(catalog.cut("standard"))
        .grouped()
        .labelled(f"{ROWS} AS row_count")
    )


def measure_k_by_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Measure k and re-identification risk for every stored cut, including drafts."""
    catalog = TableCatalog(spark, folder)
    return risk.risk_by_cut(catalog.complete_rows(), catalog.cuts(names=None), K)


def approx_group_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate group size quantiles for each approved cut, since k only captures the minimum."""
    catalog = TableCatalog(spark, folder)
    return risk.group_size_quantiles(
        catalog.complete_rows(), catalog.cuts(), SIZE_PERCENTILES
    )


def split_k_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the resulting k for each candidate split of the coarse cut."""
    catalog = TableCatalog(spark, folder)
    return risk.split_impacts(catalog.complete_rows(), catalog.cut("coarse"), K)


def combined_release_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the remaining anonymity if recipients combine the releases of two approved cuts."""
    catalog = TableCatalog(spark, folder)
    return risk.pooled_risk(catalog.complete_rows(), catalog.cuts(), K)


def at_risk_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records in groups with fewer than k rows under the fine cut."""
    catalog = TableCatalog(spark, folder)
    return risk.records_at_risk(
        catalog.complete_rows(), catalog.cut("fine"), K, "record_id"
    )


def group_income_disclosure(spark: SparkSession, folder: str) -> DataFrame:
    """Measure income disclosure risk for each group under the standard cut."""
    catalog = TableCatalog(spark, folder)
    return risk.class_disclosure(catalog.complete_rows(), catalog.cut("standard"))


def k_by_column_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Compute k for every quasi-identifier subset to show which column combinations identify individuals."""
    return lattice.k_by_subset(TableCatalog(spark, folder).complete_rows())


def k_by_depth_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Compute k for each depth combination of the first four quasi-identifiers and flag the finest k-anonymous ones."""
    return lattice.k_by_depths(
        TableCatalog(spark, folder).complete_rows(), QIDS[:4], max_depth=3, k=K
    )


def register_linkage_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Link the public register to the raw census to find who is re-identifiable if only IDs are removed."""
    catalog = TableCatalog(spark, folder)
    register_df = catalog.table("public_register").drop("full_name")
    shared_taxonomy = catalog.taxonomy.select(REGISTER_QIDS)
    return link_to_records(
        register_df,
        catalog.census,
        shared_taxonomy,
        ["area_id", "age"],
        ["record_id", INCOME],
    )


def register_linkage_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and high-income share of the standard release rows matching each register entry."""
    catalog = TableCatalog(spark, folder)
    cut = catalog.cut("standard")
    register_df = generalize(
        catalog.table("public_register"), cut.select(REGISTER_QIDS)
    ).selectExpr("entry_id", *(f"{qid}_generalized AS {qid}" for qid in REGISTER_QIDS))
    linked_df = link_to_release(
        register_df,
        released_groups(catalog.complete_rows(), cut, K, HIGH_INCOME),
        REGISTER_QIDS,
    )
    return linked_df.selectExpr(
        "entry_id", "candidate_rows", "target_share AS high_income_share"
    )
