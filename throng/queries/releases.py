"""Jobs that search for a taxonomy cut and write the anonymized release."""

from pyspark.sql import DataFrame, SparkSession

from throng.datasets import orders
from throng.datasets.census import INCOME, QIDS
from throng.jobs.outputs import write_report, write_table
from throng.jobs.periods import publish_per_period
from throng.jobs.publish import publish, publish_under_cut
from throng.jobs.requests import process_requests
from throng.jobs.resume import resume_search
from throng.plans.anonymize import Strategy, anonymize
from throng.queries.office import K, TableCatalog
from throng.toolkit.folders import new_scratch_path


def anonymize_census_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the k-anonymous census, with generalized labels and income for each retained row."""
    catalog = TableCatalog(spark, folder)
    return publish(
        anonymize(catalog.census, catalog.taxonomy, INCOME, K),
        new_scratch_path(spark, "census"),
    ).rows


def anonymize_lagged_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Run the legacy search, write its cut and return its groups. Used to reproduce earlier releases."""
    catalog = TableCatalog(spark, folder)
    result = anonymize(catalog.census, catalog.taxonomy, INCOME, K, Strategy.LAGGED)
    write_table(result.cut_table(), new_scratch_path(spark, "legacy-cut"))
    return result.groups().selectExpr("*", f"{result.splits} AS cut_step")


def anonymize_resume_from_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the search from the coarse cut and return the resulting groups."""
    catalog = TableCatalog(spark, folder)
    result = resume_search(
        catalog.census,
        catalog.cut("coarse"),
        INCOME,
        K,
        new_scratch_path(spark, "progress"),
    )
    return result.groups().selectExpr("*", f"{result.splits} AS new_splits")


def anonymize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Process all stored release requests and return the outcome of each."""
    catalog = TableCatalog(spark, folder)
    requests_df = catalog.table("release_requests")
    documents_df = catalog.table("taxonomy_docs")
    return process_requests(
        catalog.census,
        requests_df,
        documents_df,
        QIDS,
        [INCOME],
        new_scratch_path(spark, "requests"),
    )


def anonymize_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a separate release for each survey quarter and return the groups."""
    catalog = TableCatalog(spark, folder)
    census_df = catalog.census.selectExpr(
        "*", "trunc(date(surveyed_at), 'quarter') AS quarter_start"
    )
    return publish_per_period(
        census_df,
        "quarter_start",
        catalog.taxonomy,
        INCOME,
        K,
        new_scratch_path(spark, "quarters"),
    )


def anonymize_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per value band within (nation, segment, priority, status) groups of at least k orders."""
    catalog = TableCatalog(spark, folder)
    nations_df = orders.join_nations_with_regions(
        catalog.table("nation"), catalog.table("region")
    )
    taxonomy = orders.build_order_taxonomy(nations_df)
    microdata_df = orders.build_order_microdata(
        catalog.table("orders"), catalog.table("customer"), nations_df
    )
    result = anonymize(microdata_df, taxonomy, orders.VALUE_BAND, K)
    write_report(spark, new_scratch_path(spark, "orders"), result.summary._asdict())
    return result.cells().withColumnRenamed("row_count", "order_count")


def release_without_small_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the census under the standard cut, suppressing groups with fewer than k rows."""
    catalog = TableCatalog(spark, folder)
    return publish_under_cut(
        catalog.census,
        catalog.cut("standard"),
        INCOME,
        K,
        new_scratch_path(spark, "standard"),
    ).rows
