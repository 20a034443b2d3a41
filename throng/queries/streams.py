"""Streaming census queries. Each processes all available input and returns the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from throng.datasets.census import HIGH_INCOME, INCOME
from throng.queries.office import K, TableCatalog
from throng.streaming import adaptive, holding, monitors
from throng.streaming.folder import StreamFolder
from throng.streaming.staging import stage_rows
from throng.toolkit.folders import new_scratch_path

GRACE_DAYS = 7
WINDOW_DAYS = 56


def stream_generalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging table of complete rows generalized to the standard cut."""
    catalog = TableCatalog(spark, folder)
    output = _create_stream_folder(spark, "staging")
    for query in stage_rows(
        catalog.stream("census"),
        catalog.cut("standard"),
        INCOME,
        output,
        keep=["record_id"],
    ):
        query.awaitTermination()
    return output.read_appended("staged")


def stream_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running row count of each group under the fine cut."""
    catalog = TableCatalog(spark, folder)
    output = _create_stream_folder(spark, "group-sizes")
    query = monitors.monitor_group_sizes(
        catalog.stream("census"), catalog.cut("fine"), INCOME, K, HIGH_INCOME, output
    )
    query.awaitTermination()
    return output.versions.read(monitors.METRICS_TABLE).withColumnRenamed(
        "target_rows", "high_income_rows"
    )


def stream_weekly_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the k that a release of each week's interviews would have under the coarse cut."""
    catalog = TableCatalog(spark, folder)
    output = _create_stream_folder(spark, "weekly-k")
    query = monitors.monitor_weekly_k(
        catalog.stream("census"),
        catalog.cut("coarse"),
        INCOME,
        "surveyed_at",
        "received_at",
        GRACE_DAYS,
        output,
    )
    query.awaitTermination()
    return output.versions.read(monitors.METRICS_TABLE)


def stream_split_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the root nodes' split scores by month, showing when the best first split changes."""
    catalog = TableCatalog(spark, folder)
    output = _create_stream_folder(spark, "root-scores")
    query = monitors.monitor_root_scores(
        catalog.stream("census"), catalog.taxonomy, INCOME, "received_at", output
    )
    query.awaitTermination()
    return output.versions.read(monitors.METRICS_TABLE)


def stream_hold_until_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows published under the regional cut, buffering each group until it has k individuals."""
    catalog = TableCatalog(spark, folder)
    output = _create_stream_folder(spark, "held")
    query = holding.hold_until_k(
        catalog.stream("census"),
        catalog.cut("regional"),
        INCOME,
        K,
        "record_id",
        output,
    )
    query.awaitTermination()
    return output.versions.read_all(holding.RELEASE)


def stream_adaptive_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows published within eight weeks of arrival, using a separate cut for each window."""
    catalog = TableCatalog(spark, folder)
    output = _create_stream_folder(spark, "adaptive")
    query = adaptive.release_adaptively(
        catalog.stream("census"),
        catalog.taxonomy,
        INCOME,
        K,
        "received_at",
        WINDOW_DAYS,
        output,
    )
    query.awaitTermination()
    return output.versions.read_all(adaptive.RELEASE_TABLE)


def _create_stream_folder(spark: SparkSession, purpose: str) -> StreamFolder:
    return StreamFolder(spark, new_scratch_path(spark, purpose))
