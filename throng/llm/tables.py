"""Helpers for intermediate tables in corpus jobs."""

from dataclasses import replace
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from throng.functions.literals import array_lookup, quoted
from throng.toolkit.execution import PRESERVE_PARTITIONING_CONF, using_settings
from throng.toolkit.joins import SizedTable

BYTES_PER_TASK = 16 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# `monotonically_increasing_id` stores the row offset in this many low bits, with the partition ID above them.
_ROW_OFFSET_BITS = 33


def materialize(df: DataFrame, *agg_exprs: str) -> SizedTable:
    """Checkpoint `df` to the shared directory and compute its row count (`rows`) and the aliased SQL `agg_exprs`.

    Upstream shuffle files are cleaned up immediately, so peak disk usage is that of the job's largest step
    rather than the sum of all steps. Small tables are coalesced to reduce the number of read tasks.
    """
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        table = SizedTable.of(df, "count(*) AS rows", *agg_exprs)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(table.size / BYTES_PER_TASK)
    )
    return replace(table, df=table.df.coalesce(num_partitions))


def materialize_partitioned(df: DataFrame) -> SizedTable:
    """Like `materialize`, but preserve partitioning so that joins on the partition keys avoid another shuffle."""
    with using_settings(
        df.sparkSession, PRESERVE_PARTITIONING_CONF | {_SHUFFLE_CLEANUP_CONF: "true"}
    ):
        return SizedTable.of(df, "count(*) AS rows")


def drop_size_estimate(df: DataFrame) -> DataFrame:
    """Drop the size estimate that a materialized `df` inherits from its original query plan.

    Checkpoints retain the estimate, and a join multiplies those of its inputs as arbitrary-precision integers. In
    iterative self-joins, estimates grow to millions of digits and planning uses more memory than the data.
    This runs `createDataFrame(df.rdd, df.schema)` in the JVM to avoid serializing rows to Python.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


def with_rank(df: DataFrame, order_by: Column, rank_col: str) -> DataFrame:
    """Add a zero-based row number as `rank_col`, ordered by `order_by`, which must have no ties.

    Unlike an unpartitioned window, this sorts in parallel. Only partition row counts are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(order_by).withColumn(rank_col, F.monotonically_increasing_id())
    ).df
    partition_id = f"int(shiftright({quoted(rank_col)}, {_ROW_OFFSET_BITS}))"
    row_offset = f"{quoted(rank_col)} % {2**_ROW_OFFSET_BITS}"
    row_counts = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    partition_offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return sorted_df.withColumn(
        rank_col,
        F.expr(
            f"{array_lookup(partition_offsets, partition_id, 'bigint')} + {row_offset}"
        ),
    )
