"""General DataFrame helpers."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throng.functions.literals import literal, quoted
from throng.toolkit.execution import checkpoint

MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_TASK = 10_000_000
CHUNKS_PER_TASK = 16
MAX_WINDOW_ROWS = 1_000_000

# Sketches are merged in two stages, so that no single task merges the sketches of an entire scan.
SKETCH_GROUPS = 512

# Spark applies a rank limit within each input partition before the shuffle, provided it does not exceed this threshold.
_RANK_PUSHDOWN_CONF_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def aggregate(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Group by `keys` and aggregate `measures`, both given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, measures))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], **types: str
) -> DataFrame:
    """Create a small DataFrame without a Python worker. `types` maps column names to SQL types."""
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in types.items())
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return spark.sql(f"SELECT inline({literal(records, f'array<struct<{fields}>>')})")


def add_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent predicate pushdown from re-evaluating expensive `columns`, which move to the end of the schema.

    Catalyst pushes a filter below a projection by inlining the projected expressions. It cannot do so
    for generator output, while filters on the other columns are still pushed down to the scan.
    """
    columns_sql = ", ".join(map(quoted, columns))
    return df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"stack(1, {columns_sql}) AS ({columns_sql})"
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return `name`, with underscores appended as needed to avoid colliding with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partial_sketches(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Pre-aggregate SQL expressions with large partial results into a bounded number of rows for the caller to merge."""
    grouped_df = df.withColumn("_sketch_group", F.spark_partition_id() % SKETCH_GROUPS)
    return aggregate(grouped_df, ["_sketch_group"], *agg_exprs).drop("_sketch_group")


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed for a row count: one per core given enough rows, and more for very large outputs."""
    return max(
        min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK),
        rows // MAX_ROWS_PER_TASK,
        1,
    )


def repeat_rows(df: DataFrame, count_expr: str, total: int) -> DataFrame:
    """Repeat each row the number of times given by the SQL expression `count_expr`.

    Large counts are first split into chunks that are distributed across tasks. `total` is the approximate
    sum of the counts, and only affects parallelism.
    """
    num_tasks = estimate_task_count(df.sparkSession, total)
    chunk_size = max(total // (num_tasks * CHUNKS_PER_TASK), 1)
    chunks_df = df.where(f"{count_expr} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count_expr} - 1, {chunk_size}L)) AS _first"
    )
    copy_ids = f"sequence(1L, least({chunk_size}L, {count_expr} - _first))"
    return (
        chunks_df.repartition(num_tasks)
        .selectExpr("* EXCEPT (_first)", f"explode({copy_ids}) AS _copy")
        .drop("_copy")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group by the SQL ordering `order_by`, with a 1-based `_rank` column.

    Each task keeps only its local top rows before the shuffle, so no task processes an entire group. When
    Spark would not push down the limit itself, the groups are salted and ranked in two stages.
    """

    def filter_top_n(input_df: DataFrame, *salt_exprs: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join([*keys, *salt_exprs])} ORDER BY {order_by})"
        return input_df.withColumn("_rank", F.expr(rank_expr)).where(f"_rank <= {n:d}")

    spark = df.sparkSession
    if n > int(spark.conf.get(_RANK_PUSHDOWN_CONF_KEY)):
        df = filter_top_n(
            df, f"pmod(xxhash64({order_by}), {get_shuffle_partitions(spark)})"
        )
    return filter_top_n(df)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    counts: Sequence[str],
    max_rows: int,
) -> DataFrame:
    """Add a running total `x_so_far` and a group total `x_total` for each column x in `counts`.

    `order_by` must be a 32-bit column that is unique within `keys`. If `max_rows` indicates that a key may have
    too many rows for one task, totals are computed within blocks of 2^16 values and then across the at most
    2^16 blocks, which bounds the size of every window partition.
    """

    def build_window_sums(
        partition_keys: Sequence[str], sort_column: str
    ) -> dict[str, str]:
        window_prefix = f"PARTITION BY {', '.join(partition_keys)} ORDER BY {sort_column} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        frame_ends = {"so_far": "CURRENT ROW", "total": "UNBOUNDED FOLLOWING"}
        return {
            f"{col}_{suffix}": f"sum({col}) OVER ({window_prefix} {end})"
            for col in counts
            for suffix, end in frame_ends.items()
        }

    def add_columns(input_df: DataFrame, columns: dict[str, str]) -> DataFrame:
        return input_df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in columns.items())
        )

    if max_rows <= MAX_WINDOW_ROWS:
        return add_columns(df, build_window_sums(keys, order_by))
    block_keys = [*keys, "_block"]
    blocked_df = checkpoint(df).selectExpr("*", f"shiftright({order_by}, 16) AS _block")
    block_totals_df = add_columns(
        aggregate(blocked_df, block_keys, *(f"sum({col}) AS {col}" for col in counts)),
        build_window_sums(keys, "_block"),
    )
    offset_exprs = (f"{col}_so_far - {col} AS {col}_before" for col in counts)
    offsets_df = block_totals_df.selectExpr(
        *block_keys, *offset_exprs, *(f"{col}_total" for col in counts)
    )
    within_block_sums = build_window_sums(block_keys, order_by)
    running_totals = {
        f"{col}_so_far": f"{col}_before + {within_block_sums[f'{col}_so_far']}"
        for col in counts
    }
    return add_columns(blocked_df.join(offsets_df, block_keys), running_totals).select(
        *df.columns, *within_block_sums
    )
