"""Frequency counts over raw column values, without a taxonomy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.functions.literals import quoted
from throng.toolkit.frames import aggregate, get_shuffle_partitions


def select_role_columns(
    df: DataFrame, qids: Sequence[str], sensitive: str
) -> DataFrame:
    """Select only the quasi-identifiers and the sensitive column, dropping any direct identifiers."""
    return df.selectExpr(*map(quoted, (*qids, sensitive)))


def frequency_table(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the `row_count` of each distinct combination of `columns`, including nulls."""
    return aggregate(
        df, [quoted(name) for name in columns], f"{_total(weight)} AS row_count"
    )


def with_row_id(
    df: DataFrame, name: str = "row_id", rebalance: bool = False
) -> DataFrame:
    """Add a unique, non-consecutive id, repartitioning evenly first if `rebalance` is set.

    The id is assigned after the shuffle. Partitioning by it would drop or duplicate rows whenever
    a retried task reads its input in a different order.
    """
    if rebalance:
        df = df.repartition(get_shuffle_partitions(df.sparkSession))
    return df.withColumn(name, F.monotonically_increasing_id())


def measure_k(
    df: DataFrame,
    qids: Sequence[str],
    required: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row of k-anonymity metrics for `qids`. `k` is the smallest group size, or null without groups.

    Rows with a null in `qids` or `required` are excluded from the groups and counted as `dropped_rows`.
    """
    not_null_sql = " AND ".join(
        f"{quoted(name)} IS NOT NULL" for name in (*qids, *required)
    )
    groups = aggregate(
        df,
        [*map(quoted, qids), f"{not_null_sql} AS _kept"],
        f"{_total(weight)} AS _size",
    )
    return groups.selectExpr(
        "min(_size) FILTER (WHERE _kept) AS k",
        "max(_size) FILTER (WHERE _kept) AS largest_group",
        "count_if(_kept) AS group_count",
        "count_if(_kept AND _size = 1) AS unique_rows",
        "coalesce(sum(_size) FILTER (WHERE _kept), 0) AS row_count",
        "coalesce(sum(_size) FILTER (WHERE NOT _kept), 0) AS dropped_rows",
    )


def _total(weight: str | None) -> str:
    return f"sum({quoted(weight)})" if weight else "count(*)"
