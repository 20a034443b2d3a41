"""Lookup joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from throng.functions.literals import quoted
from throng.toolkit.execution import checkpoint, run_with_metrics
from throng.toolkit.frames import (
    aggregate,
    compute_partial_sketches,
    get_shuffle_partitions,
    unique_column_name,
)

BROADCAST_BYTES_CONF_KEY = "spark.throng.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Once the 1,000 most frequent keys are salted, no remaining key has much more than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
COUNTERS_PER_HOT_KEY = 10

# Skewed joins use more, smaller tasks, since several full-sized splits may hash to the same task.
TASKS_PER_PARTITION = 4


@dataclass(frozen=True)
class SizedTable:
    """A checkpointed table with its estimated size in bytes and any metrics collected in the same pass."""

    df: DataFrame
    size: int
    figures: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, *metric_exprs: str) -> SizedTable:
        row_size = " + ".join(
            _size(quoted(column.name), column.dataType) for column in df.schema
        )
        checkpointed_df, metrics = run_with_metrics(
            df, checkpoint, f"coalesce(sum(8 + {row_size}), 0) AS _size", *metric_exprs
        )
        return cls(checkpointed_df, metrics.pop("_size"), metrics)

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold, `spark.throng.broadcastBytes`."""
        return self.size <= int(
            self.df.sparkSession.conf.get(
                BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    def select(self, *columns: str) -> SizedTable:
        """Select and optionally rename a subset of columns, keeping the original size as an upper bound."""
        return SizedTable(self.df.selectExpr(*columns), self.size, self.figures)


def join_sized(
    rows: DataFrame, table: SizedTable, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on non-skewed keys, such as IDs, using a broadcast join if `table` is small and sort-merge otherwise."""
    return rows.join(
        table.df.hint("broadcast" if table.is_small else "merge"), list(keys), how
    )


def join_lookup(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `rows` to a lookup `table` with one or very few rows per key. `how` must be 'left' or 'inner'.

    Broadcast the table if its estimated size is small enough. Otherwise, fall back to `join_salted`.
    """
    if isinstance(table, DataFrame):
        table = SizedTable.of(table)
    return (join_sized if table.is_small else join_salted)(rows, table, keys, how)


def join_salted(
    rows: DataFrame, table: SizedTable, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join to a lookup table, salting each hot key across as many tasks as it needs.

    Hot keys are detected by scanning only the key columns.
    """
    quoted_keys = [quoted(key) for key in keys]
    common_schema = rows.select(quoted_keys).union(table.df.select(quoted_keys)).schema
    typed_keys = [
        f"CAST({key} AS {key_field.dataType.simpleString()})"
        for key, key_field in zip(quoted_keys, common_schema)
    ]
    # Null keys are hashed like any other value, so skew from nulls is handled too.
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    tasks = TASKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    hot_key_splits = compute_hot_key_splits(rows, key_hash, tasks)
    if not hot_key_splits:
        return rows.join(table.df.hint("merge"), list(keys), how)

    hot_hashes = ", ".join(f"{hash_value}L" for hash_value in hot_key_splits)
    splits_by_hash = ", ".join(
        f"{hash_value}L, {num_splits}"
        for hash_value, num_splits in hot_key_splits.items()
    )
    num_splits_expr = (
        f"IF({key_hash} IN ({hot_hashes}), map({splits_by_hash})[{key_hash}], 1)"
    )
    salt_column = unique_column_name("_salt", rows, table.df)
    # Salt by partition ID: a row hash would keep duplicate rows together, and a random salt is not retry-safe.
    salted_df = rows.withColumn(
        salt_column, F.expr(f"spark_partition_id() % {num_splits_expr}")
    )
    replicated_df = table.df.withColumn(
        salt_column, F.expr(f"explode(sequence(0, {num_splits_expr} - 1))")
    )
    salted_df, replicated_df = (
        df.repartition(tasks, *map(F.expr, typed_keys), salt_column)
        for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, salt_column], how).drop(
        salt_column
    )


def compute_hot_key_splits(
    rows: DataFrame, key_hash: str, tasks: int
) -> dict[int, int]:
    """Map each hot key's hash to its number of splits, most frequent first.

    A key is hot if it has more than one task's share of the rows.
    """
    top_k_expr = f"approx_top_k({key_hash}, {MAX_HOT_KEYS}, {MAX_HOT_KEYS * COUNTERS_PER_HOT_KEY})"
    total_count_expr = "named_struct('item', bigint(NULL), 'count', count(*))"
    partial_counts_df = compute_partial_sketches(
        rows, f"array_append({top_k_expr}, {total_count_expr}) AS top"
    ).selectExpr("inline(top)")
    totals_df = aggregate(partial_counts_df, ["item"], "sum(count) AS n").orderBy(
        F.desc("n"), "item"
    )
    row_counts = dict(totals_df.take(MAX_HOT_KEYS + 1))
    rows_per_task = max(row_counts.pop(None, 0) / tasks, 1)
    return {
        hash_value: ceil(count / rows_per_task)
        for hash_value, count in row_counts.items()
        if count > rows_per_task
    }


def _size(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates the size in bytes of `expr` in a broadcast row."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size(f"{expr}.{quoted(subfield.name)}", subfield.dataType)
                    for subfield in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        keys_size = _size(f"map_keys({expr})", ArrayType(data_type.keyType))
        return f"{keys_size} + {_size(f'map_values({expr})', ArrayType(data_type.valueType))}"
    if isinstance(data_type, ArrayType):
        element_size = _size("element", data_type.elementType)
        if "element" not in element_size:
            return f"24L + ({element_size}) * coalesce(array_size({expr}), 0)"
        return f"24L + coalesce(aggregate({expr}, 0L, (size, element) -> size + {element_size}), 0)"
    return "8L"
