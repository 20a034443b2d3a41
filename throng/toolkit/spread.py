"""Aggregation on high-cardinality keys, such as IDs, with a task size that is independent of the table size.

Map-side aggregation barely reduces the data for such keys, yet holds an entire file split in memory. After the
shuffle, Spark sizes tasks by compressed bytes, which for narrow rows puts millions of groups in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.toolkit.frames import aggregate
from throng.toolkit.joins import compute_hot_key_splits

ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class SkewPartitioner:
    """Hash-partitions rows into `tasks` partitions by the SQL expressions `keys`, except for key hashes in `hot`.

    The default instance does not repartition.
    """

    keys: tuple[str, ...] = ()
    tasks: int = 0
    hot: tuple[int, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> SkewPartitioner:
        """Size a partitioner by counting `df`. If it needs multiple tasks, scan only the key columns for hot keys."""
        if not keys or df.isStreaming or (row_count := df.count()) <= ROWS_PER_TASK:
            return cls()
        partitioner = cls(
            tuple(keys),
            max(
                ceil(row_count / ROWS_PER_TASK),
                df.sparkSession.sparkContext.defaultParallelism,
            ),
        )
        return replace(
            partitioner,
            hot=tuple(compute_hot_key_splits(df, partitioner._hash, partitioner.tasks)),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition all rows, including hot keys, so that groupings that include the keys need no further shuffle."""
        return df.repartition(self.tasks, *map(F.expr, self.keys)) if self.tasks else df

    def apply(
        self, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `agg_fn`, whose grouping must include the partition keys.

        Rows with hot keys are aggregated map-side so that they do not overload a single task.
        """
        if not self.hot:
            return agg_fn(self.deal(df))
        is_hot = F.expr(self._hash).isin(*self.hot)
        return agg_fn(self.deal(df.where(~is_hot))).unionByName(
            agg_fn(df.where(is_hot))
        )

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], *measures: str
    ) -> DataFrame:
        return self.apply(df, lambda input_df: aggregate(input_df, keys, *measures))

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})"
