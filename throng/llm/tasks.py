"""Helpers for Python code that runs in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 1024 * 1024
_DECODE_BATCH_ROWS = 256
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition through `func`, which consumes and yields tuples, using size-bounded Arrow batches."""
    output_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: to_batches(func(_rows(batches)), output_schema), schema
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each group, which must be bounded in size. Unlike `applyInArrow`, this accepts any callable."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return groups.applyInArrow(apply, schema)


def broadcast_per_worker[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a small `value` and return a getter for each Python worker's own copy, cached across tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy():
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_worker_copy


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about `BATCH_BYTES`, regardless of row size."""
    previous_value = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_value)


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. A long-lived process would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batches(rows: Iterable[Sequence], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(map(getsizeof, row))
        if buffer_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def slices_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Return consecutive slices of about `target_bytes`, overshooting by at most one text. `texts` must have no nulls."""
    lengths = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(texts)]
        )
    ]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `np.arange(count)` for each count in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_uint64(seed: int, *shape: int) -> np.ndarray:
    """Generate pseudorandom uint64 values from `seed` that are reproducible across NumPy versions."""
    state = splitmix64(np.array([(seed + 1) % 2**64], np.uint64))
    return splitmix64(
        state
        + np.arange(np.prod(shape), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ).reshape(shape)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(offset, _DECODE_BATCH_ROWS)
                )
            )
