"""Pack tokenized documents into fixed-length sequences using online, bounded-space best-fit bin packing.

Each partition keeps a bounded number of windows (bins) open. Each piece goes into the best-fitting window; if
none fits, the fullest window is emitted to make room for a new one. Only documents longer than a window are
split. Windows still open at the end of each partition are then merged, and no other data is shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from operator import attrgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.llm.columns import quoted_col, text_col
from throng.llm.tasks import (
    arrow_schema,
    map_groups,
    map_rows,
    broadcast_per_worker,
    slices_by_bytes,
    to_batches,
)
from throng.llm.tokens import Encoder
from throng.toolkit.folders import new_scratch_path

MAX_OPEN_WINDOWS = 64

# Number of partitions whose open windows are merged by a single task.
PARTITIONS_PER_MERGE = 16

TOKEN_ID_DTYPE = "<u4"

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, is_leftover boolean"
)
_TEXT_BATCH_BYTES = 8 * 1024 * 1024

# Sequence id layout, from high to low bits: partition id, merge flag, 32-bit counter.
# Merged sequences use the first partition id in their merge group.
_PARTITION_SHIFT = 33
_MERGED_ID_OFFSET = 1 << 32


@dataclass
class PackingWindow:
    """A sequence being packed, with its remaining token capacity (`free`) and its (piece, offset) pairs."""

    free: int
    pieces: list[tuple[Any, int]] = field(default_factory=list)
    is_leftover: bool = False


def pack_best_fit(
    pieces: Iterable[tuple[Any, int]], capacity: int, open_windows: int
) -> Iterator[PackingWindow]:
    """Pack (piece, length) pairs in input order. Yield windows as they close, then any still open as leftovers."""
    windows, by_free_space = [], attrgetter("free")
    for piece, length in pieces:
        best_index = bisect_left(windows, length, key=by_free_space)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else PackingWindow(capacity)
        )
        window.pieces.append((piece, capacity - window.free))
        window.free -= length
        if window.free == 0:
            yield window
            continue
        if len(windows) == open_windows:
            yield windows.pop(0)
        insort(windows, window, key=by_free_space)
    for window in windows:
        window.is_leftover = True
        yield window


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    open_windows: int = MAX_OPEN_WINDOWS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece.

    The output columns are `doc_id`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and `offset`.
    `ids` holds little-endian 32-bit token ids. `start` is the piece's token offset in its document, and `offset`
    is its token offset in the sequence. Every input row is packed in full, including duplicates and rows with a
    null id. A null or empty text produces only the end-of-document token. Sequence ids are unique but not
    consecutive. Best-fit ties go to the most recently used window. Other columns are not read, and empty input
    returns no rows.
    """
    return merge_leftovers(
        pack_partitions(docs, encoder, capacity, open_windows, doc_id, text), capacity
    )


def pack_partitions(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    open_windows: int = MAX_OPEN_WINDOWS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack each partition, flagging pieces in windows left open as `is_leftover` (step 1 of `pack_documents`)."""
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    get_worker_encoder = broadcast_per_worker(docs.sparkSession, encoder)
    pack = partial(
        _pack_partition,
        encoder=get_worker_encoder,
        capacity=capacity,
        open_windows=open_windows,
    )
    schema = arrow_schema(_PIECE_SCHEMA)
    texts = docs.select(
        quoted_col(doc_id).cast("long").alias("id"), text_col(text).alias("text")
    )
    return texts.mapInArrow(
        lambda batches: to_batches(pack(batches), schema), _PIECE_SCHEMA
    )


def merge_leftovers(pieces: DataFrame, capacity: int) -> DataFrame:
    """Repack leftover pieces longest first, preserving any extra columns (step 2 of `pack_documents`)."""
    # Parquet stores token ids more compactly than a checkpoint, and lets the scan for leftovers skip most of them.
    scratch_path = new_scratch_path(pieces.sparkSession, "pieces")
    pieces.write.parquet(scratch_path, compression="zstd")
    pieces = pieces.sparkSession.read.schema(pieces.schema).parquet(scratch_path)
    merge_group = F.floor(
        F.shiftright("sequence_id", _PARTITION_SHIFT) / PARTITIONS_PER_MERGE
    ).alias("merge")
    merged = map_groups(
        pieces.where("is_leftover").groupBy(merge_group),
        partial(_repack, capacity=capacity),
        pieces.schema,
    )
    return pieces.where("NOT is_leftover").unionByName(merged).drop("is_leftover")


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `input_ids`, and the `doc_ids` and `lengths` of its pieces.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """

    def concat_and_pad(sequences: Iterator[tuple]) -> Iterator[tuple]:
        for sequence_id, token_buffers, doc_ids, lengths in sequences:
            token_ids = np.frombuffer(b"".join(token_buffers), TOKEN_ID_DTYPE).astype(
                np.int32
            )
            padding = (
                0 if len(token_ids).bit_count() == 1 else capacity - len(token_ids)
            )
            yield sequence_id, np.pad(
                token_ids, (0, padding), constant_values=pad_id
            ), doc_ids, lengths

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "ids", "doc_id", "length"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return map_rows(
        sequences.select("sequence_id", "pieces.ids", "pieces.doc_id", "pieces.length"),
        concat_and_pad,
        "sequence_id bigint, input_ids array<int>, doc_ids array<bigint>, lengths array<bigint>",
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    capacity: int,
    open_windows: int,
) -> Iterator[tuple]:
    windows = pack_best_fit(
        _tokenize_and_split(batches, encoder(), capacity), capacity, open_windows
    )
    for sequence_id, window in zip(
        count(TaskContext.get().partitionId() << _PARTITION_SHIFT), windows
    ):
        for piece, offset in window.pieces:
            yield *piece, sequence_id, offset, window.is_leftover


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int
) -> Iterator[tuple[tuple, int]]:
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], _TEXT_BATCH_BYTES):
            for doc_id, token_ids in zip(
                batch["id"][row_slice].to_pylist(),
                encoder.encode(batch["text"][row_slice]),
            ):
                for start in range(0, len(token_ids), capacity):
                    piece = token_ids[start : start + capacity].astype(
                        TOKEN_ID_DTYPE, copy=False
                    )
                    yield (
                        doc_id,
                        start,
                        len(piece),
                        piece.tobytes(),
                        len(token_ids),
                    ), len(piece)
            # Workers are reused across tasks, and Arrow would otherwise retain each slice's peak memory.
            pa.default_memory_pool().release_unused()


def _repack(pieces: pa.Table, capacity: int) -> pa.Table:
    partition_id = min(pieces["sequence_id"].to_pylist()) >> _PARTITION_SHIFT
    pieces = pieces.sort_by(
        [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
    )
    assignments = np.empty((len(pieces), 2), np.int64)
    windows = pack_best_fit(
        enumerate(pieces["length"].to_pylist()), capacity, len(pieces)
    )
    for sequence_id, window in zip(
        count(partition_id << _PARTITION_SHIFT | _MERGED_ID_OFFSET), windows
    ):
        for row_index, offset in window.pieces:
            assignments[row_index] = sequence_id, offset
    for name, values in zip(("sequence_id", "offset"), assignments.T):
        pieces = pieces.set_column(
            pieces.schema.get_field_index(name), name, pa.array(values)
        )
    return pieces
