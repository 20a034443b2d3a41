"""Locality-sensitive fingerprints for edit distance, and clustering of near-duplicate texts."""

from collections.abc import Iterator, Sequence
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from throng.llm.edit_embedding import EditEmbedding, batch_within_edit_distance
from throng.llm.linking import MatchCriteria, build_keyed_texts, assign_components
from throng.llm.tables import materialize
from throng.llm.tasks import slices_by_bytes

# Near-duplicates differ in a few per cent of their characters, up to this multiple of sqrt(length).
EDITS_PER_ROOT = 3.0

# Allow at most one edit per this many characters. Otherwise, any two very short texts would match.
CHARACTERS_PER_EDIT = 5

# Candidate pairs with a lower fingerprint similarity are discarded without verification.
MIN_SIMILARITY = 0.2

# Fingerprinting is vectorized across a batch, so large batches reduce the cost of long texts.
_TEXT_BATCH_BYTES = 16 * 1024 * 1024
_BIGRAM_BUCKETS = 1021
_VERIFY_BATCH_SIZE = 65_536


def fingerprint(text: Column, embedding: EditEmbedding = EditEmbedding()) -> Column:
    """Compute the binary fingerprint of the full text. Null and empty texts have an all-zero fingerprint."""

    @F.arrow_udf("binary")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            fingerprints = []
            for chunk in slices_by_bytes(texts, _TEXT_BATCH_BYTES):
                fingerprints += map(
                    bytes,
                    embedding.fingerprints(
                        _decode_text(text.as_py()) for text in texts[chunk]
                    ),
                )
            yield pa.array(fingerprints, pa.binary())

    return compute_fingerprints(F.coalesce(text.cast("binary"), F.lit(b"")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint samples: 1 for identical texts, under 0.1 for unrelated ones."""
    samples = (
        F.regexp_extract_all(F.hex(column), F.lit(".."), 0) for column in (left, right)
    )
    return F.array_size(
        F.array_remove(F.zip_with(*samples, lambda a, b: a == b), False)
    ) / F.length(left)


def cluster_by_edit_distance(
    docs: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    edits_per_root: float = EDITS_PER_ROOT,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer `doc_id`, `fingerprint` and `class_id`, the smallest id in its connected component.

    Texts that share a fingerprint band are candidate pairs. A pair is linked if its exact edit distance is at
    most `edits_per_root` times the square root of the longer text's length, and at most a fifth of that length.
    There are therefore no false positive links, exact duplicates are always linked, and recall for other pairs
    decreases with edit distance.

    Null texts are treated as empty. Distinct texts with the same id are clustered independently and distinguished
    by `text_hash`, their `xxhash64`. A row with a null id gets a fingerprint, but no links and a null `class_id`.
    Long texts are not truncated, other columns are not read, and empty input produces no rows.
    """
    texts_df = build_keyed_texts(docs, doc_id, text)
    signatures_df = texts_df.withColumns(
        {
            "digest": F.unhex(F.sha2("text", 256)),
            "sketch": fingerprint(F.col("text"), embedding),
        }
    ).drop("text")
    band_starts = range(1, embedding.size, embedding.band_size)
    bands = (
        F.xxhash64(F.lit(start), F.substring("sketch", start, embedding.band_size))
        for start in band_starts
    )
    # Mismatched samples differ in 4 of their 8 bits on average.
    max_hamming_distance = round(4 * embedding.size * (1 - MIN_SIMILARITY))
    verify_pairs = partial(_verify_pairs, edits_per_root=edits_per_root)
    criteria = MatchCriteria(
        max_hamming_distance,
        0,
        _with_bigram_counts,
        verify_pairs,
        pairs_at_once=_VERIFY_BATCH_SIZE,
    )
    clusters_df = assign_components(
        materialize(signatures_df).df.withColumn("buckets", F.array(*bands)),
        texts_df,
        criteria,
    )
    return clusters_df.selectExpr(
        "id AS doc_id", "sketch AS fingerprint", "component AS class_id", "text_hash"
    )


def _decode_text(text: bytes) -> str:
    return text.decode(errors="replace")


def _with_bigram_counts(text: bytes) -> tuple[str, np.ndarray]:
    """Return the decoded text and its character bigram counts per hash bucket."""
    decoded = _decode_text(text)
    code_points = np.frombuffer(decoded.encode("utf-32-le"), np.int32)
    counts = np.bincount(
        (code_points[:-1] * 31 + code_points[1:]) % _BIGRAM_BUCKETS,
        minlength=_BIGRAM_BUCKETS,
    )
    return decoded, counts.astype(np.int32)


def _verify_pairs(pairs: Sequence[tuple], edits_per_root: float) -> np.ndarray:
    edit_budgets = [
        _compute_edit_budget(left, right, edits_per_root) for left, right in pairs
    ]
    return batch_within_edit_distance(
        [(left[0], right[0]) for left, right in pairs], edit_budgets
    )


def _compute_edit_budget(
    left: tuple[str, np.ndarray], right: tuple[str, np.ndarray], edits_per_root: float
) -> int:
    """Return the maximum edit distance allowed for a pair, or -1 if its bigram counts rule out a match.

    Each edit removes at most two bigrams and adds at most two.
    """
    max_length = max(len(left[0]), len(right[0]))
    max_edits = min(
        int(edits_per_root * sqrt(max_length)), max_length // CHARACTERS_PER_EDIT
    )
    return max_edits if abs(left[1] - right[1]).sum() <= 4 * max_edits else -1
