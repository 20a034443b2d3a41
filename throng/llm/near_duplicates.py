"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

MinHash signatures are split into bands, which are hashed into LSH buckets to generate candidates. Each signature
is also compressed into an odd sketch (Mitzenmacher, Pagh and Pham, 2014), where each sample flips one bit of a
small bitmap. Equal samples cancel when two sketches are XORed, so the remaining bits estimate how many samples
differ, most accurately when few do. Candidates are therefore filtered using just 64 bytes per document, and
those that pass are verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil, exp, log, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from throng.llm.columns import quoted_col, utf8_col
from throng.llm.linking import (
    MatchCriteria,
    hamming_distances,
    build_keyed_texts,
    assign_components,
)
from throng.llm.tables import materialize
from throng.llm.tasks import map_rows, random_uint64, splitmix64, run_start_mask
from throng.toolkit.frames import unique_column_name
from throng.toolkit.joins import join_sized

SKETCH_BITS = 512

# Reject a pair only if its sketch distance is over this many standard deviations above the mean at the threshold.
SCREEN_DEVIATIONS = 5

_SHINGLE_BATCH_SIZE = 512
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents match if their `words`-word shingles have at least `percent`% Jaccard similarity.

    Each band has `band_size` samples. The number of bands is chosen so that a pair exactly at the threshold shares
    no band with probability at most `miss_rate`. This false negative rate drops steeply for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    band_size: int = 6
    miss_rate: float = 3e-6
    seed: int = 0

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_size
        return ceil(log(self.miss_rate) / log(band_miss_prob)) if band_miss_prob else 1

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A non-blank text shorter than a shingle yields one hash."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        num_shingles = max(len(word_hashes) - self.words + 1, min(len(word_hashes), 1))
        hashes = np.zeros(num_shingles, np.uint64)
        for offset in range(min(self.words, len(word_hashes))):
            hashes = splitmix64(hashes ^ word_hashes[offset : offset + num_shingles])
        hashes.sort()
        return hashes[run_start_mask(hashes)]

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty shingle set, with each sample hashed together with its index."""
        values = shingles.astype(np.uint32) | 1
        batches = (
            values[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE)
        )
        min_hashes = np.min(
            [
                np.multiply.outer(batch, self._multipliers).min(axis=0)
                for batch in batches
            ],
            axis=0,
        )
        return splitmix64(
            np.arange(len(min_hashes), dtype=np.uint64) << 32 | min_hashes
        )

    def buckets(self, samples: np.ndarray) -> np.ndarray:
        return samples.reshape(-1, self.band_size).sum(axis=1).view(np.int64)

    def odd_sketch(self, samples: np.ndarray, num_bits: int = SKETCH_BITS) -> bytes:
        flip_counts = np.bincount(
            (samples % num_bits).astype(np.intp), minlength=num_bits
        )
        return np.packbits(flip_counts % 2 == 1).tobytes()

    def estimate(self, distance: int) -> float:
        """Estimate the Jaccard similarity from the Hamming `distance` between two sketches."""
        if 2 * distance >= SKETCH_BITS:
            return 0.0
        num_flips = -SKETCH_BITS / 2 * log(1 - 2 * distance / SKETCH_BITS)
        return max(1 - num_flips / (2 * self.bands * self.band_size), 0.0)

    def is_link(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = (
            np.count_nonzero(
                right.take(np.searchsorted(right, left), mode="clip") == left
            )
            if len(right)
            else 0
        )
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def are_links(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[bool]:
        return [self.is_link(*pair) for pair in pairs]

    def may_link(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a pairwise mask over non-empty shingle sets that is false only for definite non-matches.

        The Hamming distance between the odd sketches of two full sets is a lower bound on the size of their
        symmetric difference. With a few bits per shingle the bound is nearly tight, so rejecting a near miss in
        a large cluster costs only a few machine words.
        """
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        num_bits = 64 * ceil(sizes.mean() * _BITS_PER_SHINGLE / 64)
        distances = hamming_distances(
            [self.odd_sketch(shingles, num_bits) for shingles in shingle_sets], np.int32
        )
        return distances <= (100 - self.percent) * (sizes[:, None] + sizes) // (
            100 + self.percent
        )

    def link_test(self) -> MatchCriteria:
        """Build the match criteria from the distribution of sketch distances at the similarity threshold.

        The variance accounts for both the number of differing samples and bit flips that cancel out.
        """
        threshold = self.percent / 100
        num_samples = self.bands * self.band_size
        num_flips = 2 * num_samples * (1 - threshold)
        parity_bias = exp(-2 * num_flips / SKETCH_BITS)
        mean = SKETCH_BITS / 2 * (1 - parity_bias)
        stddev = sqrt(
            2 * num_flips * threshold * parity_bias**2
            + SKETCH_BITS / 4 * (1 - parity_bias**2)
            - num_flips * parity_bias**2
        )
        high_similarity = threshold + (1 - threshold) / 4
        sure_distance = max(
            distance
            for distance in range(SKETCH_BITS)
            if self.estimate(distance) >= high_similarity
        )
        max_distance = ceil(mean + SCREEN_DEVIATIONS * stddev)
        return MatchCriteria(
            max_distance, sure_distance, self.shingles, self.are_links, self.may_link
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random MinHash multipliers, made odd so that each one permutes the 32-bit values."""
        return (
            random_uint64(self.seed, self.bands * self.band_size).astype(np.uint32) | 1
        )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer `doc_id`, `n_shingles`, `component_id` (smallest id in the cluster) and `kept` for each row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A null or blank text has no shingles and never
    matches. Different texts with the same id are clustered independently, so two clusters may have the same
    smallest id. A row with a null id never matches, gets a null `component_id` and is kept.
    Texts are never truncated, other columns are not read, and empty input returns no rows.
    """
    clusters = _cluster_texts(build_keyed_texts(docs, doc_id, text), similarity)
    return clusters.selectExpr(
        "id AS doc_id", "n_shingles", "component AS component_id", "leads AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep a single row with the smallest id from each `cluster_near_duplicates` cluster, preserving all columns."""
    id_col, hash_col, is_kept_col = (
        unique_column_name(name, docs) for name in ("id", "text_hash", "is_kept")
    )
    duplicates = materialize(
        _cluster_texts(build_keyed_texts(docs, doc_id, text), similarity)
        .where("id IS NOT NULL")
        .groupBy("id", "digest", "text_hash", "leads")
        .count()
        .withColumn(
            "leads",
            F.expr(
                "leads AND text_hash = min(text_hash) OVER (PARTITION BY id, digest)"
            ),
        )
        .where("NOT leads OR count > 1")
        .select(
            F.col("id").alias(id_col),
            F.col("text_hash").alias(hash_col),
            F.col("leads").alias(is_kept_col),
        ),
        f"count_if({is_kept_col}) AS repeated_rows",
    )
    join_keys = {
        id_col: quoted_col(doc_id).cast("long"),
        hash_col: F.xxhash64(utf8_col(text)),
    }
    joined = join_sized(docs.withColumns(join_keys), duplicates, list(join_keys))
    deduplicated = joined.where(F.col(is_kept_col).isNull())
    if duplicates.figures["repeated_rows"]:
        deduplicated = deduplicated.union(
            joined.where(is_kept_col).dropDuplicates(list(join_keys))
        )
    return deduplicated.drop(*join_keys, is_kept_col)


def _cluster_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_id, text_hash, text in rows:
            shingles = similarity.shingles(text)
            if len(shingles):
                samples = similarity.samples(shingles)
                signature_fields = (
                    xxh3_128_digest(shingles),
                    similarity.buckets(samples),
                    similarity.odd_sketch(samples),
                )
                yield row_id, text_hash, len(shingles), *signature_fields
            else:
                yield row_id, text_hash, 0, None, None, None

    schema = "id bigint, text_hash bigint, n_shingles bigint, digest binary, buckets array<bigint>, sketch binary"
    return assign_components(
        materialize(map_rows(texts, compute_signatures, schema)).df,
        texts,
        similarity.link_test(),
    )
