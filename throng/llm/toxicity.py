"""Toxicity scoring with a factorization machine over hashed terms.

Labelled texts are deduplicated into training examples, and Spark counts their terms by label. The examples and
their features stay on the executors. The model is trained sequentially on size-bounded partitions, and only the
model is returned to the driver. Scoring is a single pass over the texts, without a shuffle.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from throng.llm.columns import quoted_col, utf8_col
from throng.llm.factorization import (
    Examples,
    FactorizationMachine,
    TrainingState,
    Sweep,
    TrainingConfig,
)
from throng.llm.near_duplicates import cluster_near_duplicates
from throng.llm.tables import materialize
from throng.llm.tasks import release_memory, small_batches, run_start_mask
from throng.llm.terms import TERM_BITS, hash_terms
from throng.toolkit.joins import SizedTable, join_lookup, join_sized

THRESHOLD = 0.3

MAX_EXAMPLES = 100_000

# Approximate limit on term occurrences per training task. Larger inputs are split into more partitions.
MAX_ENTRIES = 8_000_000

# Term hashes are truncated to this many bits, which bounds the model size regardless of vocabulary size.
TABLE_BITS = 22

_TERM_COUNT_BATCH_SIZE = 4_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and the hashes of the `terms` it uses as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the full text is toxic. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = self.machine.probabilities(
                *_extract_features(texts, self.terms), len(texts)
            )
            release_memory()
            return pa.array(scores)

        return toxicity(F.coalesce(text.cast("binary"), F.lit(b"")))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    training: TrainingConfig = TrainingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on a hash-based sample of up to `max_examples` distinct labelled texts, using only text features.

    Null ids and labels other than 0 and 1 are ignored; an id with both labels counts as toxic. All rows sharing an
    id become one example with the lexicographically greatest text. Exact and near duplicates are reduced to one
    example per label. If there are no toxic examples, every text scores near 0. `docs` is read once, and the
    model does not depend on its partitioning.
    """
    valid_labels = (
        labels.select(
            quoted_col(doc_id).alias("id"),
            quoted_col(label).try_cast("int").alias("label"),
        )
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(quoted_col(doc_id).alias("id"), utf8_col(text).alias("text"))
    labelled = join_lookup(texts, materialize(valid_labels), ["id"], "inner").groupBy(
        "id", "label"
    )
    examples = _sample_deduplicated_examples(
        labelled.agg(F.max("text").alias("text")), max_examples, training.seed
    )
    with small_batches(docs.sparkSession):
        model = _fit(examples, training)
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the toxicity `score` column.

    Each row is scored independently on its untruncated text, so duplicate rows get the same score and empty input
    gives empty output. Null and empty texts score the same as any text with no known terms.
    """
    return docs.withColumn("score", model.score(utf8_col(text)))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return docs.where(model.score(utf8_col(text)) < threshold)


def _sample_deduplicated_examples(
    labelled: DataFrame, max_examples: int, seed: int
) -> SizedTable:
    """Keep one text per near-duplicate cluster and label, then sample the `max_examples` with the lowest hashes."""
    # Clustering requires integer ids.
    texts = materialize(labelled.withColumn("id", F.xxhash64("id")))
    deduplicated = (
        cluster_near_duplicates(texts.df, doc_id="id")
        .selectExpr("doc_id AS id", "IF(n_shingles > 0, component_id, NULL) AS class")
        .join(texts.df.select("id", "label").hint("merge"), "id")
        .groupBy("class", "label")
        .agg(F.min("id").alias("id"))
    )
    sample_df = (
        deduplicated.select("id", "label")
        .orderBy(F.xxhash64(F.lit(seed), "id"), "id")
        .limit(max_examples)
    )
    sample = materialize(sample_df, "nvl(sum(label), 0) AS toxic")
    return SizedTable(
        join_sized(texts.df, sample.select("id"), ["id"], "left_semi"),
        texts.size,
        sample.figures,
    )


def _fit(examples: SizedTable, training: TrainingConfig) -> ToxicityModel:
    terms, doc_freqs, g_statistics = _build_vocabulary(examples)
    release_memory()

    @F.arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        rows, features = _extract_features(texts, terms)
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), features
        )

    features_df = materialize(
        examples.df.select("id", "label", featurize("text").alias("features"))
    ).df
    num_partitions = max(ceil(doc_freqs.sum() / MAX_ENTRIES), 1)
    partitions = [
        features_df.where(F.pmod(F.xxhash64("id"), num_partitions) == i)
        for i in range(num_partitions)
    ]

    # Many terms correlate with a label by chance, so weights with weaker evidence get a larger penalty (Zou, 2006).
    penalties = np.maximum(log(len(terms) + 1) / np.maximum(g_statistics, 1e-9), 1) ** 2
    num_rows = examples.figures["rows"]
    num_toxic = examples.figures["toxic"]
    used, machine = FactorizationMachine.fit(
        partitions, num_rows, num_toxic, penalties, training, _train_on_partition
    )
    return ToxicityModel(terms[used], machine)


def _train_on_partition(part: DataFrame, sweep: Sweep) -> TrainingState:
    """Run a training pass over `part` in a single task, since updates are sequential. Its size must be bounded."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            examples = _examples_sorted_by_id(pa.Table.from_batches(all_batches))
            del all_batches
            state = sweep(examples)
            del examples
            release_memory()
            # Pickle a plain tuple, since this library's classes may not be importable on the executors.
            yield pa.record_batch({"progress": [pickle.dumps(tuple(state))]})

    result = materialize(
        part.repartition(1).mapInArrow(train, "progress binary")
    ).df.collect()
    return (
        TrainingState(*pickle.loads(result[0].progress))
        if result
        else sweep(Examples(*np.zeros((3, 0), np.int32)))
    )


def _examples_sorted_by_id(table: pa.Table) -> Examples:
    """Return the examples sorted by id. Features are copied only once; sorting the table would need more copies."""
    order = np.argsort(table["id"].to_numpy(), kind="stable")
    arrays = [row.values.to_numpy() for row in table["features"]]
    features = np.concatenate([np.zeros(0, np.int32), *(arrays[row] for row in order)])
    return Examples(
        np.array(list(map(len, arrays)), np.int32)[order],
        features,
        table["label"].to_numpy()[order],
    )


def _build_vocabulary(examples: SizedTable) -> tuple[np.ndarray, ...]:
    """Return terms found in multiple examples, their document frequencies and G-test statistics against the label."""
    num_rows = examples.figures["rows"]
    num_toxic = examples.figures["toxic"]
    counts = (
        examples.df.select("text", "label")
        .mapInArrow(_count_terms, "term bigint, label bigint, n bigint")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("toxic"))
        .where("n > 1")
    )

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            F.coalesce(n * F.log(F.try_divide(n, total)), F.lit(0.0))
            for n in (positives, total - positives)
        )

    split_ll = log_likelihood(counts.toxic, counts.n) + log_likelihood(
        num_toxic - counts.toxic, num_rows - counts.n
    )
    g_statistic = 2 * (split_ll - log_likelihood(F.lit(num_toxic), F.lit(num_rows)))
    table = counts.select(
        counts.term.cast("int"), counts.n.cast("int"), g_statistic.cast("float")
    ).toArrow()
    return tuple(column.to_numpy() for column in table.sort_by("term").columns)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the examples containing each term by label, pre-aggregating in Python before returning to Spark."""

    def aggregate_counts(chunks: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(chunks), return_counts=True)
        return pa.record_batch({"term": keys >> 1, "label": keys & 1, "n": counts})

    pending = []
    for batch in batches:
        labels = batch["label"].to_numpy()
        for rows, terms in hash_terms(batch["text"]):
            rows, terms = _distinct_pairs(rows, terms >> TERM_BITS - TABLE_BITS)
            pending.append(terms << 1 | labels[rows])
            if sum(map(len, pending)) >= _TERM_COUNT_BATCH_SIZE:
                yield aggregate_counts(pending)
                pending = []
    if pending:
        yield aggregate_counts(pending)
    del pending
    release_memory()


def _extract_features(
    texts: pa.Array, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs for the `known` terms in each text."""
    term_to_feature = np.full(2**TABLE_BITS, -1, np.int32)
    term_to_feature[known] = np.arange(len(known))
    pairs = [np.empty((2, 0), np.int32)]
    for rows, terms in hash_terms(texts):
        features = term_to_feature[terms >> TERM_BITS - TABLE_BITS]
        pairs.append(
            np.array(
                _distinct_pairs(rows[features >= 0], features[features >= 0]), np.int32
            )
        )
    return tuple(np.concatenate(pairs, axis=1))


def _distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << TERM_BITS | values)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> TERM_BITS, pairs & (2**TERM_BITS - 1)
