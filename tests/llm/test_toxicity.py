"""Test the toxicity model using held-out accuracy. All texts and insults are synthetic."""

import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    random_text,
    mutate_words,
    with_conflicting_columns,
)
from tests.support.tables import records, sample_folder
from throng.llm import queries, toxicity
from throng.llm.factorization import Examples, FactorizationMachine, TrainingConfig
from throng.llm.terms import hash_terms
from throng.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, toxic int")
    )


def collect_terms(*texts):
    pairs = [
        pair
        for batch in hash_terms(pa.array([text.encode() for text in texts]))
        for pair in zip(*batch)
    ]
    return [
        {term for row, term in pairs if row == index} for index in range(len(texts))
    ]


def test_terms_are_case_insensitive_words_and_prefixes():
    empty, uppercase, lowercase, plural = collect_terms(
        " ,", "DÖLT, a!", "a dölt", "dölts"
    )
    assert (empty, uppercase) == (set(), lowercase)
    assert (len(lowercase), len(lowercase & plural)) == (4, 2)


def test_score_includes_pairwise_factor_interactions():
    rng = np.random.default_rng(1)
    machine = FactorizationMachine(
        np.array([-1.0]), rng.normal(size=4), rng.normal(size=(3, 4))
    )
    interactions = sum(
        machine.factors[:, i] @ machine.factors[:, j]
        for i, j in [(0, 2), (0, 3), (2, 3)]
    )
    logits = np.array([-1.0, -1.0 + machine.weights[[0, 2, 3]].sum() + interactions])
    assert machine.probabilities(
        np.ones(3, int), np.array([0, 2, 3]), 2
    ) == pytest.approx(1 / (1 + np.exp(-logits)))


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    # Each word appears in one toxic pair and one non-toxic pair.
    phrase_labels = {
        "rotten elves": 1,
        "rotten apples": 0,
        "crushed apples": 1,
        "crushed elves": 0,
    }
    rng = random.Random(1)
    phrases = rng.choices(list(phrase_labels), k=1200)
    docs = documents(
        spark,
        (
            (n, phrase.replace(" ", f" {random_text(rng, 3)} "))
            for n, phrase in enumerate(phrases)
        ),
    )
    labels = create_labels_df(spark, enumerate(map(phrase_labels.get, phrases[:900])))

    def compute_held_out_accuracy(config):
        scored = score_toxicity(
            docs.where("doc_id >= 900"), fit_toxicity(docs, labels, training=config)
        ).collect()
        return np.mean(
            [(row.score > 0.5) == phrase_labels[phrases[row.doc_id]] for row in scored]
        )

    assert compute_held_out_accuracy(TrainingConfig()) > 0.97
    assert compute_held_out_accuracy(TrainingConfig(factors=0)) < 0.8


def test_individually_neutral_words_get_factors_in_large_vocabulary(spark):
    phrase_labels = {
        "rotten elves": 1,
        "rotten apples": 0,
        "crushed apples": 1,
        "crushed elves": 0,
    }
    rng = random.Random(5)
    words = ["".join(rng.choices("bdfghjkmnqvwxyz", k=8)) for _ in range(5_000)]
    phrases = list(phrase_labels) * 600
    texts = [" ".join([phrase, *rng.sample(words, 10)]) for phrase in phrases]
    assert (
        sum(
            n > 1
            for n in Counter(
                term for text in texts[:2_000] for term in collect_terms(text)[0]
            ).values()
        )
        > 20_000
    )
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity(
        docs,
        create_labels_df(spark, enumerate(map(phrase_labels.get, phrases[:2_000]))),
    )
    scored = score_toxicity(docs.where("doc_id >= 2000"), model).collect()
    assert (
        np.mean(
            [(row.score > 0.5) == phrase_labels[phrases[row.doc_id]] for row in scored]
        )
        > 0.97
    )


def test_handles_edge_case_rows_with_bounded_sample(spark):
    rng = random.Random(2)
    rows = [(n, f"{random_text(rng, 5)} {'dolt' * (n % 5 == 0)}") for n in range(300)]
    long_text = "kind words " * 100_000
    rows += [
        rows[0],
        (300, None),
        (301, ""),
        (302, long_text),
        (303, long_text + "Dolt!"),
        (None, "dolt"),
        (None, "kind"),
    ]
    docs = documents(spark, rows).selectExpr("*", "'mine' AS score")
    edge_case_labels = [(0, 0), (301, None), (None, 1), (302, 7)]
    labels = create_labels_df(
        spark, [(n, int(n % 5 == 0)) for n in range(300)] + edge_case_labels
    )
    model, repartitioned_model = (
        fit_toxicity(df, labels, max_examples=200) for df in (docs, docs.repartition(3))
    )
    assert (model.machine.weights == repartitioned_model.machine.weights).all()

    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert [row[:2] for row in filtered_df.collect()] == [
        row for row in rows if "dolt" not in (row[1] or "").lower()
    ]
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_duplicate_labelled_rows_do_not_change_model(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_ENTRIES", 2_000)
    rng = random.Random(3)
    rows = [(n, f"{random_text(rng, 3)} {'dolt' * (n % 5 == 0)}") for n in range(100)]
    labels = create_labels_df(spark, ((n, int(n % 5 == 0)) for n in range(100)))
    model, skewed_model = (
        fit_toxicity(documents(spark, rows + rows[:1] * copies), labels)
        for copies in (0, 3_000)
    )
    assert skewed_model.terms.tolist() == model.terms.tolist() != []
    assert (skewed_model.machine.weights == model.machine.weights).all()


def test_detects_all_toxic_texts_with_many_duplicates_and_limited_memory(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "MAX_ENTRIES", 4_000)
    rng = random.Random(4)
    insults = [f"{letter}dolt" for letter in "bcdfghjk"]
    rows = [
        (n, f"{random_text(rng, 5)} {insults[n // 5 % 8] * (n % 5 == 0)}")
        for n in range(500)
    ]
    repeated_text = random_text(rng, 200)
    duplicates = [
        (1_000 + n, mutate_words(rng, repeated_text, n % 2)) for n in range(200)
    ]
    labels = create_labels_df(
        spark, ((n, int("dolt" in text)) for n, text in rows[:400] + duplicates)
    )
    original_fit = FactorizationMachine.fit
    counts = []
    monkeypatch.setattr(
        FactorizationMachine,
        "fit",
        lambda *args: counts.append(args[1:3]) or original_fit(*args),
    )
    docs = documents(spark, rows + duplicates)
    filtered_df = drop_toxic(docs, fit_toxicity(docs, labels, max_examples=450))
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n, text in rows + duplicates if "dolt" not in text
    }
    assert counts == [(401, 80)]


def test_factors_are_not_allocated_for_inactive_features():
    num_features = 1_000_000
    labels = np.arange(400) % 2
    features = np.column_stack(
        [labels, np.random.default_rng(1).integers(2, num_features, (400, 20))]
    ).astype(np.int32)
    examples = Examples(np.full(400, 21), features.ravel(), labels)
    penalties = np.full(num_features, 1e4, np.float32)
    penalties[:2] = 1
    tracemalloc.start()
    try:
        fit_result = FactorizationMachine.fit(
            [lambda: examples], 400, 200, penalties, TrainingConfig(steps=16)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 * num_features
    active_features, machine = fit_result
    assert (
        active_features[:2].tolist() == [0, 1]
        and machine.weights[0] < 0 < machine.weights[1]
    )


def test_training_examples_are_not_held_in_driver_memory(spark):
    rng = random.Random(6)
    words = random_text(rng, 2_000).split()
    rows = [
        (n, " ".join(rng.sample(words, 400)) + " dolt" * (n % 5 == 0))
        for n in range(1_500)
    ]
    docs = documents(spark, rows)
    labels = create_labels_df(spark, ((n, int(n % 5 == 0)) for n, _ in rows))
    feature_bytes = 4 * len(rows) * len(collect_terms(rows[0][1])[0])
    tracemalloc.start()
    try:
        model = fit_toxicity(docs, labels)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes - retained_bytes < feature_bytes / 2
    assert {row.doc_id for row in drop_toxic(docs, model).collect()} == {
        n for n, _ in rows if n % 5
    }


def test_distributed_fit_matches_local_fit_with_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_ENTRIES", 5)
    texts = ["you dolt", "such a dolt", "kind words", "such kind words", "you are kind"]
    original_fit = FactorizationMachine.fit
    local_models = []

    def run_on_driver(partition, process_examples):
        return process_examples(toxicity._examples_sorted_by_id(partition.toArrow()))

    def fit_local_and_distributed(partitions, *args):
        monkeypatch.undo()
        assert len(partitions) > len(texts)
        local_models.append(original_fit(partitions, *args[:4], run_on_driver)[1])
        return original_fit(partitions, *args)

    monkeypatch.setattr(FactorizationMachine, "fit", fit_local_and_distributed)
    labels = create_labels_df(
        spark, ((n, int("dolt" in text)) for n, text in enumerate(texts))
    )
    machine = fit_toxicity(documents(spark, enumerate(texts)), labels).machine
    assert machine.weights.any()
    np.testing.assert_equal(vars(machine), vars(local_models[0]))


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), create_labels_df(spark, []))
    assert (
        0 < score_toxicity(documents(spark, [(1, "dolt")]), model).first().score < 0.05
    )


def test_toxicity_query_accuracy_on_held_out_labels(spark):
    folder = sample_folder("sf0.1")
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, folder).collect()
    }
    assert len(scored) == len(records(folder, "SELECT doc_id FROM documents"))
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labelled = [
        (scored[label["doc_id"]], label["toxic"])
        for label in records(folder, "FROM labels")
    ]
    positive_rates = [
        np.mean(
            [row.predicted for row, toxic in labelled if row.held_out and toxic == y]
        )
        for y in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85
