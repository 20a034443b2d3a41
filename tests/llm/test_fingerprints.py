"""Tests for edit distance embedding and clustering, checked against exact edit distances."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import documents, is_link, random_text, mutate_words, shingles
from throng.llm import edit_embedding
from throng.llm.edit_bounds import may_be_within_edit_distance
from throng.llm.edit_embedding import (
    EditEmbedding,
    batch_within_edit_distance,
    is_within_edit_distance,
)
from throng.llm.fingerprints import (
    cluster_by_edit_distance,
    fingerprint,
    fingerprint_similarity,
)

EMBEDDING = EditEmbedding()


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


@settings(deadline=None, max_examples=500)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 12))
def test_is_within_edit_distance_matches_reference(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_batch_verification_accepts_at_exact_distance_and_rejects_below():
    rng = random.Random(5)
    text = random_text(rng, 60)[:200]
    texts = [apply_random_edits(rng, text, rng.randrange(25)) for _ in range(18)]
    texts += [
        "",
        "😀",
        text[70:],
        "ÿ" * 70 + text,
        text[40:] + text[:40],
        "a" * 150,
        "a" * 149 + "b",
    ]
    left_indices, right_indices = np.array(list(combinations(range(len(texts)), 2))).T
    pairs = list(combinations(texts, 2))
    distances = np.array([edit_distance(*pair) for pair in pairs])
    assert (
        batch_within_edit_distance(pairs, distances).all()
        and not batch_within_edit_distance(pairs, distances - 1).any()
    )
    for mask in (distances == distance for distance in np.unique(distances)):
        assert may_be_within_edit_distance(
            texts, left_indices[mask], right_indices[mask], distances[mask]
        ).all()


def test_near_misses_of_duplicate_cluster_are_pruned_before_alignment(monkeypatch):
    aligned = []
    original_reach_ends = edit_embedding._reach_ends
    monkeypatch.setattr(
        edit_embedding,
        "_reach_ends",
        lambda *args: aligned.extend(args[0]) or original_reach_ends(*args),
    )
    rng = random.Random(6)
    text = random_text(rng, 400)[:2000]
    duplicates, near_misses = (
        [apply_random_edits(rng, text, num_edits) for _ in range(40)]
        for num_edits in (20, 170)
    )
    matches = [(text, duplicate) for duplicate in duplicates]
    pairs = [*matches, *product(duplicates, near_misses)]
    assert np.flatnonzero(
        batch_within_edit_distance(pairs, [134] * len(pairs))
    ).tolist() == list(range(len(matches)))
    assert len(aligned) < 2 * len(matches)


def test_fingerprint_is_independent_of_other_texts_in_batch():
    rng = random.Random(1)
    texts = [
        "",
        "x",
        "\0😀ÿ",
        *(random_text(rng, rng.randint(1, 300)) for _ in range(60)),
    ]
    batched = EMBEDDING.fingerprints(texts)
    assert (
        batched == np.concatenate([EMBEDDING.fingerprints([text]) for text in texts])
    ).all()
    assert len(set(map(bytes, batched))) == len(texts) and not batched[0].any()


def test_similarity_decreases_with_edit_distance_and_lsh_recall_reaches_90_percent():
    rng = random.Random(2)
    texts = [random_text(rng, 300)[:1600] for _ in range(300)]
    fingerprints = EMBEDDING.fingerprints(texts)
    matches = [
        fingerprints
        == EMBEDDING.fingerprints([apply_random_edits(rng, text, n) for text in texts])
        for n in (1, 10, 100)
    ]
    assert (
        matches[0].mean()
        > 0.9
        > matches[1].mean()
        > 0.5
        > matches[2].mean()
        > (fingerprints == fingerprints[::-1]).mean()
    )
    # Ten edits is the match threshold for texts of this length.
    assert (
        matches[1]
        .reshape(len(texts), -1, EMBEDDING.band_size)
        .all(axis=2)
        .any(axis=1)
        .mean()
        >= 0.9
    )


def test_fingerprint_samples_cover_entire_long_text(spark):
    prefix, left_suffix, right_suffix = (
        random_text(random.Random(seed), 30_000) for seed in range(3)
    )
    pairs_df = spark.createDataFrame(
        [(prefix + left_suffix, prefix + right_suffix), (None, "")],
        "one string, other string",
    )
    similarities = pairs_df.select(
        fingerprint_similarity(fingerprint(F.col("one")), fingerprint(F.col("other")))
    ).collect()
    assert [row[0] for row in similarities] == [pytest.approx(0.53, abs=0.2), 1.0]


def test_clustering_handles_edge_case_rows(spark):
    rng = random.Random(3)
    text = random_text(rng, 500)
    other_text = random_text(rng, 500)
    rows = [
        (1, text),
        (2, apply_random_edits(rng, text, 2)),
        (3, text),
        (3, text),
        (4, text + "x" * 250),
        (5, other_text),
    ]
    rows += [
        (6, "#" + other_text),
        (7, None),
        (8, ""),
        (9, text + "y" * 40),
        (None, text),
    ]
    clusters = cluster_by_edit_distance(documents(spark, rows)).collect()
    assert len(clusters) == len(rows)
    expected = {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7, 9: 1, None: None}
    assert {row.doc_id: row.class_id for row in clusters} == expected
    assert cluster_by_edit_distance(documents(spark, [])).collect() == []


def test_clusters_near_duplicates_but_not_unrelated_texts(spark):
    rng = random.Random(4)
    pairs = [
        (text, mutate_words(rng, text, 3))
        for text in (random_text(rng, 170) for _ in range(60))
    ]
    assert all(is_link(*map(shingles, pair)) for pair in pairs)
    texts = [text for pair in pairs for text in pair] + ["yes", "yet"]
    labels = [
        row.class_id
        for row in cluster_by_edit_distance(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        all(label // 2 == doc_id // 2 for doc_id, label in enumerate(labels))
        and labels[-1] != labels[-2]
    )
    assert sum(label != doc_id for doc_id, label in enumerate(labels)) >= 0.85 * len(
        pairs
    )
