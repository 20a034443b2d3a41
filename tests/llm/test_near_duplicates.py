"""Tests for near-duplicate clustering, checked against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    brute_force_components,
    documents,
    with_task_failures,
    is_link,
    random_text,
    mutate_words,
    shingles,
)
from throng.llm import linking
from throng.llm.components import connected_components
from throng.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def assert_matches_brute_force(docs, texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    labels = brute_force_components(shingle_sets, is_link)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]
    assert sorted(cluster_near_duplicates(docs).collect()) == sorted(expected)


def test_odd_sketches_estimate_high_similarity_and_prefilter_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    rng = np.random.default_rng(1)
    for num_shared, tolerance in [(80, 0.04), (96, 0.02), (100, 1e-9)]:
        distances = []
        for _ in range(500):
            union, num_exclusive = (
                rng.integers(0, 2**64, 100, np.uint64),
                (100 - num_shared) // 2,
            )
            signatures = [
                config.samples(subset)
                for subset in (union[num_exclusive:], union[: 100 - num_exclusive])
            ]
            left, right = (
                int.from_bytes(config.odd_sketch(signature)) for signature in signatures
            )
            distances.append((left ^ right).bit_count())
            assert (
                config.buckets(signatures[0]) == config.buckets(signatures[1])
            ).any()
        errors = np.array(
            [config.estimate(distance) - num_shared / 100 for distance in distances]
        )
        assert np.sqrt((errors**2).mean()) < tolerance
        assert max(distances) <= config.link_test().max_distance


@pytest.mark.parametrize(("words", "count"), [(13, 150), (300, 150), (40_000, 10)])
def test_full_set_sketches_prune_most_near_misses_without_false_negatives(words, count):
    config, rng = SimilarityConfig(), random.Random(4)
    original = random_text(rng, words)
    texts = (
        mutate_words(rng, original, rng.randint(0, words // 40 + 1))
        for _ in range(count)
    )
    shingle_sets = [config.shingles(text.encode()) for text in texts]
    is_match = np.array(
        [
            [config.is_link(left, right) for right in shingle_sets]
            for left in shingle_sets
        ]
    )
    is_candidate = config.may_link(shingle_sets)
    assert is_candidate[is_match].all() and is_candidate[~is_match].mean() < 0.2


def test_large_clusters_near_threshold_match_brute_force_with_small_tiles_and_task_retries(
    spark, monkeypatch
):
    for name, value in {
        "CHUNK_SKETCHES": 4,
        "PROPOSALS": 1,
        "CHUNK_TEXTS": 4,
        "CONFIRM_PAIRS": 100,
    }.items():
        monkeypatch.setattr(linking, name, value)
    rng = random.Random(5)
    dense_base = random_text(rng, 300)
    sparse_base = random_text(rng, 70)
    chain_words = random_text(rng, 400).split()
    texts = [mutate_words(rng, dense_base, rng.choice([1, 1, 7])) for _ in range(60)]
    texts += [mutate_words(rng, sparse_base, rng.choice([1, 2])) for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_matches_brute_force(
        with_task_failures(documents(spark, texts.items())), texts
    )


def test_edge_case_texts_and_pair_at_exact_threshold_with_broadcast_disabled(
    spark, session_settings
):
    rng = random.Random(6)
    long_text = random_text(rng, 200_000)
    texts = [
        None,
        None,
        "",
        " \t",
        "One two",
        "one\x0btwo ",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "so " * 5,
        "so " * 50,
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts += [long_text, mutate_words(rng, long_text, 9)]
    with session_settings({"spark.throng.broadcastBytes": "0"}):
        assert_matches_brute_force(
            documents(spark, enumerate(texts)), dict(enumerate(texts))
        )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a copy"),
        (3, "a copy"),
        (4, "A copy"),
        (5, None),
        (6, None),
        (None, "a copy"),
        (None, "a copy"),
    ]
    text = random_text(random.Random(8), 100)
    docs = documents(
        spark, [*rows, (7, text), (7, text), (8, f"{text} more"), (8, f"{text} more")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        3,
        5,
        6,
        7,
    ]
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_connected_components_on_permuted_path_and_star_graphs(spark):
    path = random.Random(7).sample(range(60), 60)
    edges = [sorted(edge) for edge in zip(path, path[1:])] + [
        (leaf, 999) for leaf in range(500, 600)
    ]
    labels = connected_components(
        spark.createDataFrame(edges * 2, "low long, high long")
    ).df.collect()
    assert sorted(labels) == [(node, 0) for node in range(1, 60)] + [
        (node, 500) for node in [*range(501, 600), 999]
    ]


def test_different_texts_with_same_id_are_deduplicated_independently(spark):
    text_a, text_b, text_c = (
        random_text(random.Random(seed), 100) for seed in range(3)
    )
    rows = [
        (1, text_a),
        (1, text_b),
        (1, text_b),
        (2, f"{text_a} more"),
        (3, f"{text_b} more"),
        (3, "a clean text"),
    ]
    rows += [(4, text_c), (4, f"{text_c} more"), (5, "same words"), (5, "Same words")]
    clusters = (
        cluster_near_duplicates(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(clusters) == [
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 3),
        (4, 4),
        (4, 4),
        (5, 5),
        (5, 5),
    ]
    deduplicated = sorted(
        row[:2] for row in drop_near_duplicates(documents(spark, rows)).collect()
    )
    assert deduplicated[:3] == sorted([(1, text_a), (1, text_b), (3, "a clean text")])
    assert [doc_id for doc_id, _ in deduplicated[3:]] == [4, 5]
