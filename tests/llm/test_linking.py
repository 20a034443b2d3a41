"""Tests for near-duplicate candidate pair generation, including intermediate row counts and shuffles."""

import random
import re

import pytest

from tests.llm.support import documents, random_text
from throng.llm import linking
from throng.llm.fingerprints import cluster_by_edit_distance
from throng.toolkit import joins


def get_output_row_counts(plan):
    """Yield the output row count of each operator that reports one in an executed plan."""
    if plan.metrics().contains("numOutputRows"):
        yield plan.metrics().apply("numOutputRows").value()
    for i in range(plan.children().size()):
        yield from get_output_row_counts(plan.children().apply(i))


@pytest.mark.parametrize(("copies", "sure_distance"), [(60, 0), (240, 0), (240, 6)])
def test_top_candidate_pairs_use_at_most_one_row_per_text_and_bucket(
    spark, session_settings, monkeypatch, copies, sure_distance
):
    rng = random.Random(9)
    criteria = linking.MatchCriteria(9, sure_distance, bytes, list)
    # Synthetic sketches. Those with many bits set have few or no candidates.
    sketches = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 12)))
        for _ in range(copies)
    ]
    buckets = [rng.sample(range(copies), size) for size in [2, 3, *[copies // 2] * 12]]
    expected = []
    for doc_id in range(copies):
        candidates = {
            other_id for ids in buckets if doc_id in ids for other_id in ids
        } - {doc_id}
        ranked = sorted(
            (
                max((sketches[doc_id] ^ sketches[other_id]).bit_count(), sure_distance),
                other_id,
            )
            for other_id in candidates
        )
        top_k = ranked[: linking.PROPOSALS]
        expected += [
            (min(doc_id, other_id), max(doc_id, other_id))
            for distance, other_id in top_k
            if distance <= criteria.max_distance
        ]

    rows = [
        (bucket, member_id, len(ids), sketches[member_id].to_bytes(8))
        for bucket, ids in enumerate(buckets)
        for member_id in ids
    ]
    monkeypatch.setattr(linking, "materialize", lambda df: df)
    with session_settings({"spark.sql.adaptive.enabled": "false"}):
        pairs_df = linking._generate_candidate_pairs(
            spark.createDataFrame(
                rows, "bucket long, id long, size long, sketch binary"
            ),
            criteria,
        )
        assert sorted(pairs_df.collect()) == sorted(expected)
        assert max(
            get_output_row_counts(pairs_df._jdf.queryExecution().executedPlan())
        ) == len(rows)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.DEFAULT_BROADCAST_BYTES])
def test_texts_are_shuffled_by_id_once_for_both_passes(
    spark, session_settings, monkeypatch, capsys, broadcast_bytes
):
    rng = random.Random(3)
    text = random_text(rng, 500)
    other_text = random_text(rng, 500)
    # Id 4 is a near miss that triggers the second pass. Id 3 has two texts, which must be matched independently.
    rows = [
        (1, other_text),
        (2, text),
        (3, text + "y" * 40),
        (3, other_text),
        (4, text + "x" * 250),
        (5, None),
        (None, text),
    ]
    original_checkpoint = joins.checkpoint
    monkeypatch.setattr(
        joins,
        "checkpoint",
        lambda df: df.explain("formatted") or original_checkpoint(df),
    )
    with session_settings(
        {
            joins.BROADCAST_BYTES_CONF_KEY: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        clusters_df = (
            cluster_by_edit_distance(documents(spark, rows))
            .select("doc_id", "class_id")
            .orderBy("doc_id", "class_id")
        )
    assert clusters_df.collect() == [
        (None, None),
        (1, 1),
        (2, 2),
        (3, 1),
        (3, 2),
        (4, 4),
        (5, 5),
    ]
    text_shuffle_pattern = (
        r"\) Exchange\nInput.* text#.*\nArguments: hashpartitioning\((\w+)"
    )
    assert re.findall(text_shuffle_pattern, capsys.readouterr().out) == [
        "id",
        "cell",
        "tile",
    ]
