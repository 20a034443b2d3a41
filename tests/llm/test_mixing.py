"""Tests for source mixing against iteratively redistributed targets, and for the cube method's invariants."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_task_failures, with_conflicting_columns
from tests.support.tables import collect_row_counts, records, sample_folder
from throng.llm import mixing, queries
from throng.llm.mixing import (
    run_flight_phase,
    mix_sources,
    plan_mix,
    round_robin_weights,
)
from throng.llm.tasks import random_uint64


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def create_docs_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, text string")
    )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = -np.sort(-rng.integers(0, 30, 40))
    row_counts = rng.integers(1, 3, 40)
    probabilities = rng.random(40)
    results = np.array(
        [
            run_flight_phase(
                probabilities, sizes, row_counts, random_uint64(seed, 40), until=2
            )
            for seed in range(1500)
        ]
    )
    assert ((results > 0) & (results < 1)).sum(axis=1).max() <= 2
    assert results @ (sizes * row_counts) == pytest.approx(
        probabilities @ (sizes * row_counts)
    )
    assert results @ row_counts == pytest.approx(probabilities @ row_counts)
    assert results.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_skewed_source_is_balanced_in_chunks_and_plan_is_deterministic(
    spark, session_settings, monkeypatch
):
    monkeypatch.setattr(mixing, "PART_SIZE", 100)
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", None], [20, 1, 6, 5, 3, 5], k=3000
    )
    rows = [
        (n, source, "w " * int(rng.lognormvariate(3, 1)))
        for n, source in enumerate(sources)
    ]
    docs = create_docs_df(spark, rows)
    plan = plan_mix(docs, round_robin_weights(3, 1, 2), 1.5).collect()

    sizes = {
        source: sum(
            len(text.split()) for _, row_source, text in rows if row_source == source
        )
        for source in set(sources)
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, rel=0.01
        )
        sampling_rate = target / sizes[source]
        assert sum(row.copies for row in source_rows) == pytest.approx(
            len(source_rows) * sampling_rate, abs=mixing.LANDING_SIZE
        )
        assert all(abs(row.copies - sampling_rate) < 1 for row in source_rows)
    with session_settings({"spark.throng.broadcastBytes": "0"}):
        assert sorted(
            plan_mix(
                with_task_failures(docs.repartition(5)),
                round_robin_weights(3, 1, 2),
                1.5,
            ).collect()
        ) == sorted(plan)


def test_many_sources_are_ranked_and_capped_across_partitions(spark, session_settings):
    rng = random.Random(2)
    sizes = {
        source: int(rng.lognormvariate(3, 1.5))
        for source in [None, *map(str, range(400))]
    }
    docs = create_docs_df(
        spark,
        [(n, source, "w " * size) for n, (source, size) in enumerate(sizes.items())],
    )
    with session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = plan_mix(docs, round_robin_weights(3, 1, 2), 1.5).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        compute_expected_targets(sizes), rel=1e-12
    )


def test_upsamples_edge_case_rows_as_planned_and_preserves_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "x"),
        (None, None, "w " * 100_000),
        (2, "a", None),
    ]
    docs = create_docs_df(spark, [*rows, (3, "wordless", ""), (4, "unwanted", "x y z")])
    weight = F.when(~F.col("source").eqNullSafe("unwanted"), 1)
    plan_df = plan_mix(docs, weight, budget=5).select("doc_id", "size", "copies")
    upsampled_rows = [(1, 2, 2), (1, 2, 2), (None, 1, 2), (None, 100_000, 2), (2, 0, 2)]
    assert collect_row_counts(plan_df) == Counter(
        [*upsampled_rows, (3, 0, 0), (4, 3, 0)]
    )
    mixed_df = mix_sources(docs, weight, budget=5)
    assert mixed_df.columns == docs.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(rows * 2)
    assert mix_sources(create_docs_df(spark, []), weight).collect() == []


def test_source_mix_query_meets_expected_targets(spark):
    sf_dir = sample_folder("sf0.01")
    docs = {doc["doc_id"]: doc for doc in records(sf_dir, "FROM documents")}
    mix = queries.source_mix(spark, sf_dir).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in mix:
        doc = docs[row.doc_id]
        assert row.size == len(doc["text"].encode().split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[doc["source"]] += row.size
        sampled_sizes[doc["source"]] += row.taken
    assert len(mix) == len(docs)
    assert {docs[row.doc_id]["source"]: row.target for row in mix} == pytest.approx(
        compute_expected_targets(sizes)
    )
    assert dict(sampled_sizes) == pytest.approx(
        compute_expected_targets(sizes), rel=0.02
    )
