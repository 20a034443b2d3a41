"""Tests for repeated substring removal, checked against brute-force substring counts."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    with_task_failures,
    random_text,
    brute_force_repeated_spans,
    mutate_words,
)
from tests.support.tables import records, sample_folder
from throng.llm import queries, repeats
from throng.llm.prefix_free import PrefixFreeParser
from throng.llm.repeats import remove_repeats

TEXTS = st.lists(
    st.lists(st.sampled_from([0, 97, 98, 255]), max_size=80).map(bytes),
    min_size=1,
    max_size=4,
)


def without(text, spans):
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def assert_matches_brute_force(docs, min_length):
    rows = remove_repeats(docs, min_length).collect()
    texts = [(row.text or "").encode() for row in rows]
    assert len(rows) == docs.count()
    for row, text, spans in zip(
        rows, texts, brute_force_repeated_spans(texts, min_length)
    ):
        assert (row.repeats, row.kept) == (spans, without(text, spans))
    return rows


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(2, 24))
def test_prefix_free_parse_suffix_order_matches_naive_sort(texts, depth):
    texts, parser = [*texts, texts[0] + bytes(depth)], PrefixFreeParser(depth)
    phrases = [
        (text, *phrase) for text in texts for phrase in zip(*parser.phrases(text))
    ]
    contexts = [parser.context(*phrase) for phrase in phrases]
    context_ids, offsets, differs_from_prev = parser.sort_suffixes(
        contexts, np.array([lead for *_, lead in phrases])
    )
    suffixes = [
        contexts[context_id][offset : offset + depth]
        for context_id, offset in zip(context_ids, offsets)
    ]
    assert suffixes == sorted(
        text[i : i + depth] for text in texts for i in range(len(text) - depth + 1)
    )
    assert differs_from_prev.tolist() == [
        suffix != prev for suffix, prev in zip(suffixes, [None, *suffixes])
    ]


def test_remove_repeats_handles_edge_case_rows(spark):
    rng = random.Random(1)
    passage, duplicate_text, repeated_text = (random_text(rng, 60) for _ in range(3))
    min_length_text = "".join(rng.choices("abcdefgh", k=200))
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, duplicate_text),
        (5, duplicate_text),
        (None, f"<{passage}>"),
        (None, f"[{passage}]"),
        (6, f"{repeated_text}|{repeated_text}"),
        (7, "a" * 200),
        (8, "b" * 201),
        (9, f"x{min_length_text}y"),
        (9, f"p{min_length_text}q"),
        (10, f"r{min_length_text[:199]}s"),
        (11, f"é{passage}è"),
        (12, f"ũ{passage}é"),
        (13, "ab" * 200_000 + random_text(rng, 40_000) + passage),
    ]
    docs = documents(spark, rows).selectExpr("*", "1 AS repeats", "2 AS kept")
    result = {row.doc_id: row for row in assert_matches_brute_force(docs, 200)}
    assert [result[doc_id].repeats for doc_id in (7, 8, 9, 10)] == [
        [],
        [(0, 201)],
        [(1, 201)],
        [],
    ]
    assert sorted(result[1].asDict()) == sorted(docs.columns)


def test_sharding_skewed_triggers_matches_brute_force_with_task_retries(
    spark, session_settings, monkeypatch
):
    monkeypatch.setattr(repeats, "SHARD_PHRASES", 16)
    rng = random.Random(2)
    passage = random_text(rng, 12)
    texts = [
        f"{random_text(rng, 2)} {mutate_words(rng, passage, n % 2)} {random_text(rng, 2)}"
        for n in range(150)
    ]
    with session_settings({"spark.throng.broadcastBytes": "0"}):
        assert_matches_brute_force(
            with_task_failures(documents(spark, enumerate(texts))), 40
        )


def test_handles_empty_input_and_rejects_invalid_length(spark):
    assert assert_matches_brute_force(documents(spark, []), 200) == []
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), 1)


def test_repeated_passages_query_matches_brute_force(spark):
    sf_dir = sample_folder("sf0.001")
    docs = records(sf_dir, "FROM documents")
    texts = [doc["text"].encode() for doc in docs]
    expected = []
    for doc, text, spans in zip(docs, texts, brute_force_repeated_spans(texts, 200)):
        deduplicated = without(text, spans)
        expected.append(
            (
                doc["doc_id"],
                len(text),
                len(text) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert sorted(queries.repeated_passages(spark, sf_dir).collect()) == sorted(
        expected
    )
