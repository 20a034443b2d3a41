"""Round-trip tests for sequence packing: packed pieces must reproduce the tokenizer's token ids."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, with_task_failures, random_text
from tests.support.tables import records, sample_folder
from throng.llm import packing, queries, tokens
from throng.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from throng.llm.tokens import Encoder

EDGE_CASE_STRINGS = [
    " ",
    "\t",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "́",
    "'s",
    "'",
    "Σ",
    "İ",
    "e",
    "It",
    "12",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module")
def encoder():
    return queries.load_corpus_encoder()


@pytest.fixture(scope="module")
def ids_of(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def check_sequence_lengths(pieces, capacity):
    """Assert that each sequence is contiguous from offset 0 and fits in `capacity`, and return the lengths."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    lengths = []
    for sequence_pieces in sequences.values():
        *offsets, length = accumulate((p.length for p in sequence_pieces), initial=0)
        assert offsets == [p.offset for p in sequence_pieces] and length <= capacity
        lengths.append(length)
    return lengths


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
    ] == list(map(ids_of, texts))


def test_encoder_handles_full_word_cache_and_whitespace_preserving_tokenizer(
    ids_of, monkeypatch
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 500)
    small_cache_encoder = queries.load_corpus_encoder()
    byte_bpe_encoder = Encoder.load("byte_bpe_50k.json", 7)
    for text in ("one two", random_text(random.Random(1), 600), "two  three"):
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
    assert byte_bpe_encoder.encode(pa.array([text]))[0].tolist() == [
        *Tokenizer.from_str(byte_bpe_encoder.definition).encode(text).ids,
        7,
    ]


def test_best_fit_selects_tightest_window_and_evicts_fullest():
    windows = list(pack_best_fit(zip("abcdef", [5, 7, 2, 6, 5, 1]), 10, 2))
    assert [window.pieces for window in windows] == [
        [("b", 0), ("c", 7)],
        [("a", 0), ("e", 5)],
        [("d", 0), ("f", 6)],
    ]
    assert [window.is_leftover for window in windows] == [False, False, True]


def test_packing_handles_edge_case_rows_and_task_retries(spark, ids_of, monkeypatch):
    monkeypatch.setattr(packing, "PARTITIONS_PER_MERGE", 3)
    rng = random.Random(4)
    rows = [(n, random_text(rng, rng.randint(1, 30))) for n in range(100)]
    rows += [
        rows[0],
        (100, None),
        (101, ""),
        (None, "no id"),
        (102, random_text(rng, 30_000)),
        (103, "a " * 63),
    ]
    packed_df = pack_documents(
        with_task_failures(documents(spark, rows)),
        queries.load_corpus_encoder(),
        64,
        open_windows=4,
    )
    pieces = packed_df.collect()
    tokenized_docs = ((doc_id, ids_of(text)) for doc_id, text in rows)
    assert Counter(
        (p.doc_id, p.start, p.doc_tokens, *np.frombuffer(p.ids, "<u4")) for p in pieces
    ) == Counter(
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64).collect()
    }
    assert len(sequences) == len(check_sequence_lengths(pieces, 64))
    for piece in pieces:
        ids, num_tokens = sequences[piece.sequence_id].input_ids, sum(
            sequences[piece.sequence_id].lengths
        )
        assert (
            ids[piece.offset : piece.offset + piece.length]
            == np.frombuffer(piece.ids, "<u4").tolist()
        )
        assert len(ids) == (
            num_tokens if num_tokens.bit_count() == 1 else 64
        ) and not any(ids[num_tokens:])


def test_merges_partial_sequences_across_partitions_and_skips_padding_at_power_of_two(
    spark,
):
    docs = documents(spark, [(n, "word") for n in range(4)]).repartition(4)
    (sequence,) = assemble_sequences(
        pack_documents(docs, queries.load_corpus_encoder(), 64), 64
    ).collect()
    assert len(sequence.input_ids) == 8
    assert (
        pack_documents(docs.limit(0), queries.load_corpus_encoder(), 64).collect() == []
    )


def test_packed_pieces_query_matches_tokenizer_and_fills_sequences(spark, ids_of):
    sf_dir = sample_folder("sf0.01")
    ids_by_doc = {
        doc["doc_id"]: np.array(ids_of(doc["text"]), "<u4")
        for doc in records(sf_dir, "FROM documents")
    }
    pieces = queries.packed_pieces(spark, sf_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
            len(ids),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 4096)
    )
    lengths = check_sequence_lengths(pieces, 4096)
    assert sum(lengths) > 0.98 * 4096 * len(lengths)
