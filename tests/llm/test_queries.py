"""Tests for corpus queries against their SQL equivalents, and for each pipeline stage against its own input."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    brute_force_components,
    is_link,
    shingles,
    with_conflicting_columns,
)
from tests.support.tables import assert_matches_sql, records, sample_folder
from throng.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, query, sql):
    sf_dir = sample_folder("sf0.01")
    assert_matches_sql(query(spark, sf_dir), sql, sf_dir)


def test_pipeline_end_to_end(spark, tmp_path):
    sf_dir = sample_folder("sf0.01")
    pieces = corpus_pipeline.run(spark, sf_dir, str(tmp_path)).collect()
    tables = [queries.read_table(spark, sf_dir, "documents")]
    tables += [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    raw, non_toxic, deduplicated, redacted = (
        {row.doc_id: row for row in table.collect()} for table in tables[:-1]
    )
    mixed = tables[-1].collect()

    dropped_by_label = Counter(
        label["toxic"]
        for label in records(sf_dir, "FROM labels")
        if label["doc_id"] not in non_toxic
    )
    assert (
        non_toxic.items() <= raw.items()
        and dropped_by_label[1] > 3 * dropped_by_label[0]
    )

    clusters = brute_force_components(
        {doc_id: shingles(row.text) for doc_id, row in non_toxic.items()}, is_link
    )
    assert (
        deduplicated
        == {doc_id: non_toxic[doc_id] for doc_id in clusters.values()}
        != non_toxic
    )

    has_secret = re.compile(r'token = "|AKIA|[0-9a-fA-F]{24}').search
    changed_ids = {
        doc_id for doc_id, row in deduplicated.items() if redacted[doc_id] != row
    }
    assert changed_ids and changed_ids == {
        doc_id for doc_id, row in deduplicated.items() if has_secret(row.text)
    }
    assert all(
        row.n_chars == len(row.text) and not has_secret(row.text)
        for row in redacted.values()
    )

    assert set(mixed) <= set(redacted.values()) and max(Counter(mixed).values()) == 2
    input_words, sampled_words = (
        sum(len(row.text.split()) for row in rows)
        for rows in (redacted.values(), mixed)
    )
    assert sampled_words == pytest.approx(1.5 * input_words, rel=0.02)

    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, is_empty):
    # The toxic word and the password are synthetic test data.
    rows = [
        (n, f"item{n} {'dolt' * (n % 5 == 0)}", "en", "web", None) for n in range(100)
    ]
    rows += [
        rows[1],
        (100, None, None, None, None),
        (101, "", "", "", 0),
        (None, "no id", "en", "web", 5),
    ]
    rows += [
        (102, "long " * 100_000 + "password=hunter22", "en", "web", 500_017),
        (103, "ITEM1", "en", None, 5),
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(100)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = with_conflicting_columns(
        spark.createDataFrame([] if is_empty else rows, schema)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    redacted_df, mixed_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("secrets", "mixing")
    )
    expected = {
        row for row in rows if "dolt" not in (row[1] or "") and row[0] not in (102, 103)
    }
    expected.add((102, "long " * 100_000 + "[REDACTED]", "en", "web", 500_010))
    assert Counter(row[:5] for row in redacted_df.collect()) == Counter(
        () if is_empty else expected
    )
    assert mixed_df.dtypes == docs.dtypes
    assert sum(piece.start == 0 for piece in pieces) == mixed_df.count()
