import json

import pytest

from tests.support.examples import table
from tests.support.tables import (
    assert_matches_sql,
    collect_row_counts,
    records,
    sample_folder,
)
from throng import InvalidTaxonomy, load_edges, read_taxonomy
from throng.queries.taxonomies import taxonomy_edges
from throng.queries.taxonomies_sql import TAXONOMY_EDGES
from throng.sources.documents import (
    flatten_documents,
    load_taxonomy,
    validate_documents,
)


def node(label, *children):
    return {"parent": label, "leaves": list(children)}


def document(**trees):
    return json.dumps(trees)


# The invalid documents are synthetic test data.
STATUSES = {
    "": "bad_json",
    document(a=node("Any"))[:-2]: "bad_json",
    document(a=node("Any")) + " trailing": "bad_json",
    document(a=node("Any")) + ", {}": "bad_json",
    document(a=node("Any")) + "]": "bad_json",
    document(a=node("Any")) + ", 1] junk": "bad_json",
    document(a=node("Any") | {"note": float("nan")}): "bad_json",
    "{'a': 1}": "bad_json",
    '{"a": {"note": 1, "parent": "Any", "note": 2, "leaves": []}}': "valid",
    '{"a": {"parent": "\\ud800", "leaves": []}}': "bad_shape",
    "{}": "bad_shape",
    "null": "bad_shape",
    "7": "bad_shape",
    json.dumps([node("Any")]): "bad_shape",
    document(a=None): "bad_shape",
    document(a=node(1)): "bad_shape",
    document(a=node("Any", node(None))): "bad_shape",
    document(a=node("Any", None)): "bad_shape",
    document(a=node("Any", json.dumps(node("x")))): "bad_shape",
    document(a=node("Any", {"parent": "x"})): "bad_shape",
    document(a={"parent": "Any", "leaves": "[]"}): "bad_shape",
    document(a={"parent": "Any", "leaves": {}}): "bad_shape",
    document(a=node("Any", node("Any"), {"leaves": []})): "bad_shape",
    document(a=node("Any", node("x", node("Any")))): "duplicate_label",
    document(a=node("é", node("?"))).replace("?", "é"): "duplicate_label",
    document(a=node("Any")): "valid",
    document(
        a=node("Any", node("x"), node("X"), node("")), b=node("Any", node("x"))
    ): "valid",
    document(a={"leaves": [], "note": [1], "parent": "Any"}): "valid",
}


def documents(spark, bodies):
    return table(spark, [{"taxonomy": body, "body": body} for body in bodies])


def test_assigns_first_matching_status_to_each_document(spark):
    assert (
        dict(
            validate_documents(documents(spark, STATUSES))
            .select("taxonomy", "status")
            .collect()
        )
        == STATUSES
    )


def test_flatten_skips_invalid_documents(spark):
    flattened = {
        row.taxonomy for row in flatten_documents(documents(spark, STATUSES)).collect()
    }
    assert flattened == {body for body, status in STATUSES.items() if status == "valid"}


def test_size_metrics_count_all_nodes_and_distinct_duplicate_labels(spark):
    body = document(a=node("Any", node("x"), node("x", node("x"))), b=node("Any"))
    assert collect_row_counts(validate_documents(documents(spark, [body]))) == {
        (body, "duplicate_label", 2, 5, 3, 2, 1): 1
    }


def test_parses_deeply_nested_tree_without_truncation(spark):
    tree = node("0")
    for level in range(1, 521):
        tree = node(str(level), tree)
    body = document(a=tree)
    assert load_taxonomy(documents(spark, [body]), body, ["a"]).labels == [
        str(n) for n in range(520, -1, -1)
    ]
    assert flatten_documents(documents(spark, [body])).count() == 521
    assert (
        validate_documents(documents(spark, ["[" * 200_000 + "]" * 200_000]))
        .first()
        .status
        == "too_deep"
    )


def test_read_taxonomy_preserves_sibling_order(spark, tmp_path):
    labels = [str(n) for n in range(12, 0, -1)]
    path = tmp_path / "one tree+.json"
    path.write_text(json.dumps({"a": node("Any", *map(node, labels))}, indent=2))
    assert read_taxonomy(spark, str(path), ["a"]).labels == ["Any", *labels]


@pytest.mark.parametrize(
    ("name", "complaint"), [("{}", "bad_shape"), ("absent", "missing")]
)
def test_load_taxonomy_error_includes_reason(spark, name, complaint):
    with pytest.raises(InvalidTaxonomy, match=complaint):
        load_taxonomy(documents(spark, ["{}"]), name, ["a"])


def test_json_directory_and_table_flatten_to_same_edges(spark, tmp_path):
    data_dir = sample_folder("sf0.001")
    for row in records(data_dir, "FROM taxonomy_docs"):
        (tmp_path / f"{row['taxonomy']}.json").write_text(row["body"], encoding="utf-8")
    assert_matches_sql(taxonomy_edges(spark, str(tmp_path)), TAXONOMY_EDGES, data_dir)


def test_load_edges_sorts_by_ordinal_with_fallback_to_label(spark):
    edges_df = flatten_documents(
        documents(spark, [document(a=node("Any", node("z"), node("b")))])
    )
    assert load_edges(edges_df, ["a"]).labels == ["Any", "z", "b"]
    assert load_edges(edges_df.drop("ordinal"), ["a"]).labels == ["Any", "b", "z"]
