import unicodedata

import pytest

from tests.support.examples import TREES, random_people, table
from tests.support.tables import collect_row_counts
from throng import Cut, InvalidCut, Microdata, Taxonomy, generalize, generalize_to_level
from throng.datasets import adult
from throng.operators import matching

EDUCATION = adult.taxonomy().select(["education"])


def labels(spark, values, cut):
    (attribute,) = cut.taxonomy.attributes
    return dict(
        generalize(
            table(spark, [{attribute: value} for value in values]), cut
        ).collect()
    )


@pytest.mark.parametrize(
    ("root", "value", "level", "ancestor"),
    [
        ("Any", "5th-6th", 0, "Any"),
        ("Without-Post-Secondary", "10th", 0, "Without-Post-Secondary"),
        ("Without-Post-Secondary", "Preschool", 0, "Without-Post-Secondary"),
        ("Post-secondary", "Assoc-voc ", 0, "Post-secondary"),
        ("Without-Post-Secondary", "University", 0, None),
        ("Post-secondary", "Elementary", 0, None),
        ("Without-Post-Secondary", None, 0, None),
        ("Any", "9th", 2, "Secondary"),
        ("Any", "Preschool", 3, "Any"),
        ("Any", "University", 1, "Post-secondary"),
        ("Any", "Any", 0, None),
    ],
)
def test_generalizes_to_ancestor_at_subtree_level(spark, root, value, level, ancestor):
    df = generalize_to_level(
        table(spark, [{"education": value}]), EDUCATION.branch("education", root), level
    )
    assert df.first().education_generalized == ancestor


def test_rejects_negative_level(spark):
    with pytest.raises(ValueError, match="negative"):
        generalize_to_level(table(spark, [{"education": "9th"}]), EDUCATION, -1)


def test_trims_only_spaces_and_c0_control_characters(spark):
    cut = Cut.finest(Taxonomy.from_children({"a": {"Any": ["é", " padded"]}}))
    expected = {
        "\t\0 é\r\n\x1f": "é",
        "é\xa0": None,
        "É": None,
        unicodedata.normalize("NFD", "é"): None,
        " padded": None,
        "": None,
    }
    assert labels(spark, expected, cut) == expected


def test_value_above_cut_keeps_its_label(spark):
    cut = Cut(EDUCATION).split(EDUCATION.codes["education", "University"])
    expected = {
        " University": "University",
        "Masters": "Post-grad",
        "Secondary": "Without-Post-Secondary",
    }
    assert labels(spark, expected, cut) == expected


def test_rejects_cut_from_different_taxonomy(spark):
    with pytest.raises(InvalidCut):
        Microdata.of(table(spark, [{"education": "9th"}]), EDUCATION).under(
            Cut(adult.taxonomy())
        )


def test_labels_are_not_interpreted_as_sql(spark):
    unsafe_labels = [
        label
        for tree in TREES.values()
        for children in tree.values()
        for label in children
        if label != "Other"
    ]
    unsafe_labels += ["'); --", "{x}", "%s", "😀", "r'", "\\"]
    cut = Cut.finest(Taxonomy.from_children({"a": {"Any": unsafe_labels}}))
    assert labels(spark, unsafe_labels, cut) == dict(zip(unsafe_labels, unsafe_labels))


def test_supports_special_characters_in_column_names_and_non_string_types(spark):
    df = spark.range(3).selectExpr("id AS `zip.code`", "id AS `row count`")
    cut = Cut.at_depth(
        Taxonomy.from_children({"zip.code": {"Any": ["low"], "low": ["0", "1"]}}), 1
    )
    assert collect_row_counts(generalize(df, cut)) == {
        (0, 0, "low"): 1,
        (1, 1, "low"): 1,
        (2, 2, None): 1,
    }


def test_join_for_large_trees_matches_inline_lookup(spark, monkeypatch):
    people_df = table(spark, random_people(1, 300))
    cut = Cut.at_depth(Taxonomy.from_children(TREES), 2)
    inline_counts = collect_row_counts(generalize(people_df, cut))
    monkeypatch.setattr(matching, "MAX_INLINE_LABELS", 5)
    assert collect_row_counts(generalize(people_df, cut)) == inline_counts
