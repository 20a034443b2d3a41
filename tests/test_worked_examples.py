"""Test the audit queries against hand-calculated results on a small synthetic dataset."""

import json
from itertools import product

import pytest

from tests.support.tables import assert_same_rows
from throng.datasets.census import QIDS
from throng.queries import risks, scores, taxonomies, usefulness
from throng.queries.office import SCHEMAS

# The other six quasi-identifiers have the constant value 'x'.
TREES = {
    "education": {"School": ["Primary", "Secondary"], "College": ["Degree"]},
    "occupation": {"Desk": ["Clerk", "Notary"], "Hand": ["Smith"]},
}
RECORDS = {
    ("Primary", "Clerk", "<=50K"): 100,
    ("Secondary", "Clerk", "<=50K"): 20,
    ("Secondary", "Smith", "<=50K"): 30,
    ("Degree", "Clerk", ">50K"): 40,
    ("Degree", "Smith", ">50K"): 108,
    ("?", "?", "<=50K"): 1,
}
DUPLICATE_RECORD = {
    "record_id": -1,
    "age": 77,
    "education": "Degree",
    "occupation": "Smith",
    "income": ">50K",
}
SPLIT_ROOTS = {
    "coarse": [],
    "fine": ["education"],
    "regional": ["occupation"],
    "standard": list(TREES),
}
DRAFT_CUT = [
    ("education", "School"),
    ("education", "Primary"),
    ("education", "Nowhere"),
    ("pet", "Dog"),
]
REGISTER = [
    (1, 77, "Degree", " Smith"),
    (2, 30, "Primary", "Clerk"),
    (3, 30, "School", "Notary"),
    (4, None, "Secondary", "Smith"),
    (5, 30, "?", "?"),
]


def node(label, subtrees=()):
    children = (
        subtrees.items()
        if isinstance(subtrees, dict)
        else ((child,) for child in subtrees)
    )
    return {"parent": label, "leaves": [node(*child) for child in children]}


@pytest.fixture(scope="module")
def office(spark, tmp_path_factory):
    defaults = dict.fromkeys(QIDS, "x") | {"area_id": 1, "age": 30}
    records = [
        dict(zip([*TREES, "income"], values))
        for values, count in RECORDS.items()
        for _ in range(count)
    ]
    cut_nodes = [
        (name, attribute, label)
        for (name, split_attributes), attribute in product(SPLIT_ROOTS.items(), QIDS)
        for label in (TREES[attribute] if attribute in split_attributes else ["Any"])
    ]
    tables = {
        "census": [
            defaults | {"record_id": n} | record
            for n, record in enumerate([*records, DUPLICATE_RECORD, DUPLICATE_RECORD])
        ],
        "taxonomy_docs": [
            (
                "main",
                json.dumps(
                    {name: node("Any", TREES.get(name, ["x"])) for name in QIDS}
                ),
            )
        ],
        "cut_nodes": cut_nodes + [("draft", *entry) for entry in DRAFT_CUT],
        "public_register": [
            defaults | dict(zip(["entry_id", "age", *TREES], entry))
            for entry in REGISTER
        ],
    }
    folder = tmp_path_factory.mktemp("office")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return spark, str(folder)


def test_combining_safe_releases_exposes_small_equivalence_classes(office):
    assert sorted(risks.combined_release_risk(*office).collect()) == [
        ("coarse", "fine", 300, 150, 150, 2, 0),
        ("coarse", "regional", 300, 140, 140, 2, 0),
        ("coarse", "standard", 300, 30, 30, 4, 0),
        ("fine", "regional", 150, 140, 30, 4, 30 + 40),
        ("fine", "standard", 150, 30, 30, 4, 0),
        ("regional", "standard", 140, 30, 30, 4, 0),
    ]


def test_count_estimates_are_uniform_within_groups_and_sum_to_complete_row_count(
    office,
):
    estimates = usefulness.count_estimate_error(*office).collect()
    expected = [
        ("Primary", "Clerk", 100, 120 / 4, 0.7),
        ("Primary", "Notary", 0, 120 / 4, 30.0),
        ("Primary", "Smith", 0, 30 / 2, 15.0),
        ("Secondary", "Clerk", 20, 120 / 4, 0.5),
        ("Secondary", "Notary", 0, 120 / 4, 30.0),
        ("Secondary", "Smith", 30, 30 / 2, 0.5),
        ("Degree", "Clerk", 40, 40 / 2, 0.5),
        ("Degree", "Notary", 0, 40 / 2, 20.0),
        ("Degree", "Smith", 110, 110.0, 0.0),
    ]
    assert_same_rows(estimates, expected)
    assert sum(row.estimated_rows for row in estimates) == pytest.approx(300)


def test_specializing_either_column_is_safe_but_not_both(office):
    expected = {
        (0, 0): (300, 1),
        (1, 0): (150, 2),
        (2, 0): (50, 3),
        (0, 1): (140, 2),
        (1, 1): (30, 4),
        (2, 1): (20, 5),
    }
    combinations = risks.k_by_depth_combination(*office).collect()
    assert sorted(row[:4] for row in combinations) == list(product(range(4), repeat=4))
    for row in combinations:
        k, group_count = expected[
            min(row.education_depth, 2), min(row.occupation_depth, 1)
        ]
        assert (row.k, row.group_count, row.is_safe) == (k, group_count, k >= 100)
    assert {row[:4] for row in combinations if row.is_finest} == {
        (1, 3, 0, 3),
        (0, 3, 3, 3),
    }


def test_cut_validation_reports_gaps_overlaps_and_unknown_nodes(office):
    results = taxonomies.cut_validate(*office).collect()
    assert [row[2:] for row in results if row.cut_name != "draft"] == [
        (0, 0, 0, 0, True)
    ] * 4 * 8
    assert {row.attribute: row[2:] for row in results if row.cut_name == "draft"} == {
        **dict.fromkeys(QIDS, (0, 1, 0, 301, False)),
        "education": (1, 1, 1, 100 + 150, False),
        "occupation": (0, 3, 0, 300, False),
        "pet": (1, 0, 0, 0, False),
    }


def test_best_split_maximizes_gain_per_anonymity_loss_and_picks_last_on_ties(office):
    # Education fully determines income. Desk has 40 high incomes out of 160; Hand has 30 low incomes out of 140.
    occupation_gain = 1 - (160 * 0.811278124459 + 140 * 0.749595257259) / 300
    best_splits = {
        "coarse": ("education", "Any", 1 / 150, 8),
        "fine": ("occupation", "Any", occupation_gain / 160, 9),
        "regional": ("education", "Any", 1 / 150, 9),
        "standard": ("sex", "Any", 0.0, 10),
    }
    expected = [
        (name, scope, *best_splits[name])
        for name, scope in product(best_splits, ["all", "non_leaf"])
    ]
    expected += [
        ("draft", "all", "education", "Primary", 0.0, 2),
        ("draft", "non_leaf", "education", "School", 0.0, 1),
    ]
    assert_same_rows(scores.best_split(*office).collect(), expected)


def test_raw_linkage_reidentifies_only_unique_records_after_deduplication(office):
    expected = [
        (1, 1, -1, ">50K"),
        (2, 100, None, None),
        *((entry_id, 0, None, None) for entry_id in (3, 4, 5)),
    ]
    assert sorted(risks.register_linkage_raw(*office).collect()) == expected


def test_release_linkage_finds_zero_or_at_least_k_candidates(office):
    matches = sorted(risks.register_linkage_release(*office).collect())
    assert matches == [
        (1, 110, 1.0),
        (2, 120, 0.0),
        (3, 120, 0.0),
        (4, 0, None),
        (5, 0, None),
    ]
