import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.examples import TREES
from throng import Cut, InvalidCut, InvalidTaxonomy, Taxonomy, TooLarge
from throng.datasets import adult
from throng.taxonomy import MAX_NODES

TAXONOMY = Taxonomy.from_children(TREES)


@st.composite
def cuts(draw):
    parents = [draw(st.integers(0, node)) for node in range(draw(st.integers(0, 25)))]
    edges = [
        ("a", str(node), str(parent)) for node, parent in enumerate(parents, start=1)
    ]
    taxonomy = Taxonomy.from_edges(draw(st.permutations([("a", "0", None), *edges])))
    splits = st.lists(st.integers(0, len(parents)))
    return Cut(taxonomy).split(*draw(splits)), Cut(taxonomy).split(*draw(splits))


@pytest.mark.parametrize(
    ("edges", "complaint"),
    [
        ([("Any", None), ("x", "Any"), ("x", "Any")], "repeated"),
        ([("Any", None), ("Any", "Any")], "repeated"),
        ([("Any", None), ("x", "y"), ("y", "x")], "cycle"),
        ([("Any", None), ("x", "x")], "cycle"),
        ([("Any", None), ("x", "gone")], "orphans"),
        ([("Any", None), ("All", None)], "2 roots"),
        ([("x", "y"), ("y", "x")], "0 roots"),
        ([("Any", None), (None, "Any")], "without a label"),
        ([], "at least one tree"),
    ],
)
def test_rejects_edges_that_do_not_form_a_tree(edges, complaint):
    with pytest.raises(InvalidTaxonomy, match=complaint):
        Taxonomy.from_edges(("a", *edge) for edge in edges)


def test_rejects_taxonomy_exceeding_max_nodes():
    with pytest.raises(TooLarge):
        Taxonomy.from_children({"a": {"Any": [str(leaf) for leaf in range(MAX_NODES)]}})


def test_node_codes_follow_selection_order_then_document_order():
    labels = TAXONOMY.select(["sex", "job"]).labels
    assert labels[:8] == [
        "Any",
        "F",
        "M",
        "Any",
        "Desk",
        "Clerk",
        "Law",
        "Judge's aide",
    ]
    with pytest.raises(InvalidTaxonomy, match="no tree"):
        TAXONOMY.select(["age"])


def test_adult_taxonomy_and_codebook_are_complete():
    taxonomy = adult.taxonomy()
    codebook = adult.codebook()
    assert [len(tree) for tree in taxonomy.trees.values()] == [
        26,
        11,
        18,
        60,
        13,
        8,
        7,
        3,
    ]
    assert [len(categories) for categories in codebook.values()] == [
        16,
        7,
        14,
        42,
        9,
        6,
        5,
        2,
        2,
    ]
    assert set(codebook["education"].values()) == {
        taxonomy.labels[leaf] for leaf in taxonomy.leaves[0]
    }


@pytest.mark.parametrize(
    "labels", [["Desk", "Hand"], ["Any", "Desk"], ["Any", "desk"], []]
)
def test_strict_cut_rejects_gaps_overlaps_and_unknown_nodes(labels):
    with pytest.raises(InvalidCut):
        Cut.from_labels(TAXONOMY.select(["job"]), [("job", label) for label in labels])


def test_non_strict_cut_keeps_topmost_node_and_leaves_gaps_ungeneralized():
    cut_labels = [("job", "Desk"), ("job", "Law"), ("age", "Any")]
    cut = Cut.from_labels(TAXONOMY.select(["job"]), cut_labels, strict=False)
    assert [label for _, label in cut.labels] == [
        "Desk",
        *TREES["job"]["Craft"],
        "Other",
    ]


@given(cuts())
def test_every_leaf_is_covered_by_exactly_one_cut_node(cut_pair):
    cut, _ = cut_pair
    taxonomy = cut.taxonomy
    assert all(
        len(set(taxonomy.paths[leaf]) & set(cut.nodes)) == 1
        for leaf in taxonomy.leaves[0]
    )
    assert Cut.from_labels(taxonomy, cut.labels) == cut


@given(cuts())
def test_applying_cut_after_refinement_matches_applying_it_directly(cut_pair):
    cut, other = cut_pair
    assert [cut.image[node] for node in cut.refine(other).image] == cut.image
