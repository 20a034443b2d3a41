from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row

from tests.support.examples import TREES, random_people, create_education_df, table
from tests.support.model import ReferenceModel, build_census_model
from tests.support.tables import assert_same_rows, collect_row_counts, sample_folder
from throng import (
    DistinctUnits,
    Diversity,
    KAnonymity,
    OutlierBudget,
    Taxonomy,
    UnreachableAnonymity,
    anonymize,
)
from throng.datasets import adult
from throng.operators.frequency import frequency_table
from throng.plans import exhaustive, search
from throng.plans.order import Split, SplitPlan
from throng.queries.releases import anonymize_orders
from throng.queries.searches import anonymize_skip_unsafe_splits, strategy_comparison

EDUCATION = adult.taxonomy().select(["education"])
TAXONOMY = Taxonomy.from_children(TREES)


def get_splits(result):
    return [result.plan.taxonomy.nodes[split.node][:2] for split in result.plan.splits]


@pytest.mark.parametrize(
    ("k", "strategy", "splits", "final_k"),
    [
        (5, "last_valid", ["Any", "Post-secondary", "University"], 8),
        (5, "lagged", ["Any", "Post-secondary", "University"], 8),
        (8, "last_valid", ["Any", "Post-secondary", "University"], 8),
        (8, "lagged", ["Any", "Post-secondary", "University"], 8),
        (10, "last_valid", ["Any", "Post-secondary"], 16),
        (10, "lagged", ["Any"], 16),
        (16, "last_valid", ["Any"], 16),
        (20, "last_valid", [], 34),
        (20, "lagged", [], 34),
        (34, "last_valid", [], 34),
    ],
)
def test_search_stops_at_expected_split_in_worked_example(
    spark, k, strategy, splits, final_k
):
    result = anonymize(create_education_df(spark), EDUCATION, "income", k, strategy)
    assert [label for _, label in get_splits(result)] == splits
    assert (result.summary.initial_k, result.summary.final_k) == (34, final_k)


def test_trace_matches_worked_example(spark):
    trace = sorted(
        anonymize(create_education_df(spark), EDUCATION, "income", 5).trace().collect()
    )
    assert [(row.node, row.group_count, row.k) for row in trace] == [
        (None, 1, 34),
        ("Any", 2, 16),
        ("Post-secondary", 2, 16),
        ("University", 3, 8),
    ]


@pytest.mark.parametrize("k", [35, Diversity(5, 0.5), DistinctUnits(3, "sex")])
def test_unsatisfiable_criterion_raises_unreachable_anonymity(spark, k):
    with pytest.raises(UnreachableAnonymity):
        anonymize(create_education_df(spark), EDUCATION, "income", k)


@pytest.mark.parametrize(("sensitive", "k"), [("income", 0), ("education", 5)])
def test_invalid_arguments_raise_value_error(spark, sensitive, k):
    with pytest.raises(ValueError):
        anonymize(create_education_df(spark), EDUCATION, sensitive, k)


def test_search_reaches_leaves_when_input_is_already_k_anonymous(spark):
    result = anonymize(create_education_df(spark, copies=10), EDUCATION, "income", 5)
    assert result.cut.nodes == EDUCATION.leaves[0]
    assert result.summary.final_k == 10


def test_frequency_table_produces_same_release_as_raw_rows(spark):
    counts_df = frequency_table(create_education_df(spark), ["education", "income"])
    zero_weight_df = table(
        spark,
        [{"education": "Preschool", "income": ">50K", "row_count": 0}],
        row_count="bigint",
    )
    weighted_result = anonymize(
        counts_df.union(zero_weight_df),
        EDUCATION,
        "income",
        5,
        "skip_unsafe",
        weight="row_count",
    )
    assert collect_row_counts(weighted_result.release()) == collect_row_counts(
        anonymize(
            create_education_df(spark), EDUCATION, "income", 5, "skip_unsafe"
        ).release()
    )


def test_release_suppresses_incomplete_rows_and_drops_extra_columns(spark):
    incomplete_rows = tuple((value, "F", 1, ">50K") for value in (None, "?", "null"))
    result = anonymize(
        create_education_df(spark, extra=incomplete_rows), EDUCATION, "income", 5
    )
    assert result.summary == (5, 34, 8, 3, 3, 37, 3)
    assert result.release().columns == ["education", "income"]
    assert result.release().count() == 34


@pytest.mark.parametrize("strategy", ["last_valid", "lagged", "skip_unsafe"])
@pytest.mark.parametrize(
    ("seed", "count", "k"),
    [(1, 40, 1), (2, 60, 3), (3, 300, 2), (4, 900, 4), (5, 3000, 3), (6, 900, 60)],
)
def test_batched_search_matches_brute_force(
    spark, monkeypatch, seed, count, k, strategy
):
    # Lower the per-pass limits so that even a short plan needs several scan and refinement passes.
    monkeypatch.setattr(search, "STEPS_PER_PASS", 2)
    monkeypatch.setattr(exhaustive, "LOOKAHEAD_PER_PASS", 2)
    people = random_people(seed, count)
    model = ReferenceModel(people, TREES, "pay")
    expected = model.search(k, strategy)

    result = anonymize(
        table(spark, people).repartition(seed), TAXONOMY, "pay", k, strategy
    )
    assert get_splits(result) == expected
    assert collect_row_counts(result.release()) == model.cells(expected)


def test_skip_unsafe_splits_matches_reference_model_on_census(spark):
    folder = sample_folder("sf0.001")
    model = build_census_model(folder)
    splits = model.search(100, "skip_unsafe")
    expected = Counter(
        (*labels, size, len(splits)) for labels, size in model.groups(splits).items()
    )
    assert collect_row_counts(anonymize_skip_unsafe_splits(spark, folder)) == expected


@pytest.mark.parametrize(
    ("scale", "group_count", "k"), [("sf0.001", 3, 224), ("sf0.01", 50, 151)]
)
def test_anonymize_orders_produces_expected_group_count_and_k(
    spark, scale, group_count, k
):
    group_sizes = Counter()
    for row in anonymize_orders(spark, sample_folder(scale)).collect():
        group_sizes[row[:4]] += row.order_count
    assert (len(group_sizes), min(group_sizes.values())) == (group_count, k)


def test_large_taxonomy_is_searched_in_one_pass(spark, monkeypatch):
    passes = []
    original_measure_cuts = search.measure_cuts
    monkeypatch.setattr(
        search,
        "measure_cuts",
        lambda *args: passes.append(1) or original_measure_cuts(*args),
    )
    internal_nodes = (*range(10, 40), *range(100, 400))
    children_by_prefix = {
        str(prefix): [f"{prefix}{digit}" for digit in range(10)]
        for prefix in internal_nodes
    }
    taxonomy = Taxonomy.from_children(
        {"zip code": {"Any": list(children_by_prefix)[:30], **children_by_prefix}}
    )
    people_df = spark.range(9000).selectExpr(
        "1000 + id % 3000 AS `zip code`", "hash(id) > 0 AS is_ill"
    )
    assert anonymize(people_df, taxonomy, "is_ill", 2).summary == (
        2,
        9000,
        3,
        331,
        3000,
        9000,
        0,
    )
    assert len(passes) == 1


def test_strategy_comparison_matches_reference_model_on_census(spark):
    folder = sample_folder("sf0.001")
    model = build_census_model(folder)
    expected = [
        (strategy, *model.outcome(100, strategy))
        for strategy in ("last_valid", "lagged", "skip_unsafe")
    ]
    assert_same_rows(strategy_comparison(spark, folder).collect(), expected)


def test_large_household_counts_as_one_distinct_unit(spark):
    people = random_people(7, 600)
    for index, person in enumerate(people):
        person["household"] = 0 if person["sex"] == "F" else index // 2 or None
    criterion = DistinctUnits(20, "household")
    result = anonymize(
        table(spark, people, household="int"), TAXONOMY, "pay", criterion, "skip_unsafe"
    )

    households = defaultdict(set)
    for person in people:
        if person["household"] is not None:
            for group in ReferenceModel([person], TREES, "pay").groups(
                get_splits(result)
            ):
                households[group].add(person["household"])
    assert {row[:3]: row.unit_count for row in result.groups().collect()} == {
        key: len(ids) for key, ids in households.items()
    }
    assert result.summary.final_k == min(map(len, households.values())) >= 20
    assert ("sex", "Any") in result.cut.labels


def test_outliers_are_suppressed_within_budget(spark):
    result = anonymize(
        table(spark, random_people(8, 900)), TAXONOMY, "pay", OutlierBudget(15, 0.1)
    )
    group_sizes = Counter(row[:3] for row in result.release().collect())
    assert min(group_sizes.values()) >= 15
    assert (
        0
        < result.summary.initial_k - group_sizes.total()
        <= 0.1 * result.summary.initial_k
    )
    assert group_sizes.total() + result.summary.suppressed_rows == 900


@given(
    st.lists(st.integers(1, 40), min_size=1, max_size=60),
    st.integers(1, 40),
    st.integers(1, 50),
    st.data(),
)
def test_step_search_finds_first_stop_in_logarithmic_passes_for_any_guess(
    sizes, k, repeat_count, data
):
    sizes = sorted(sizes * repeat_count, reverse=True)
    plan = SplitPlan(TAXONOMY, (), (Split(0, 0.0),) * (len(sizes) - 1))
    state = search.StepSearch(
        plan, KAnonymity(k), guess=data.draw(st.integers(0, plan.last_step))
    )
    passes = 0
    while steps := state.next_steps():
        assert len(steps) <= search.STEPS_PER_PASS
        state.figures.update((step, Row(k=sizes[step])) for step in steps)
        passes += 1
    assert state.stop == next(
        (step for step, size in enumerate(sizes) if size <= k), None
    )
    assert passes <= len(sizes).bit_length()


@given(
    st.lists(
        st.sampled_from([0.0, 0.5, 1.0]), min_size=len(TAXONOMY), max_size=len(TAXONOMY)
    ),
    st.integers(0, 10),
)
def test_plan_resumes_from_any_step_with_tied_scores(scores, step):
    plan = SplitPlan.best_first(TAXONOMY, dict(enumerate(scores)))
    resumed_plan = SplitPlan.best_first(
        TAXONOMY, dict(enumerate(scores)), plan.nodes_at(step)
    )
    assert resumed_plan.splits == plan.splits[step:]
    assert resumed_plan.cut_at(0) == plan.cut_at(step)
