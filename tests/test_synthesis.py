import math
from collections import Counter

import pytest

from tests.support.examples import TREES, random_people, table
from tests.support.model import ReferenceModel, build_census_model
from tests.support.tables import collect_row_counts, records, sample_folder
from throng import Microdata, Taxonomy, expand, generate
from throng.datasets import adult
from throng.datasets.census import RANGES, find_rule_violations, build_record_rules
from throng.operators.fitted import generate_fitted
from throng.operators.synthesis import Choice, Integer
from throng.queries.office import TableCatalog
from throng.queries.synthetic import expand_fitted, synthetic_census
from throng.toolkit import frames

RULES = build_record_rules(adult.codebook())


def assert_binomial(count, trials, probability):
    assert abs(count - trials * probability) <= 6 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_generated_rows_depend_only_on_seed_and_row_number(spark, monkeypatch):
    expected = collect_row_counts(generate(spark, 200, RULES, seed=1))
    monkeypatch.setattr(frames, "MAX_ROWS_PER_TASK", 7)
    assert (
        collect_row_counts(generate(spark, 300, RULES, seed=1).where("row_no < 200"))
        == expected
    )
    assert not collect_row_counts(generate(spark, 200, RULES, seed=2)) & expected


def test_generated_values_are_uniform_and_independent(spark):
    samples = generate(spark, 50_000, RULES, seed=42).toArrow().to_pandas()
    for name in adult.codebook().keys() - {"education"}:
        categories = adult.codebook()[name].values()
        for category in categories:
            assert_binomial(
                (samples[name] == category).sum(), len(samples), 1 / len(categories)
            )
    for name in RANGES.keys() - {"education_num"}:
        low, high = RANGES[name]
        assert abs(samples[name].mean() - (low + high) / 2) <= 6 * (
            high - low + 1
        ) / math.sqrt(12 * len(samples))
    assert set(samples.age) == set(range(17, 91))
    assert set(samples.education_num[samples.age < 27]) == set(range(1, 13))
    assert set(samples.education_num[samples.age >= 27]) == set(range(1, 17))
    assert_binomial(
        ((samples.sex == "Male") & (samples.income == ">50K")).sum(),
        len(samples),
        1 / 4,
    )


def test_synthetic_census_matches_source_row_count_and_has_no_rule_violations(spark):
    folder = sample_folder("sf0.001")
    synthetic_df = synthetic_census(spark, folder)
    row_count = len(records(folder, "FROM census"))
    assert sorted(row.row_no for row in synthetic_df.dropna().collect()) == list(
        range(row_count)
    )
    assert find_rule_violations(
        synthetic_df, TableCatalog(spark, folder).codebook(), "row_no"
    ).isEmpty()


@pytest.mark.parametrize(("target", "generated"), [(100, 97), (3, 0), (1, 0)])
def test_expand_reaches_target_row_count_and_matches_columns_by_name(
    spark, target, generated
):
    original_df = table(spark, [{"kind": "old", "size": 5}] * 3, size="int")
    expanded_df = expand(
        original_df, target, {"size": Integer(9, 9), "kind": Choice(["new"])}, seed=1
    )
    assert collect_row_counts(expanded_df) == Counter(
        {("original", "old", 5): 3, ("generated", "new", 9): generated}
    )


def assert_matches_source_distribution(model, rows, factor):
    assert sorted(row.row_no for row in rows) == list(
        range(factor * len(model.complete))
    )
    for attribute in model.trees:
        source = Counter(
            (paths[attribute][-1], class_label) for paths, class_label in model.complete
        )
        sampled = Counter((row[attribute], row[-1]) for row in rows)
        assert sampled.keys() <= source.keys()
        assert all(
            abs(sampled[pair] - factor * n) <= 6 * math.sqrt(factor * n) + 3
            for pair, n in source.items()
        )


def test_fitted_rows_preserve_joint_distribution_of_each_column_with_income(spark):
    folder = sample_folder("sf0.01")
    assert_matches_source_distribution(
        build_census_model(folder), expand_fitted(spark, folder).collect(), 2
    )


def test_fitted_rows_are_independent_of_partitioning(spark, monkeypatch):
    people = random_people(1, 200)
    taxonomy = Taxonomy.from_children(TREES)

    def collect_fitted_rows(num_partitions):
        microdata = Microdata.of(
            table(spark, people).repartition(num_partitions), taxonomy, "pay"
        ).complete()
        return sorted(generate_fitted(microdata, "pay", factor=100, seed=3).collect())

    expected = collect_fitted_rows(1)
    assert_matches_source_distribution(
        ReferenceModel(people, TREES, "pay"), expected, 100
    )
    monkeypatch.setattr(frames, "MAX_ROWS_PER_TASK", 1000)
    assert collect_fitted_rows(5) == expected
