import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support.examples import TREES, random_people, table
from tests.support.model import ReferenceModel, build_census_model, entropy
from tests.support.tables import (
    assert_same_rows,
    collect_row_counts,
    records,
    sample_folder,
)
from throng import Cut, Microdata, Taxonomy, load_edges
from throng.learning.bayes import Examples, predict_held_out
from throng.learning.clustering import merge_leaves, merges_to_edges
from throng.learning.intervals import learn_intervals
from throng.plans import numeric
from throng.plans.numeric import anonymize_with_intervals
from throng.queries import learned, searches, usefulness
from throng.queries.office import TableCatalog
from throng.queries.usefulness_sql import INCOME_MODEL_BY_CUT
from throng.toolkit import frames

TAXONOMY = Taxonomy.from_children(TREES)


def impurity(classes):
    return len(classes) * entropy(classes)


def brute_force_merges(model):
    for attribute in model.trees:
        clusters = defaultdict(list)
        for paths, class_label in model.rows:
            if (
                paths[attribute]
                and class_label is not None
                and not model.children((attribute, paths[attribute][-1]))
            ):
                clusters[paths[attribute][-1]].append(class_label)
        total_rows = sum(map(len, clusters.values()))
        for step in range(1, len(clusters)):
            cost, left, right = min(
                (
                    round(
                        (impurity(a + b) - impurity(a) - impurity(b)) / total_rows, 12
                    ),
                    left,
                    right,
                )
                for (left, a), (right, b) in combinations(sorted(clusters.items()), 2)
            )
            clusters[left] += clusters.pop(right)
            yield attribute, step, left, right, len(clusters[left]), cost


def brute_force_intervals(column, pairs, min_rows, depth=0):
    values = sorted({value for value, _ in pairs})
    best_split = (0, None)
    for threshold in values if depth < 3 else ():
        sides = [
            [
                class_label
                for value, class_label in pairs
                if (value <= threshold) == is_left
            ]
            for is_left in (True, False)
        ]
        gain = round(
            entropy(sides[0] + sides[1]) - sum(map(impurity, sides)) / len(pairs), 12
        )
        if min(map(len, sides)) >= min_rows and gain > best_split[0]:
            best_split = gain, threshold
    gain, threshold = best_split
    yield column, depth, values[0], values[-1], len(pairs), threshold, gain or None
    if gain:
        for is_left in (True, False):
            child_pairs = [pair for pair in pairs if (pair[0] <= threshold) == is_left]
            yield from brute_force_intervals(column, child_pairs, min_rows, depth + 1)


def test_learned_merges_match_brute_force(spark):
    data_dir = sample_folder("sf0.001")
    assert_same_rows(
        learned.learn_taxonomy(spark, data_dir).collect(),
        brute_force_merges(build_census_model(data_dir)),
    )


def test_merge_leaves_breaks_ties_by_name_and_skips_single_leaf(spark):
    people = [person | {"sex": "F", "pay": "low"} for person in random_people(1, 60)]
    merges_df = merge_leaves(Microdata.of(table(spark, people), TAXONOMY, "pay"))
    assert_same_rows(
        merges_df.collect(), brute_force_merges(ReferenceModel(people, TREES, "pay"))
    )


def test_merges_same_class_leaves_first_in_wide_taxonomy(spark):
    num_leaves = 2_500
    wide_taxonomy = Taxonomy.from_children(
        {"job": {"Any": [str(leaf) for leaf in range(num_leaves)]}}
    )
    people_df = spark.range(num_leaves).selectExpr("string(id) AS job", "id % 2 AS pay")
    *zero_cost_merges, final_merge = sorted(
        merge_leaves(Microdata.of(people_df, wide_taxonomy, "pay")).collect()
    )
    assert len(zero_cost_merges) == num_leaves - 2
    assert all(
        merge.cost == 0 and int(merge.left_name) % 2 == int(merge.right_name) % 2
        for merge in zero_cost_merges
    )
    assert final_merge[2:] == ("0", "1", num_leaves, 1.0)


def test_taxonomy_built_from_merges_separates_values_by_class(spark):
    flat_taxonomy = Taxonomy.from_children({"kind": {"Any": list("abcd")}})
    df = table(
        spark,
        [{"kind": kind, "pay": pay} for kind, pay in zip("abcd", ["low", "high"] * 2)],
    )
    learned_taxonomy = load_edges(
        merges_to_edges(merge_leaves(Microdata.of(df, flat_taxonomy, "pay"))), ["kind"]
    )
    assert learned_taxonomy.labels == ["Any", "Group 1", "a", "c", "Group 2", "b", "d"]


def test_learned_vs_hand_written_comparison_matches_reference(spark):
    data_dir = sample_folder("sf0.001")
    hand_written_model = build_census_model(data_dir)
    trees = defaultdict(dict)
    clusters = {}
    for attribute, step, *names, _, _ in brute_force_merges(hand_written_model):
        trees[attribute][f"Group {step}"] = [
            clusters.get((attribute, name), name) for name in names
        ]
        clusters[attribute, names[0]] = f"Group {step}"
    root_first_trees = {
        attribute: dict(reversed(tree.items())) for attribute, tree in trees.items()
    }
    models = {
        "hand_written": hand_written_model,
        "learned": ReferenceModel(
            records(data_dir, "FROM census"), root_first_trees, "income"
        ),
    }

    expected = [(name, *model.outcome(100)) for name, model in models.items()]
    assert_same_rows(
        learned.learned_taxonomy_comparison(spark, data_dir).collect(), expected
    )


def test_learned_intervals_match_brute_force(spark):
    data_dir = sample_folder("sf0.001")
    expected = []
    for column in learned.INTERVAL_COLUMNS:
        rows = records(
            data_dir,
            f"SELECT {column}, income FROM census WHERE {column} IS NOT NULL AND income IS NOT NULL",
        )
        expected += brute_force_intervals(
            column, [tuple(row.values()) for row in rows], 100
        )
    assert_same_rows(
        learned.learn_numeric_intervals(spark, data_dir).collect(), expected
    )


def test_learn_intervals_handles_full_integer_range_and_all_null_column(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_WINDOW_ROWS", 100)
    rng = random.Random(1)
    values = [
        -(2**31),
        2**31 - 1,
        *(rng.randrange(-200_000, 200_000) for _ in range(150)),
    ]
    pairs = [(value, rng.choice("abc")) for value in values]
    rows = [
        {"wide": value, "none": None, "pay": class_label}
        for value, class_label in pairs
    ]
    intervals_df = learn_intervals(
        table(spark, rows, wide="int", none="int"),
        ["none", "wide"],
        "pay",
        min_rows=5,
        levels=3,
    )
    assert_same_rows(intervals_df.collect(), brute_force_intervals("wide", pairs, 5))


def test_learn_intervals_handles_thousands_of_classes(spark):
    rng = random.Random(1)
    pairs = [
        (value, str(value * 150 + rng.randrange(400)))
        for value in rng.choices(range(12), k=4_000)
    ]
    df = spark.createDataFrame(pairs, "size int, name string")
    intervals_df = learn_intervals(df, ["size"], "name", min_rows=5, levels=3)
    assert_same_rows(intervals_df.collect(), brute_force_intervals("size", pairs, 5))


def holds(label, value):
    bounds = [int(bound) for bound in re.findall(r"(?<!\d)-?\d+", label)]
    if label.startswith(("<=", ">=")):
        return value <= bounds[0] if label[0] == "<" else value >= bounds[0]
    return not bounds or bounds[0] <= value <= bounds[-1]


def test_published_intervals_are_accurate_disjoint_and_split_at_class_boundary(spark):
    rng = random.Random(2)
    people = [
        person | {"age": rng.randint(17, 90)} for person in random_people(2, 1500)
    ]
    for person in people:
        person["pay"] = (
            "high" if (person["age"] > 44) == (rng.random() < 0.97) else "low"
        )
    trees = {"sex": TREES["sex"]}
    df = table(spark, [*people, people[0] | {"age": None}], age="int")
    result = anonymize_with_intervals(
        df, Taxonomy.from_children(trees), ["age"], "pay", 25
    )

    intervals = {row.age for row in result.groups().collect()}
    splits = [result.cut.taxonomy.nodes[node][:2] for node in result.cut.splits]
    expected = Counter()
    for person in people:
        (interval,) = [label for label in intervals if holds(label, person["age"])]
        expected.update(
            (sex, interval, pay)
            for sex, pay in ReferenceModel([person], trees, "pay").cells(splits)
        )
    assert collect_row_counts(result.release()) == expected
    assert min(Counter(cell[:2] for cell in expected.elements()).values()) >= 25
    assert not any(holds(label, 44) and holds(label, 45) for label in intervals)


def test_uses_next_safe_threshold_if_best_violates_k_anonymity(spark):
    # Sex has the highest gain and is split first. The best threshold, 20, would then create a group of only two women.
    counts = {
        ("F", 20, "low"): 2,
        ("F", 30, "high"): 10,
        ("F", 40, "high"): 60,
        ("M", 20, "low"): 20,
    }
    counts |= {("M", 30, "low"): 5, ("M", 40, "low"): 40}
    people_df = spark.createDataFrame(
        list(Counter(counts).elements()), "sex string, age int, pay string"
    )
    result = anonymize_with_intervals(
        people_df, TAXONOMY.select(["sex"]), ["age"], "pay", 10
    )
    expected = [
        ("F", "<=30", 12),
        ("F", ">=31", 60),
        ("M", "<=30", 25),
        ("M", ">=31", 40),
    ]
    assert sorted(result.groups().collect()) == expected


def test_iterations_scale_with_depth_and_interval_count_can_exceed_max_nodes(
    spark, monkeypatch
):
    calls = []
    original_safe_thresholds = numeric._safe_thresholds
    monkeypatch.setattr(
        numeric,
        "_safe_thresholds",
        lambda *args: calls.append(args) or original_safe_thresholds(*args),
    )
    monkeypatch.setattr("throng.taxonomy.MAX_NODES", 10)
    people_df = spark.range(64).selectExpr(
        "'F' AS sex", "int(id DIV 2) AS age", "id DIV 2 AS pay"
    )
    groups = (
        anonymize_with_intervals(people_df, TAXONOMY.select(["sex"]), ["age"], "pay", 2)
        .groups()
        .collect()
    )
    assert (len(groups), len(calls)) == (32, 6)


def test_iterations_use_counts_aggregated_by_cut_instead_of_raw_label(
    spark, monkeypatch
):
    calls = []
    original_safe_thresholds = numeric._safe_thresholds
    monkeypatch.setattr(
        numeric,
        "_safe_thresholds",
        lambda *args: calls.append(args) or original_safe_thresholds(*args),
    )
    job_taxonomy = Taxonomy.from_children(
        {"job": {"Any": [f"job {i}" for i in range(50)]}}
    )
    people_df = spark.range(400).selectExpr(
        "'job ' || id % 50 AS job", "int(id DIV 50) AS age", "id DIV 100 AS pay"
    )
    groups_df = anonymize_with_intervals(
        people_df, job_taxonomy, ["age"], "pay", 10
    ).groups()
    assert collect_row_counts(groups_df) == {
        ("Any", interval, 100): 1 for interval in ("<=1", "2-3", "4-5", ">=6")
    }
    assert {counts.df.count() for counts, *_ in calls} == {8}


def test_no_safe_threshold_with_positive_gain_remains_in_census(spark):
    data_dir = sample_folder("sf0.001")
    columns = searches.NUMERIC_QIDS
    k = 100
    catalog = TableCatalog(spark, data_dir)
    model = build_census_model(data_dir)
    result = anonymize_with_intervals(
        catalog.census, catalog.taxonomy, columns, "income", k
    )
    groups = result.groups().collect()
    splits = {catalog.taxonomy.nodes[node][:2] for node in result.cut.splits}
    labeled_records = []
    for record, (paths, income) in zip(records(data_dir, "FROM census"), model.rows):
        if all(paths.values()) and None not in (income, *map(record.get, columns)):
            labels = [
                next((n for n in path if (a, n) not in splits), path[-1])
                for a, path in paths.items()
            ]
            labels += [
                next(group[c] for group in groups if holds(group[c], record[c]))
                for c in columns
            ]
            labeled_records.append((tuple(labels), record))
    group_sizes = Counter(labels for labels, _ in labeled_records)
    assert group_sizes == {group[:-1]: group.row_count for group in groups}

    for column_index, column in enumerate(columns, start=8):
        for interval in {group[column] for group in groups}:
            interval_rows = [
                (row[column], labels, row["income"])
                for labels, row in labeled_records
                if labels[column_index] == interval
            ]
            for threshold in {value for value, _, _ in interval_rows}:
                left_counts = Counter(
                    labels for value, labels, _ in interval_rows if value <= threshold
                )
                if not any(
                    0 < min(n, group_sizes[labels] - n) < k
                    for labels, n in left_counts.items()
                ):
                    sides = [
                        [
                            class_label
                            for value, _, class_label in interval_rows
                            if (value <= threshold) == is_left
                        ]
                        for is_left in (0, 1)
                    ]
                    assert (
                        impurity(sides[0] + sides[1]) - sum(map(impurity, sides)) < 1e-8
                    )


def test_census_release_with_numeric_columns_is_k_anonymous(spark):
    groups = searches.anonymize_numeric_intervals(
        spark, sample_folder("sf0.001")
    ).collect()
    assert min(row.row_count for row in groups) >= 100
    assert len({row[8:12] for row in groups}) > 1


def test_classifier_held_out_log_loss_matches_sql_reference(spark):
    data_dir = sample_folder("sf0.01")
    (expected,) = [
        row
        for row in records(data_dir, INCOME_MODEL_BY_CUT)
        if row["cut_name"] == "fine"
    ]
    predictions = usefulness.income_classifier(spark, data_dir).collect()
    assert (
        len({row.record_id for row in predictions})
        == len(predictions)
        == expected["test_rows"]
    )
    assert all(0 < row.probability < 1 for row in predictions)
    losses = [
        -math.log(row.probability if row.income == ">50K" else 1 - row.probability)
        for row in predictions
    ]
    assert sum(losses) / len(losses) == pytest.approx(expected["log_loss"])


def test_held_out_labels_do_not_leak_into_model(spark):
    def predict_probabilities(held_out_class):
        people = [person | {"id": i} for i, person in enumerate(random_people(4, 200))]
        people = [
            person | {"pay": held_out_class} if person["id"] % 5 == 0 else person
            for person in people
        ]
        examples = Examples.of(
            table(spark, people, id="bigint"), TAXONOMY, "pay", ("low", "high"), "id", 5
        )
        return collect_row_counts(
            predict_held_out(examples, Cut.finest(TAXONOMY)).drop("pay")
        )

    assert predict_probabilities("low") == predict_probabilities("high")
