"""Compare the joint taxonomy and hierarchy search with a brute-force reference that applies one split at a time."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support.examples import TREES, random_people, table
from tests.support.model import ReferenceModel, build_census_model
from tests.support.tables import collect_row_counts, records, sample_folder
from throng import Taxonomy, UnreachableAnonymity
from throng.jobs.publish import publish_jointly
from throng.plans.joint import specialize_jointly
from throng.queries.areas import anonymize_with_area


def brute_force_cells(rows, trees, sensitive_column, parents, k):
    """Return the expected cell counts, placing the areas under a synthetic root that is split before the search."""
    area_tree = defaultdict(list, top=[])
    for area in sorted(parents):
        area_tree["top" if parents[area] is None else str(parents[area])].append(
            str(area)
        )
    model = ReferenceModel(
        [row | {"area": str(row["area_id"])} for row in rows],
        trees | {"area": dict(area_tree)},
        sensitive_column,
    )
    counts_by_root = Counter(paths["area"][1] for paths, _ in model.complete)
    model.complete = [
        row for row in model.complete if counts_by_root[row[0]["area"][1]] >= k
    ]

    splits = [("area", "top")]
    frontier = [
        *((attribute, next(iter(tree))) for attribute, tree in trees.items()),
        *model.children(splits[0]),
    ]
    while candidates := [node for node in frontier if model.children(node)]:
        best_node = max(reversed(candidates), key=model.score)
        frontier.remove(best_node)
        if min(model.groups([*splits, best_node]).values()) >= k:
            splits.append(best_node)
            frontier += model.children(best_node)
    return {
        (*labels, int(area), class_label): n
        for (*labels, area, class_label), n in model.cells(splits).items()
    }


@pytest.mark.parametrize(
    ("seed", "pay"),
    [(1, None), (2, None), (3, "all the same, so that every score ties")],
)
def test_joint_search_matches_brute_force_on_random_data(spark, tmp_path, seed, pay):
    rng = random.Random(seed)
    trees = {name: TREES[name] for name in ("home", "sex")}
    parents = {0: None, 1: None, 20: None, 21: 99} | {
        area: (area - 2) // 2 for area in range(2, 14)
    }
    area_ids = [*range(6, 14)] * 60 + [5, 20, 21, 77, None]
    people = [
        person
        for person in random_people(seed, 1500)
        if person["home"] not in ("North", "South")
    ]
    people = [
        person | {"area_id": rng.choice(area_ids), "pay": pay or person["pay"]}
        for person in people
    ]
    edges_df = spark.createDataFrame(
        list(parents.items()), "node_id long, parent_id long"
    )
    df = table(spark, people, area_id="bigint")
    taxonomy = Taxonomy.from_children(trees)

    search_result = specialize_jointly(df, taxonomy, "pay", "area_id", edges_df, 25)
    published = publish_jointly(search_result, "pay", "area", str(tmp_path))
    expected = brute_force_cells(people, trees, "pay", parents, 25)
    assert collect_row_counts(spark.read.parquet(f"{tmp_path}/release")) == expected
    assert published.report["suppressed_rows"] == len(people) - sum(expected.values())


def test_joint_search_fails_if_no_root_has_k_rows(spark):
    people_df = spark.range(10).selectExpr(
        "'F' AS sex", "'low' AS pay", "id % 2 AS area_id"
    )
    edges_df = spark.range(2).selectExpr("id AS node_id", "bigint(NULL) AS parent_id")
    with pytest.raises(UnreachableAnonymity):
        specialize_jointly(
            people_df,
            Taxonomy.from_children({"sex": TREES["sex"]}),
            "pay",
            "area_id",
            edges_df,
            6,
        )


def test_joint_search_matches_brute_force_on_census(spark):
    data_dir = sample_folder("sf0.001")
    parents = {
        area["area_id"]: area["parent_id"] for area in records(data_dir, "FROM areas")
    }
    expected = brute_force_cells(
        records(data_dir, "FROM census"),
        build_census_model(data_dir).trees,
        "income",
        parents,
        100,
    )
    assert {
        row[:-1]: row.row_count
        for row in anonymize_with_area(spark, data_dir).collect()
    } == expected
