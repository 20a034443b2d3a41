"""Scalability tests for task size limits, broadcast limits and query plan efficiency."""

import math
import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support.examples import TREES, random_people, table
from tests.support.tables import collect_row_counts, sample_folder
from throng import Microdata, MissingSharedFolder, Taxonomy, TooLarge, anonymize
from throng.jobs.requests import build_shared_frequency_table
from throng.operators.fitted import generate_fitted
from throng.plans.anonymize import ProfileCounts
from throng.plans.criteria import DistinctUnits
from throng.queries import areas, labels, risks, scores, synthetic
from throng.toolkit import frames, joins
from throng.toolkit.execution import collect_bounded
from throng.toolkit.folders import new_scratch_path, get_shared_folder

NO_BROADCAST_OR_AQE_CONF = {
    joins.BROADCAST_BYTES_CONF_KEY: "0",
    "spark.sql.adaptive.enabled": "false",
}


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_above_broadcast_limit_avoids_skew_from_hot_and_null_keys(
    spark, session_settings, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 100)
    int_key_expr = "int(CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END)"
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        f"{int_key_expr} AS key", "id"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "string(id) AS value")
    with session_settings(NO_BROADCAST_OR_AQE_CONF):
        joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], how)
        assert collect_row_counts(joined_df) == collect_row_counts(
            skewed_df.join(lookup_df, "key", how)
        )
        assert max_partition_rows(joined_df) < 1000


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    spark, session_settings, plan_of
):
    keys_df = spark.range(10).toDF("key")
    with session_settings({joins.BROADCAST_BYTES_CONF_KEY: "10000"}):
        for value_length, is_shuffled in ((10, False), (2000, True)):
            lookup_df = keys_df.selectExpr(
                "key", f"array(repeat('x', {value_length})) AS value"
            )
            assert (
                "SortMergeJoin"
                in plan_of(joins.join_lookup(keys_df, lookup_df, ["key"]))
            ) == is_shuffled


def test_repeat_rows_distributes_copies_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_ROWS_PER_TASK", 100)
    repeated_df = frames.repeat_rows(
        frames.create_small_df(spark, [(795,), (10,), (0,)], n="bigint"), "n", 805
    )
    assert collect_row_counts(repeated_df) == {(795,): 795, (10,): 10}
    assert max_partition_rows(repeated_df) <= 110


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_avoids_shuffling_entire_group_to_one_task(
    spark, plan_of, count
):
    top_n_df = frames.top_n_per_group(
        spark.range(8000).selectExpr("id", "id % 2 AS key"), ["key"], "id", count
    )
    assert sorted(row.id for row in top_n_df.collect()) == list(range(2 * count))
    assert re.search(r"WindowGroupLimit|pmod\(xxhash64", plan_of(top_n_df))


def test_task_retries_do_not_affect_counts(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a lost executor, made up for the test")

    people_df = table(spark, random_people(1, 500)).repartition(3)
    flaky_df = people_df.mapInArrow(fail_first_attempt, people_df.schema)
    expected, actual = (
        anonymize(df, Taxonomy.from_children(TREES), "pay", 5)
        for df in (people_df, flaky_df)
    )
    assert (actual.summary, collect_row_counts(actual.release())) == (
        expected.summary,
        collect_row_counts(expected.release()),
    )
    assert joins.SizedTable.of(flaky_df, "count(*) AS n").figures == {"n": 500}


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooLarge):
        collect_bounded(spark.range(6), 5, "rows")


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_never_falls_back_to_local_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingSharedFolder):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (labels.generalize_by_cut, 0),
        (labels.generalize_by_level, 0),
        (synthetic.synthetic_census, 0),
        (risks.equivalence_classes, 1),
        (scores.split_statistics, 2),
        (risks.measure_k_by_cut, 3),
        (scores.split_scores, 4),
    ],
)
def test_core_plans_scan_at_most_once_without_joins_or_python_udfs(
    spark, plan_of, query, shuffles
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(query(spark, sample_folder("sf0.001"))), re.MULTILINE
    )
    assert operators.count("Exchange") == shuffles
    assert operators.count("Scan") <= 1
    assert not [name for name in operators if "Join" in name or "Python" in name]


def test_scan_prunes_unused_columns(spark, plan_of):
    plan = plan_of(labels.subtree_lookup(spark, sample_folder("sf0.001")))
    assert "ReadSchema: struct<record_id:bigint,workclass:string>" in plan


def test_join_above_broadcast_limit_scans_large_side_once(
    spark, session_settings, plan_of
):
    with session_settings(NO_BROADCAST_OR_AQE_CONF):
        for query in (areas.area_generalize_by_level, risks.register_linkage_raw):
            plan = plan_of(query(spark, sample_folder("sf0.001")))
            assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
            assert "BroadcastExchange" not in plan


def test_table_size_includes_nested_and_binary_values(spark):
    for value_expr in (
        "binary(text)",
        "struct(text)",
        "map(1, text)",
        "array(struct(array(text)))",
    ):
        df = (
            spark.range(1)
            .selectExpr("repeat('x', 5000) AS text")
            .selectExpr(f"{value_expr} AS value")
        )
        assert 5000 < joins.SizedTable.of(df).size < 5200


def test_shared_frequency_table_groups_unmatched_values_as_null(spark):
    people_df = spark.range(1000).selectExpr(
        "IF(id < 9, ' Clerk', 'write-in ' || id) AS job", "'F' AS sex", "' x' AS pay"
    )
    taxonomy = Taxonomy.from_children(TREES)
    counts_df = build_shared_frequency_table(
        people_df,
        [(taxonomy.select(["job"]), "sex"), (taxonomy.select(["sex"]), "pay")],
    )
    assert collect_row_counts(counts_df) == {
        ("Clerk", "F", " x", 9): 1,
        (None, "F", " x", 991): 1,
    }


def test_generate_fitted_samples_from_more_classes_than_driver_can_collect(spark):
    people_df = spark.range(120_000).selectExpr(
        "IF(id % 2 = 0, 'F', 'M') AS sex", "id AS pay"
    )
    generated_df = generate_fitted(
        Microdata.of(people_df, Taxonomy.from_children(TREES).select(["sex"]), "pay"),
        "pay",
        1,
        1,
    )
    metrics = generated_df.selectExpr(
        "count(*)", "count_if((sex = 'F') != (pay % 2 = 0))", "count(DISTINCT pay)"
    ).first()
    assert metrics == (
        120_000,
        0,
        pytest.approx(120_000 * (1 - math.exp(-1)), rel=0.01),
    )


def test_distinct_units_search_metrics_are_exact(spark):
    people_df = spark.range(600).selectExpr(
        "IF(id < 200, 'F', 'M') AS sex", "'low' AS pay", "id DIV 2 AS home"
    )
    criterion = DistinctUnits(5, "home")
    source = Microdata.of(
        people_df, Taxonomy.from_children(TREES).select(["sex"]), "pay"
    )
    profiles = ProfileCounts.of(source, "pay", *criterion.source_columns)
    metrics = profiles.search(profiles.plan(), criterion).figures
    assert {step: (row.k, row.released_rows) for step, row in metrics.items()} == {
        0: (300, 600),
        1: (100, 600),
    }
