"""Check that skew-aware grouping by ID bounds partition sizes and matches the results of a plain groupBy."""

import pytest
from pyspark.sql import functions as F

from tests.support.examples import TREES
from tests.support.tables import collect_row_counts
from throng import Microdata, Taxonomy, anonymize
from throng.jobs import republish
from throng.operators.changes import (
    plan_history_partitioning,
    group_turnover,
    merge_changes,
)
from throng.plans.criteria import DistinctUnits
from throng.toolkit import spread

TAXONOMY = Taxonomy.from_children(TREES).select(["sex"])
ROWS_PER_TASK = 250


def max_partition_rows(df):
    return max(collect_row_counts(df.select(F.spark_partition_id())).values())


@pytest.fixture
def records(spark):
    """Return 3,000 distinct records plus 1,000 duplicates of the last one."""
    ids_df = spark.range(4000, numPartitions=2).selectExpr(
        "least(id, 2999) AS record_id"
    )
    return ids_df.selectExpr(
        "*", "IF(record_id % 3 = 0, 'F', 'M') AS sex", "string(record_id % 2) AS pay"
    )


@pytest.fixture
def changes(spark):
    """Return 1,200 changes, half of which target the same record ID."""
    return spark.range(1200, numPartitions=2).selectExpr(
        "id AS change_id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id > 1 THEN id * 3 END AS record_id",
        "IF(id % 5 = 0, 'delete', 'upsert') AS change_kind",
        "id % 11 AS changed_at",
        "IF(id % 7 < 3, 'F', 'M') AS sex",
        "'1' AS pay",
    )


def test_merge_bounds_partition_size_and_preaggregates_hot_keys(
    records, changes, monkeypatch
):
    expected = collect_row_counts(merge_changes(records, changes, ["sex", "pay"]))
    monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS_PER_TASK)
    merged_df = merge_changes(records, changes, ["sex", "pay"])
    assert collect_row_counts(merged_df) == expected
    assert max_partition_rows(merged_df) <= ROWS_PER_TASK
    assert len(plan_history_partitioning(records, changes).hot) == 2


def test_republish_bounds_partition_size(records, changes, monkeypatch):
    initial_result = anonymize(records.distinct(), TAXONOMY, "pay", 50)

    def collect_results():
        republished = republish.republish(initial_result, records, changes, seed=1)
        return (
            collect_row_counts(republished.release),
            collect_row_counts(republished.groups),
            collect_row_counts(
                group_turnover(records, changes, initial_result.cut, "pay", 50)
            ),
        )

    expected = collect_results()
    monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS_PER_TASK)
    assert collect_results() == expected
    assert (
        max_partition_rows(
            republish._build_before_after_rows(
                records, changes, initial_result.cut, "pay"
            ).df
        )
        <= ROWS_PER_TASK
    )
    deduplicated = Microdata.of(records, TAXONOMY, "pay").distinct(
        "record_id", spread.SkewPartitioner.of(records, ["record_id"])
    )
    assert (
        deduplicated.df.count() == 3000
        and max_partition_rows(deduplicated.df) <= ROWS_PER_TASK
    )


def test_distinct_household_count_bounds_partition_size(records, monkeypatch):
    household_expr = "CASE record_id % 10 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE record_id DIV 2 END AS home"
    people_df = records.selectExpr("*", household_expr)
    criterion = DistinctUnits(5, "home")
    expected = anonymize(people_df, TAXONOMY, "pay", criterion)
    monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS_PER_TASK)
    result = anonymize(people_df, TAXONOMY, "pay", criterion)
    assert result.summary == expected.summary and collect_row_counts(
        result.cells()
    ) == collect_row_counts(expected.cells())
    assert (
        collect_row_counts(result.groups())
        == collect_row_counts(result.collapsed().groups())
        == collect_row_counts(expected.groups())
    )
    for counts in (result.profiles.data, criterion.condense(result.generalized)):
        assert max_partition_rows(counts.df) <= ROWS_PER_TASK
