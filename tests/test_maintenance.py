"""Tests for the shuffle cost of incremental table maintenance and its handling of edge-case rows."""

import pytest
from pyspark.sql import functions as F

from tests.support.plans import measure_shuffle_bytes
from tests.support.tables import collect_row_counts, sample_folder
from throng.jobs.maintenance import FrequencyStore
from throng.operators.changes import merge_changes
from throng.queries.office import ROLE_COLUMNS, TableCatalog
from throng.sources.versions import VersionedStore
from throng.toolkit import spread

EDGE_CASE_RECORDS = [
    (1, None, ""),
    (1, None, ""),
    (2, "", None),
    (3, "a\0", "b"),
    (4, "a", "\0b"),
    (5, "null", "\1"),
]
EDGE_CASE_RECORDS += [
    (None, "x", "y"),
    (None, "x", "y"),
    (6, "first", "y"),
    (6, "second", "y"),
]
EDGE_CASE_CHANGES = [
    (1, 6, "delete", 1, None, None),
    (2, 7, "upsert", 1, None, None),
    (3, None, "upsert", None, "", None),
    (4, 8, "upsert", 1, "a", "z"),
    (4, 8, "upsert", 1, "a ", "b"),
    (5, 5, None, 1, "x", "y"),
]


@pytest.fixture
def odd_records(spark):
    return spark.createDataFrame(
        EDGE_CASE_RECORDS, "record_id long, job string, pay string"
    )


@pytest.fixture
def odd_changes(spark):
    schema = "change_id long, record_id long, change_kind string, changed_at int, job string, pay string"
    return spark.createDataFrame(EDGE_CASE_CHANGES, schema)


@pytest.fixture
def office(spark):
    return TableCatalog(spark, sample_folder("sf0.01"))


@pytest.fixture
def written(monkeypatch):
    """Capture the most recent DataFrame written under each table name."""
    tables, original_write = {}, VersionedStore._write

    def capture_write(store, name, table, attempt):
        tables[name] = table
        original_write(store, name, table, attempt)

    monkeypatch.setattr(VersionedStore, "_write", capture_write)
    return tables


def measure_baseline_shuffle_bytes(records_df):
    return measure_shuffle_bytes(
        records_df.select("record_id", *ROLE_COLUMNS).repartition("record_id")
    )


def test_store_initialization_shuffles_less_than_baseline(office, tmp_path, written):
    FrequencyStore(office.census, ROLE_COLUMNS, str(tmp_path))
    assert measure_shuffle_bytes(written["originals"]) + measure_shuffle_bytes(
        written["counts"]
    ) < measure_baseline_shuffle_bytes(office.census)


def test_new_store_bounds_bucket_size_and_preaggregates_hot_keys(
    spark, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 250)
    records_df = spark.range(4000, numPartitions=2).selectExpr(
        "least(id, 2999) AS record_id", "'x' AS job"
    )
    FrequencyStore(records_df, ["job"], str(tmp_path))
    assert (
        max(
            collect_row_counts(
                written["originals"].select(F.spark_partition_id())
            ).values()
        )
        <= 250
    )

    reopened_store = FrequencyStore(
        records_df.where("raise_error('read again') IS NULL"), ["job"], str(tmp_path)
    )
    deletes_df = records_df.where("record_id % 2 = 1")
    reopened_store.apply(
        deletes_df.selectExpr(
            "*", "record_id AS change_id", "'delete' AS change_kind", "1 AS changed_at"
        )
    )
    assert reopened_store.counts().collect() == [("x", 1500, -1500)]


@pytest.mark.parametrize("width", ["3", "20"])
def test_changes_preserve_store_bucketing_for_any_shuffle_partition_count(
    spark, odd_records, odd_changes, tmp_path, written, session_settings, width
):
    store = FrequencyStore(odd_records, ["job", "pay"], str(tmp_path))
    with session_settings({"spark.sql.shuffle.partitions": width}):
        store.apply(odd_changes.where("change_id < 3"))
        assert measure_shuffle_bytes(written["applied"]) == 0
        store.apply(odd_changes)
    assert collect_row_counts(store.counts().where("count_change != 0")) == {
        ("", None, 2, 1): 1,
        ("a ", "b", 1, 1): 1,
    }
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_store_distinguishes_edge_case_values_and_deduplicates_by_id(
    odd_records, odd_changes, tmp_path
):
    store = FrequencyStore(odd_records, ["job", "pay"], str(tmp_path))
    assert sum(row.record_count for row in store.counts().collect()) == 7
    store.apply(odd_changes)
    unchanged = [
        (None, "", 1, 0),
        ("a\0", "b", 1, 0),
        ("a", "\0b", 1, 0),
        ("null", "\1", 1, 0),
    ]
    # A change with a null ID never replaces a stored record, even one whose ID is also null.
    expected = [
        *unchanged,
        ("x", "y", 1, 0),
        ("", None, 2, 1),
        (None, None, 1, 1),
        ("a ", "b", 1, 1),
    ]
    assert collect_row_counts(store.counts()) == dict.fromkeys(expected, 1)
    store.apply(odd_changes.limit(0))
    assert collect_row_counts(store.counts()) == {(*row[:3], 0): 1 for row in expected}


def test_empty_store_applies_changes_with_non_string_columns(
    odd_records, odd_changes, tmp_path
):
    records_df, changes_df = (
        df.withColumn("pay", F.length("pay"))
        for df in (odd_records.limit(0), odd_changes)
    )
    store = FrequencyStore(records_df, ["job", "pay"], str(tmp_path))
    for expected_delta in (1, 0):
        store.apply(changes_df.dropna(subset="record_id"))
        assert collect_row_counts(store.counts()) == {
            (None, None, 1, expected_delta): 1,
            ("a ", 1, 1, expected_delta): 1,
        }


def test_merge_shuffles_much_less_than_baseline(office):
    merged_df = merge_changes(
        office.census, office.table("census_changes"), ROLE_COLUMNS
    )
    assert measure_shuffle_bytes(merged_df) < 0.6 * measure_baseline_shuffle_bytes(
        office.census
    )


@pytest.mark.parametrize("rows_per_task", [3, 100])
def test_merge_preserves_edge_case_values_and_breaks_ties_by_max_value(
    odd_records, odd_changes, monkeypatch, rows_per_task
):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", rows_per_task)

    def merge_and_count(records_df, changes_df):
        return collect_row_counts(merge_changes(records_df, changes_df, ["job", "pay"]))

    unchanged = [(*record, None) for record in EDGE_CASE_RECORDS[1:6]]
    changed = [(None, "", None, 3), (7, None, None, 2), (8, "a ", "b", 4)]
    assert merge_and_count(odd_records, odd_changes) == dict.fromkeys(
        unchanged + changed, 1
    )
    assert merge_and_count(odd_records.limit(0), odd_changes) == dict.fromkeys(
        changed, 1
    )
    unchanged += [(None, "x", "y", None), (6, "second", "y", None)]
    assert merge_and_count(odd_records, odd_changes.limit(0)) == dict.fromkeys(
        unchanged, 1
    )
