"""Tests for streaming jobs across multiple micro-batches, with failures injected around commits."""

import time
from collections import Counter
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.examples import TREES, random_people, table
from tests.support.model import ReferenceModel, build_census_model
from tests.support.tables import (
    assert_matches_sql,
    collect_row_counts,
    connect,
    sample_folder,
)
from throng import Microdata, Taxonomy
from throng.queries import streams, streams_sql
from throng.queries.office import SCHEMAS, TableCatalog
from throng.sources import versions
from throng.streaming import adaptive, holding, monitors
from throng.streaming.folder import StreamFolder
from throng.streaming.staging import stage_rows

NUM_BATCHES = 3


class CensusStreamSource:
    """Stream the sample census in batches, so that event times and duplicate records arrive out of order."""

    def __init__(self, spark, folder):
        self.tables = sample_folder("sf0.001")
        self.office = TableCatalog(spark, self.tables)
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.output = str(folder / "output")
        self.stream = spark.readStream.schema(SCHEMAS["census"]).parquet(
            str(self.inbox)
        )

    def deliver(self, batch_id):
        batch_sql = f"FROM census QUALIFY row_number() OVER (ORDER BY hash(record_id)) % {NUM_BATCHES} = {batch_id}"
        connect(self.tables).execute(
            f"COPY ({batch_sql}) TO '{self.inbox}/{batch_id}.parquet'"
        )

    def folder(self):
        return StreamFolder(self.office.spark, self.output)


@pytest.fixture
def arrivals(spark, tmp_path):
    return CensusStreamSource(spark, tmp_path)


@pytest.fixture
def run_with_stops(arrivals, monkeypatch):
    """Run a job on each batch, forcing a failure and restart just after the second commit and just before the third."""
    original_create_marker = versions.create_marker

    def fail_after_commit(*args):
        original_create_marker(*args)
        raise InterruptedError

    def fail_before_commit(*_):
        raise InterruptedError

    def run(start_query, after_batch=lambda: None):
        for batch_id, failure_hook in enumerate(
            [None, fail_after_commit, fail_before_commit]
        ):
            arrivals.deliver(batch_id)
            if failure_hook:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(versions, "create_marker", failure_hook)
                    start_query(arrivals.folder()).awaitTermination()
            start_query(arrivals.folder()).awaitTermination()
            after_batch()
        return arrivals.folder().versions

    return run


def test_staging_writes_rows_exactly_once_across_restarts(arrivals):
    cut = arrivals.office.cut("standard")
    for batch_id in range(NUM_BATCHES + 1):
        if batch_id < NUM_BATCHES:
            arrivals.deliver(batch_id)
        for query in stage_rows(
            arrivals.stream, cut, "income", arrivals.folder(), keep=["record_id"]
        ):
            query.awaitTermination()

    staged_df, quarantine_df = map(
        arrivals.folder().read_appended, ("staged", "quarantine")
    )
    assert_matches_sql(staged_df, streams_sql.STREAM_GENERALIZE, arrivals.tables)
    id_counts = [
        collect_row_counts(df.select("record_id"))
        for df in (staged_df, quarantine_df, arrivals.office.census)
    ]
    assert id_counts[0] + id_counts[1] == id_counts[2]


def test_group_size_monitor_recovers_from_failures(arrivals, run_with_stops):
    cut = arrivals.office.cut("fine")
    store = run_with_stops(
        partial(
            monitors.monitor_group_sizes, arrivals.stream, cut, "income", 100, ">50K"
        )
    )
    sizes_df = store.read(monitors.METRICS_TABLE).withColumnRenamed(
        "target_rows", "high_income_rows"
    )
    assert_matches_sql(sizes_df, streams_sql.STREAM_GROUP_SIZES, arrivals.tables)


def test_weekly_k_monitor_recovers_from_failures(arrivals, run_with_stops):
    cut = arrivals.office.cut("coarse")
    store = run_with_stops(
        partial(
            monitors.monitor_weekly_k,
            arrivals.stream,
            cut,
            "income",
            "surveyed_at",
            "received_at",
            7,
        )
    )
    assert_matches_sql(
        store.read(monitors.METRICS_TABLE), streams_sql.STREAM_WEEKLY_K, arrivals.tables
    )


def test_root_score_monitor_recovers_from_failures(arrivals, run_with_stops):
    taxonomy = arrivals.office.taxonomy
    store = run_with_stops(
        lambda folder: monitors.monitor_root_scores(
            arrivals.stream, taxonomy, "income", "received_at", folder
        )
    )
    assert_matches_sql(
        store.read(monitors.METRICS_TABLE),
        streams_sql.STREAM_SPLIT_SCORES,
        arrivals.tables,
    )


def test_hold_until_k_recovers_pending_rows_and_never_releases_groups_below_k(
    spark, arrivals, run_with_stops
):
    cut, k = arrivals.office.cut("regional"), 10

    def check_release():
        input_df = spark.read.parquet(str(arrivals.inbox))
        labelled_df = (
            Microdata.of(input_df, cut.taxonomy, "income")
            .complete()
            .under(cut)
            .labelled("income", "record_id")
        )
        rows = labelled_df.collect()
        distinct_counts = Counter(row[:8] for row in set(rows))
        expected = Counter(row[:9] for row in rows if distinct_counts[row[:8]] >= k)
        assert 0 < expected.total() < len(rows)
        assert (
            collect_row_counts(arrivals.folder().versions.read_all(holding.RELEASE))
            == expected
        )

    run_with_stops(
        lambda folder: holding.hold_until_k(
            arrivals.stream, cut, "income", k, "record_id", folder
        ),
        check_release,
    )


PEOPLE = [
    person
    for person in random_people(1, 900)
    if ReferenceModel([person], TREES, "pay").complete
]
FIRST, SECOND, THIRD, FOURTH = (date(1970, 1, day) for day in (1, 11, 21, 31))


class AdaptiveJob:
    """Test harness for the adaptive release job, using 10-day windows and k = 10."""

    def __init__(self, spark, path):
        self.spark = spark
        self.inbox = f"{path}/inbox"
        self.output = f"{path}/output"
        self.versions = StreamFolder(spark, self.output).versions

    def deliver(self, batch):
        batch_df = table(
            self.spark,
            [person | {"at": day} for day in batch for person in batch[day]],
            at="date",
        )
        batch_df.write.mode("append").parquet(self.inbox)
        self.stream = self.spark.readStream.schema(batch_df.schema).parquet(self.inbox)

    def start(self, trigger_interval=None, **options):
        folder = StreamFolder(self.spark, self.output, trigger_interval)
        taxonomy = Taxonomy.from_children(TREES)
        return adaptive.release_adaptively(
            self.stream, taxonomy, "pay", 10, "at", 10, folder, **options
        )

    def totals(self):
        """Return the released, suppressed and pending row counts."""
        suppressed_count = sum(
            row.row_count
            for row in self.versions.read_all(adaptive.SUPPRESSED_TABLE).collect()
        )
        pending_count = sum(
            row["_rows"] for row in self.versions.read(adaptive.PENDING_TABLE).collect()
        )
        return (
            self.versions.read_all(adaptive.RELEASE_TABLE).count(),
            suppressed_count,
            pending_count,
        )


def test_small_windows_and_late_rows_carry_over_to_next_release_without_data_loss(
    spark, tmp_path
):
    job = AdaptiveJob(spark, tmp_path)
    batches = [
        ({FIRST: PEOPLE[:100]}, (100, 0, 0)),
        ({FIRST: PEOPLE[100:108], date(2999, 1, 1): PEOPLE[108:109]}, (100, 0, 9)),
        (
            {SECOND: PEOPLE[109:609], THIRD: PEOPLE[609:618], FOURTH: PEOPLE[618:627]},
            (627, 0, 0),
        ),
    ]
    for batch, expected_totals in batches:
        job.deliver(batch)
        job.start().awaitTermination()
        assert job.totals() == expected_totals

    releases = {(0, FIRST): PEOPLE[:100], (2, FIRST): PEOPLE[100:108] + PEOPLE[109:609]}
    releases[2, THIRD] = PEOPLE[609:627] + PEOPLE[108:109]
    expected = Counter()
    for key, rows in releases.items():
        model = ReferenceModel(rows, TREES, "pay")
        expected.update(
            {
                (*key, *cell): size
                for cell, size in model.cells(model.search(10)).items()
            }
        )
    assert collect_row_counts(job.versions.read_all(adaptive.RELEASE_TABLE)) == expected


def test_pending_rows_below_k_are_suppressed_after_max_wait(spark, tmp_path):
    job = AdaptiveJob(spark, tmp_path)
    job.deliver({FIRST: PEOPLE[:9]})
    for expected_totals in [(0, 0, 9), (0, 9, 0)]:
        job.start(max_wait=timedelta(milliseconds=1)).awaitTermination()
        assert job.totals() == expected_totals


def test_idle_stream_flushes_pending_rows_after_max_wait(spark, tmp_path):
    job = AdaptiveJob(spark, tmp_path)
    job.deliver(
        {FIRST: PEOPLE[:20], SECOND: PEOPLE[20:50], date(2999, 1, 1): PEOPLE[50:51]}
    )
    query = job.start("200 milliseconds", max_wait=timedelta(seconds=1))
    poll_deadline = time.monotonic() + 300
    while not job.versions.latest() and not query.awaitTermination(0.2):
        assert time.monotonic() < poll_deadline
    query.stop()
    released_counts = collect_row_counts(
        job.versions.read_all(adaptive.RELEASE_TABLE).selectExpr(
            "batch_no > 0", "window_start"
        )
    )
    assert released_counts == {(False, FIRST): 20, (True, SECOND): 31}


def test_all_complete_census_rows_are_released_in_independently_k_anonymous_windows(
    spark,
):
    folder = sample_folder("sf0.001")
    group_sizes = Counter(
        row[:-1] for row in streams.stream_adaptive_release(spark, folder).collect()
    )
    assert len({group[1] for group in group_sizes}) > 10
    assert min(group_sizes.values()) >= 100
    assert group_sizes.total() == len(build_census_model(folder).complete)


def test_stream_lists_folder_only_at_startup_and_prunes_old_state_but_keeps_output(
    spark, tmp_path, monkeypatch
):
    listing_calls = []
    listing_counts = []
    original_matching_paths = versions.matching_paths
    monkeypatch.setattr(
        versions,
        "matching_paths",
        lambda *args: listing_calls.append(args) or original_matching_paths(*args),
    )
    spark.range(5, numPartitions=5).write.parquet(f"{tmp_path}/inbox")
    stream_df = (
        spark.readStream.schema("id long")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/inbox")
    )
    folder = StreamFolder(spark, f"{tmp_path}/output", state_versions=2)

    def process_batch(batch_df, _):
        listing_counts.append(len(listing_calls))
        return {"state": batch_df, "output": batch_df}

    folder.commit_batches(
        stream_df, "append", process_batch, state=["state"]
    ).awaitTermination()
    assert len(listing_counts) == 5 and len(set(listing_counts[1:])) == 1
    assert len(list(tmp_path.glob("output/batches/*/state"))) == 2
    assert (
        folder.versions.read("state").count(),
        folder.versions.read_all("output").count(),
    ) == (1, 5)
