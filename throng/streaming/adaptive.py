"""Publish a stream with bounded latency, adapting the cut to each window's data."""

import time
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from throng.functions.literals import literal, quoted
from throng.operators.microdata import CLASS, ROWS, Microdata
from throng.operators.releases import expand_release_rows
from throng.plans.partitioned import collect_partition_sizes, specialize_partitions
from throng.streaming.folder import StreamFolder, with_heartbeat
from throng.taxonomy import Taxonomy

RELEASE_TABLE = "release"
SUPPRESSED_TABLE = "suppressed"
PENDING_TABLE = "held"
WINDOW_COLUMN = "window_start"


def release_adaptively(
    stream: DataFrame,
    taxonomy: Taxonomy,
    sensitive: str,
    k: int,
    arrival_time: str,
    window_days: int,
    folder: StreamFolder,
    max_wait: timedelta | None = None,
    early_release_groups: int = 10,
) -> StreamingQuery:
    """Group rows into tumbling windows of `window_days` and publish each window under its own cut.

    High-volume windows get fine cuts and low-volume windows get coarse ones. A window with fewer than `k`
    complete rows is merged with an adjacent window, under the earlier `window_start`. No row is published twice,
    so releases cannot be intersected, and each (`batch_no`, `window_start`) is k-anonymous on its own.

    A long-running job buffers its latest release until it has enough rows for `early_release_groups` groups,
    or until a row has waited for `max_wait`, which defaults to the window length. The wait is measured in
    processing time, even while the stream is idle, so timestamps in the data cannot extend it. An
    `availableNow` job publishes everything it can without waiting.

    Publishing is only impossible when fewer than `k` complete rows are pending in total. Rows past their deadline
    then go to `suppressed`. Every complete row is therefore in `release`, in `suppressed`, or in the latest `held`.
    """
    microdata = Microdata.of(stream, taxonomy, sensitive)
    date_sql = f"nvl(date({quoted(arrival_time)}), current_date())"
    microdata = microdata.keyed(
        **{
            WINDOW_COLUMN: f"date_sub({date_sql}, pmod(unix_date({date_sql}), {window_days:d}))"
        }
    )
    max_wait_seconds = (
        timedelta(window_days) if max_wait is None else max_wait
    ).total_seconds()

    def process_batch(batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        now = time.time()
        overdue_sql = f"deadline <= {now!r}D"
        pending = batch_df.selectExpr("*", f"{now + max_wait_seconds!r}D AS deadline")
        has_overdue = max_wait_seconds <= 0
        if folder.versions.latest() is not None:
            buffered_df = folder.versions.read(PENDING_TABLE)
            pending = pending.unionByName(buffered_df)
            has_overdue = has_overdue or not buffered_df.where(overdue_sql).isEmpty()
            if not has_overdue and batch_df.isEmpty():
                return {}
        pending = microdata.with_df(pending).grouped(CLASS, "deadline").checkpoint()

        row_counts = collect_partition_sizes(pending)
        releases = merge_small_windows(row_counts, k)
        if releases and folder.keeps_running and not has_overdue:
            if (
                sum(row_counts[window] for window in releases[-1])
                < k * early_release_groups
            ):
                releases.pop()
        release_start_by_window = {
            str(window): windows[0] for windows in releases for window in windows
        }
        release_start_sql = f"{literal(release_start_by_window, 'map<string, date>')}[string({WINDOW_COLUMN})]"
        released_df = pending.df.selectExpr(
            f"{release_start_sql} AS {WINDOW_COLUMN}", f"* EXCEPT ({WINDOW_COLUMN})"
        )
        cuts = specialize_partitions(
            pending.with_df(released_df), [windows[0] for windows in releases], k
        )

        unreleased = pending.where(f"{release_start_sql} IS NULL")
        outputs = {
            RELEASE_TABLE: expand_release_rows(
                cuts.generalized().grouped(CLASS), sensitive, sum(row_counts.values())
            ),
            "cuts": cuts.cut_table(),
            SUPPRESSED_TABLE: unreleased.where(overdue_sql)
            .complete()
            .labelled(
                f"{CLASS} AS {quoted(sensitive)}",
                f"{ROWS} AS row_count",
                leading=[WINDOW_COLUMN],
            ),
        }
        tagged_outputs = {
            name: df.selectExpr(f"{batch_id}L AS batch_no", "*")
            for name, df in outputs.items()
        }
        return tagged_outputs | {
            PENDING_TABLE: unreleased.where(f"NOT {overdue_sql}").df
        }

    input_df = with_heartbeat(
        microdata.df.selectExpr(WINDOW_COLUMN, *microdata.codes, CLASS, ROWS)
    )
    return folder.commit_batches(
        input_df, "append", process_batch, state=[PENDING_TABLE]
    )


def merge_small_windows(row_counts: Mapping[date, int], k: int) -> list[list[date]]:
    """Greedily merge consecutive windows into releases of at least `k` rows.

    Leftover windows are added to the last release. The result is empty if there are fewer than `k` rows in total.
    """
    releases = []
    current_windows = []
    current_count = 0
    for window in sorted(row_counts):
        current_windows.append(window)
        current_count += row_counts[window]
        if current_count >= k:
            releases.append(current_windows)
            current_windows, current_count = [], 0
    if releases:
        releases[-1] += current_windows
    return releases
