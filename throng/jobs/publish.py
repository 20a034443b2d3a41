"""Publish a table under a cut found by search or specified manually."""

from functools import partial

from pyspark.sql import DataFrame

from throng.errors import UnreachableAnonymity
from throng.functions.literals import literal, quoted
from throng.jobs.outputs import (
    JobResult,
    require_no_existing_output,
    write_report,
    write_table,
)
from throng.operators.frequency import measure_k
from throng.operators.microdata import CLASS, ROWS, Microdata
from throng.operators.releases import cut_support, expand_release_rows
from throng.plans.anonymize import Anonymization
from throng.plans.joint import PUBLISHED_ID, JointCut
from throng.taxonomy import Cut, Taxonomy
from throng.toolkit.execution import checkpoint, run_with_metrics, run_concurrently
from throng.toolkit.frames import aggregate, repeat_rows


def publish(
    result: Anonymization,
    folder: str,
    file_format: str = "parquet",
    with_trace: bool = True,
) -> JobResult:
    """Write `release`, `cut`, `trace` and `report` under `folder`. Share only `release` with recipients."""
    spark = result.profiles.data.spark
    require_no_existing_output(spark, folder)
    result = result.collapsed()
    actions = [
        lambda: write_table(result.release(), f"{folder}/release", file_format),
        lambda: result.summary,
        lambda: write_table(result.cut_table(), f"{folder}/cut", file_format),
    ]
    if with_trace:
        actions.append(
            lambda: write_table(result.trace(), f"{folder}/trace", file_format)
        )
    release_df, summary, *_ = run_concurrently(spark, actions)
    write_report(spark, folder, summary._asdict())
    return JobResult(release_df, summary._asdict())


def publish_jointly(
    result: JointCut, sensitive: str, column: str, folder: str
) -> JobResult:
    """Write `release`, `cut` and `report` for a joint search, publishing the hierarchy nodes as attribute `column`.

    `cut` omits hierarchy nodes that have no rows. The release is returned in aggregated form, with a `row_count`.
    """
    cells = result.cells
    require_no_existing_output(cells.spark, folder)
    stats = (
        cells.grouped(PUBLISHED_ID)
        .df.selectExpr(f"min({ROWS}) AS k", f"sum({ROWS}) AS released")
        .first()
    )
    output_exprs = (
        f"{PUBLISHED_ID} AS {quoted(column)}",
        f"{CLASS} AS {quoted(sensitive)}",
    )
    node_counts_df = aggregate(
        cells.df,
        [f"{literal(column)} AS attribute", f"string({PUBLISHED_ID}) AS node"],
        f"sum({ROWS})",
    )
    tables = {
        "release": cells.with_df(repeat_rows(cells.df, ROWS, stats.released)).labelled(
            *output_exprs
        ),
        "cut": cut_support(cells, result.cut).union(node_counts_df),
    }
    run_concurrently(
        cells.spark,
        [
            partial(write_table, table, f"{folder}/{name}")
            for name, table in tables.items()
        ],
    )
    report = {"final_k": stats.k, "suppressed_rows": result.input_rows - stats.released}
    write_report(cells.spark, folder, report)
    return JobResult(cells.labelled(*output_exprs, f"{ROWS} AS row_count"), report)


def publish_under_cut(
    df: DataFrame, cut: Cut, sensitive: str, k: int, folder: str
) -> JobResult:
    """Write the `release` for a fixed cut, suppressing groups smaller than `k`, and verify k on the written data."""
    require_no_existing_output(df.sparkSession, folder)
    counts = Microdata.of(df, cut.taxonomy, sensitive).under(cut).grouped(CLASS)
    cells_df, input_metrics = run_with_metrics(
        counts.df,
        checkpoint,
        f"coalesce(sum({ROWS}), 0) AS input_rows",
        f"coalesce(sum(IF({counts.is_complete}, 0, {ROWS})), 0) AS incomplete_rows",
    )
    eligible_cells = counts.with_df(cells_df).complete().in_groups_of(k)
    release_df = write_table(
        expand_release_rows(eligible_cells, sensitive, input_metrics["input_rows"]),
        f"{folder}/release",
    )

    output_metrics = measure_k(release_df, cut.taxonomy.attributes).first()
    if output_metrics.row_count and output_metrics.k < k:
        raise UnreachableAnonymity(
            f"the release in {folder} has k = {output_metrics.k}, not {k}"
        )
    report = input_metrics | {
        "small_group_rows": input_metrics["input_rows"]
        - input_metrics["incomplete_rows"]
        - output_metrics.row_count,
        "released_rows": output_metrics.row_count,
        "final_k": output_metrics.k,
    }
    write_report(df.sparkSession, folder, report)
    return JobResult(release_df, report)


def quarantine_incomplete_rows(
    df: DataFrame, taxonomy: Taxonomy, sensitive: str, folder: str
) -> JobResult:
    """Write incomplete rows, which cannot be released, to `suppressed` under `folder` and return the complete rows."""
    data = Microdata.of(df, taxonomy, sensitive)
    columns = [quoted(name) for name in df.columns]
    _, report = run_with_metrics(
        data.incomplete().df.selectExpr(*columns),
        lambda incomplete_df: incomplete_df.write.parquet(f"{folder}/suppressed"),
        "count(*) AS suppressed_rows",
    )
    write_report(df.sparkSession, folder, report)
    return JobResult(data.complete().df.selectExpr(*columns), report)
