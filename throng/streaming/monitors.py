"""Streaming metrics, rewritten to the `figures` table after every micro-batch.

Each monitor is a streaming aggregation over labels, so its state is bounded by the taxonomy size and
the number of time periods rather than by the row count. No watermark is needed, so late rows are
never dropped and results do not depend on arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from throng.functions.literals import literal, array_lookup, quoted
from throng.operators.matching import node_name_exprs
from throng.operators.microdata import CLASS, NODE, ROWS, Microdata
from throng.operators.scoring import class_counts_by_node, score_splits
from throng.streaming.folder import StreamFolder
from throng.taxonomy import Cut, Taxonomy
from throng.toolkit.execution import checkpoint, run_with_metrics
from throng.toolkit.frames import aggregate, create_small_df

METRICS_TABLE = "figures"


def monitor_group_sizes(
    stream: DataFrame,
    cut: Cut,
    sensitive: str,
    k: int,
    target: str,
    folder: StreamFolder,
) -> StreamingQuery:
    """Track each group's `row_count`, `target_rows` (rows of class `target`) and `is_safe` (at least `k` rows)."""
    microdata = Microdata.of(stream, cut.taxonomy, sensitive).complete().under(cut)
    groups = microdata.grouped(
        measures=[f"count_if({CLASS} = {literal(target)}) AS target_rows"]
    )
    sizes_df = groups.labelled(
        f"{ROWS} AS row_count", "target_rows", f"{ROWS} >= {k:d} AS is_safe"
    )
    return folder.commit_batches(
        sizes_df,
        "complete",
        lambda batch_df, _: {METRICS_TABLE: batch_df},
        state=[METRICS_TABLE],
    )


def monitor_weekly_k(
    stream: DataFrame,
    cut: Cut,
    sensitive: str,
    event_time: str,
    arrival_time: str,
    grace_days: int,
    folder: StreamFolder,
) -> StreamingQuery:
    """Track the `k` that each week's release would have, excluding rows that arrive over `grace_days` late."""
    event_col = quoted(event_time)
    arrival_col = quoted(arrival_time)
    microdata = (
        Microdata.of(stream.where(f"{event_col} IS NOT NULL"), cut.taxonomy, sensitive)
        .complete()
        .under(cut)
    )
    groups = microdata.keyed(
        week_start=f"trunc(date({event_col}), 'week')",
        is_late=f"{arrival_col} > {event_col} + INTERVAL {24 * grace_days:d} HOURS",
    ).grouped()

    def compute_weekly_metrics(batch_df: DataFrame, _: int) -> dict[str, DataFrame]:
        metrics_df = aggregate(
            batch_df,
            ["week_start"],
            f"sum(IF(is_late, 0, {ROWS})) AS row_count",
            f"sum(IF(is_late, {ROWS}, 0)) AS late_rows",
            "count_if(NOT is_late) AS group_count",
            f"min({ROWS}) FILTER (WHERE NOT is_late) AS k",
        )
        return {METRICS_TABLE: metrics_df}

    return folder.commit_batches(
        groups.df, "complete", compute_weekly_metrics, state=[METRICS_TABLE]
    )


def monitor_root_scores(
    stream: DataFrame,
    taxonomy: Taxonomy,
    sensitive: str,
    arrival_time: str,
    folder: StreamFolder,
) -> StreamingQuery:
    """Track each root's score over all rows up to the end of each month, flagging the top root as `is_best`."""
    microdata = Microdata.of(stream, taxonomy, sensitive).under(
        Cut.at_depth(taxonomy, 1)
    )
    # Keep unmatched values as a null node so that a month with no matched values is still reported.
    nodes_df = microdata.df.selectExpr(
        f"trunc(date({quoted(arrival_time)}), 'month') AS month_start",
        f"explode(array({', '.join(microdata.codes)})) AS {NODE}",
        CLASS,
    )
    counts_df = aggregate(nodes_df, ["month_start", NODE, CLASS], f"count(*) AS {ROWS}")
    return folder.commit_batches(
        counts_df,
        "complete",
        lambda batch_df, _: {METRICS_TABLE: _compute_root_scores(batch_df, taxonomy)},
        state=[METRICS_TABLE],
    )


def _compute_root_scores(monthly_counts_df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    counts_df, metrics = run_with_metrics(
        monthly_counts_df,
        checkpoint,
        "sort_array(collect_set(string(month_start))) AS months",
    )
    months = list(metrics["months"])

    # Forward-fill each running total until the next month that updates it.
    window_sql = f"OVER (PARTITION BY {NODE}, {CLASS} ORDER BY month_no)"
    running_totals_df = (
        counts_df.selectExpr(
            "*",
            f"int(array_position({literal(months, 'array<date>')}, month_start)) - 1 AS month_no",
        )
        .selectExpr(
            "*",
            f"sum({ROWS}) {window_sql} AS total",
            f"lead(month_no, 1, {len(months)}) {window_sql} AS next_no",
        )
        .selectExpr(
            "explode(sequence(month_no, next_no - 1)) AS month_no",
            NODE,
            CLASS,
            f"total AS {ROWS}",
        )
    )
    zero_counts_df = create_small_df(
        counts_df.sparkSession,
        (
            (month_no, root, 0)
            for month_no in range(len(months))
            for root in taxonomy.roots
        ),
        **{"month_no": "int", NODE: "int", ROWS: "bigint"},
    )
    all_counts_df = running_totals_df.unionByName(
        zero_counts_df, allowMissingColumns=True
    )
    class_counts_df = class_counts_by_node(all_counts_df, taxonomy, ["month_no"])
    return (
        score_splits(class_counts_df, ["month_no"])
        .where(f"array_contains({literal(taxonomy.roots, 'array<int>')}, {NODE})")
        .selectExpr(
            f"{array_lookup(months, 'month_no', 'date')} AS month_start",
            *node_name_exprs(taxonomy, NODE),
            "row_count",
            "info_gain",
            "score",
            f"row_number() OVER (PARTITION BY month_no ORDER BY score DESC, {NODE} DESC) = 1 AS is_best",
        )
        .drop("node")
    )
