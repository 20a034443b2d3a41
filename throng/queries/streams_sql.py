"""DuckDB reference SQL for the streaming queries' results after the full census has been processed."""

from throng.datasets.census import QIDS
from throng.queries.office_sql import (
    CUT_GROUPS_CTES,
    NODES_CTES,
    QID_LIST,
    SCORES_CTES,
    lineage,
    matched,
    build_query,
)

STREAM_GENERALIZE = build_query(
    CUT_GROUPS_CTES,
    f"SELECT record_id, {QID_LIST}, income FROM cut_rows WHERE cut_name = 'standard'",
)

STREAM_GROUP_SIZES = build_query(
    CUT_GROUPS_CTES,
    f"""SELECT {QID_LIST}, row_count, high_income_rows, row_count >= 100 AS is_safe
    FROM cut_groups WHERE cut_name = 'fine'""",
)

STREAM_HOLD_UNTIL_K = build_query(
    CUT_GROUPS_CTES,
    f"""SELECT {QID_LIST}, income FROM cut_rows JOIN cut_groups USING (cut_name, {QID_LIST})
    WHERE cut_name = 'regional' AND records >= 100""",
)

STREAM_WEEKLY_K = build_query(
    CUT_GROUPS_CTES,
    f"""weekly_groups AS (
        SELECT date_trunc('week', surveyed_at)::DATE AS week_start,
               count(*) FILTER (WHERE received_at > surveyed_at + INTERVAL 168 HOUR) AS late,
               nullif(count(*) - late, 0) AS on_time
        FROM cut_rows WHERE cut_name = 'coarse' AND surveyed_at IS NOT NULL GROUP BY week_start, {QID_LIST})""",
    """SELECT week_start, coalesce(sum(on_time), 0)::BIGINT AS row_count, sum(late)::BIGINT AS late_rows,
           count(on_time) AS group_count, min(on_time) AS k
    FROM weekly_groups GROUP BY ALL""",
)

STREAM_SPLIT_SCORES = build_query(
    NODES_CTES,
    """months AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS month_start FROM census),
    received AS (FROM months JOIN census ON received_at < month_start + INTERVAL 1 MONTH)""",
    matched("received"),
    lineage("month_start"),
    SCORES_CTES,
    f"""SELECT part AS month_start, attribute, coalesce(row_count, 0) AS row_count,
           coalesce(info_gain, 0) AS info_gain, coalesce(s.score, 0) AS score,
           row_number() OVER (PARTITION BY part
               ORDER BY coalesce(s.score, 0) DESC, list_position({list(QIDS)}, attribute) DESC) = 1 AS is_best
    FROM (FROM months m(part), nodes WHERE depth = 0) LEFT JOIN scores s USING (part, attribute, node)""",
)
