"""DuckDB reference SQL for the census update queries."""

from throng.queries.office_sql import (
    CUT_LABELS_CTES,
    CUT_ROWS_CTE,
    NODES_CTES,
    QID_LIST,
    matched,
    build_query,
)

_VERSIONS_CTES = f"""
    originals AS (SELECT DISTINCT record_id, {QID_LIST}, income FROM census),
    winners AS (
        FROM census_changes WHERE change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1),
    merged AS (
        SELECT *, NULL::BIGINT AS change_id FROM originals ANTI JOIN winners USING (record_id)
        UNION ALL
        SELECT record_id, {QID_LIST}, income, change_id FROM winners WHERE change_kind = 'upsert'),
    versions AS (SELECT false AS is_after, * FROM originals UNION ALL BY NAME SELECT true AS is_after, * FROM merged)"""

MERGE_CENSUS_CHANGES = build_query(_VERSIONS_CTES, "FROM merged")

FREQUENCY_TABLE_UPSERT = build_query(
    _VERSIONS_CTES,
    f"""SELECT {QID_LIST}, income, count(*) FILTER (WHERE is_after) AS record_count,
           sum(if(is_after, 1, -1))::BIGINT AS count_change
    FROM versions GROUP BY ALL HAVING record_count > 0""",
)

RELEASE_CHECK_AFTER_CHANGES = build_query(
    NODES_CTES,
    _VERSIONS_CTES,
    matched("versions"),
    CUT_LABELS_CTES,
    CUT_ROWS_CTE,
    f"""members AS (
        SELECT {QID_LIST}, record_id, bool_or(NOT is_after) AS was_in, bool_or(is_after) AS is_in
        FROM cut_rows WHERE cut_name = 'fine' GROUP BY ALL)""",
    f"""SELECT {QID_LIST}, count(*) FILTER (WHERE was_in) AS before_count, count(*) FILTER (WHERE is_in) AS after_count,
           count(*) FILTER (WHERE NOT is_in) AS left_count, count(*) FILTER (WHERE NOT was_in) AS joined_count,
           CASE WHEN after_count = 0 THEN 'empty' WHEN after_count >= 100 THEN 'safe'
                WHEN before_count >= 100 THEN 'broken' ELSE 'small' END AS status
    FROM members GROUP BY {QID_LIST}""",
)
