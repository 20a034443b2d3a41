"""DuckDB reference SQL for the specialization search queries. Every search step is evaluated."""

from collections.abc import Sequence

from throng.datasets.census import QIDS
from throng.queries.office_sql import (
    TAXONOMY_DOCUMENTS_CTES,
    MATCHED_CTES,
    QID_LIST,
    SCORES_CTES,
    labelled,
    lineage,
    matched,
    build_query,
)


def steps(
    qids: Sequence[str] = QIDS,
    part: str = "0",
    is_start: str = "depth = 0",
    is_candidate: str = "NOT is_leaf",
) -> str:
    """Build CTEs for the search `steps` in each `part` of `matched`, with their rows, groups and metrics."""
    rows_sql = (
        f"SELECT part, step_no, complete.* FROM steps JOIN complete ON part = {part}"
    )
    return f"""{lineage(part, qids)}, {SCORES_CTES},
    parts AS (SELECT DISTINCT {part} AS part FROM (SELECT 1) LEFT JOIN matched ON true),
    candidates AS (
        SELECT *, {{attribute: attribute, node: node, score: coalesce(score, 0)}} AS candidate
        FROM (FROM parts, nodes) LEFT JOIN scores USING (part, attribute, node)
        WHERE {is_candidate}),
    offspring AS (
        SELECT part, attribute, parent_node, list(candidate ORDER BY position) AS children
        FROM candidates GROUP BY ALL),
    steps AS (
        SELECT part, 0 AS step_no, NULL::STRUCT(attribute VARCHAR, node VARCHAR, score DOUBLE) AS split,
               list(candidate ORDER BY list_position({list(qids)}, attribute), position) AS frontier,
               (SELECT flatten(list(list_transform(path[:-2], lambda n: [attribute, n])))
                FROM nodes WHERE {is_start}) AS opened
        FROM candidates WHERE {is_start} GROUP BY part
        UNION ALL
        SELECT s.part, step_no + 1, best, list_concat(list_filter(frontier, lambda c: c != best), children),
               list_append(opened, [best.attribute, best.node])
        FROM (SELECT *, list_reduce(frontier, lambda a, b: if(b.score >= a.score, b, a)) AS best
              FROM steps WHERE len(frontier) > 0) s
        LEFT JOIN offspring o ON (o.part, o.attribute, o.parent_node) = (s.part, best.attribute, best.node)),
    step_labels AS (
        SELECT part, step_no, attribute, node, list_contains(opened, [attribute, node]) AS is_split,
               coalesce(list_filter(path, lambda n: NOT list_contains(opened, [attribute, n]))[1], node) AS label
        FROM steps, nodes),
    {labelled("step_rows", rows_sql, "step_labels", ["part", "step_no"], qids)},
    step_groups AS (SELECT part, step_no, {", ".join(qids)}, count(*) AS row_count FROM step_rows GROUP BY ALL),
    step_figures AS (
        SELECT part, step_no, count(*) AS group_count, min(row_count) AS k, sum(row_count)::BIGINT AS all_rows,
               sum(row_count * row_count) / sum(row_count) AS mean_group_size
        FROM step_groups GROUP BY ALL)"""


def stop(k: str = "100", rollback: int = 1) -> str:
    """Build an aggregate that selects the step to release by its `k`, or null if the first step's k is too small."""
    return f"""CASE WHEN max(k) >= {k} THEN coalesce(
        min(step_no) FILTER (WHERE k = {k}),
        min(greatest(step_no - {rollback}, 0)) FILTER (WHERE k < {k}),
        max(step_no)) END"""


def nodes_from_paths(paths_sql: str) -> str:
    """Build a query that derives nodes from (`attribute`, `path`) rows, with siblings sorted by label."""
    return f"""
        SELECT attribute, path[-1] AS node, path[-2] AS parent_node, path, len(path)::INT - 1 AS depth,
               [(row_number() OVER (ORDER BY path))::INT] AS position,
               coalesce(lead(len(path)) OVER (PARTITION BY attribute ORDER BY path) <= len(path), true) AS is_leaf
        FROM (SELECT DISTINCT attribute, unnest(list_transform(path, lambda n, i: path[:i])) AS path FROM ({paths_sql}))"""


CHOSEN_STEP_CTE = (
    f"chosen AS (SELECT part, {stop()} AS step_no FROM step_figures GROUP BY part)"
)

SPECIALIZATION_TRACE = build_query(
    MATCHED_CTES,
    steps(),
    """SELECT step_no, split.attribute, split.node, split.score, coalesce(group_count, 0) AS group_count, k
    FROM steps LEFT JOIN step_figures USING (part, step_no)""",
)

SPECIALIZATION_CUT = build_query(
    MATCHED_CTES,
    steps(),
    CHOSEN_STEP_CTE,
    f"""SELECT attribute, label AS node, count(record_id) AS row_count
    FROM step_labels JOIN chosen USING (part, step_no)
    LEFT JOIN (UNPIVOT complete ON {QID_LIST} INTO NAME attribute VALUE node) USING (attribute, node)
    WHERE NOT is_split GROUP BY attribute, label""",
)

K_SWEEP = build_query(
    MATCHED_CTES,
    steps(),
    f"""chosen AS (
        SELECT requested_k, {stop("requested_k")} AS step_no
        FROM unnest([2, 5, 10, 25, 50, 100, 250, 1000, 10000]::BIGINT[]) requests(requested_k)
        LEFT JOIN step_figures ON true GROUP BY requested_k)""",
    """SELECT requested_k, if(step_no IS NULL, 'refused', 'released') AS status, step_no AS splits, k AS final_k,
           group_count, mean_group_size
    FROM chosen LEFT JOIN step_figures USING (step_no)""",
)

ANONYMIZE_WITH_OUTLIER_BUDGET = build_query(
    MATCHED_CTES,
    steps(),
    """chosen AS (
        SELECT step_no, sum(if(row_count < 100, row_count, 0))::BIGINT AS outlier_rows
        FROM step_groups GROUP BY step_no HAVING outlier_rows <= sum(row_count) // 20
        ORDER BY step_no DESC LIMIT 1)""",
    f"""SELECT {QID_LIST}, row_count, step_no AS splits, outlier_rows
    FROM step_groups JOIN chosen USING (step_no) WHERE row_count >= 100""",
)

ANONYMIZE_DIVERSE = build_query(
    MATCHED_CTES,
    steps(),
    f"""mixes AS (
        SELECT step_no, {QID_LIST}, sum(n)::BIGINT AS row_count, max(n) / sum(n) AS top_share
        FROM (SELECT step_no, {QID_LIST}, income, count(*) AS n FROM step_rows GROUP BY ALL) GROUP BY ALL),
    chosen AS (
        SELECT coalesce(min(step_no - 1) FILTER (WHERE row_count < 100 OR top_share > 0.95), max(step_no)) AS step_no
        FROM mixes)""",
    f"SELECT {QID_LIST}, row_count, top_share, step_no AS splits FROM mixes JOIN chosen USING (step_no)",
)

ANONYMIZE_BY_HOUSEHOLD = build_query(
    MATCHED_CTES,
    steps(),
    f"""spans AS (
        SELECT step_no, {QID_LIST}, count(DISTINCT household_id) AS household_count, count(*) AS row_count
        FROM step_rows WHERE household_id IS NOT NULL GROUP BY ALL),
    chosen AS (SELECT {stop()} AS step_no FROM (SELECT step_no, min(household_count) AS k FROM spans GROUP BY ALL))""",
    f"SELECT {QID_LIST}, household_count, row_count FROM spans JOIN chosen USING (step_no)",
)

_QIDS_WITH_AGE = (*QIDS, "age_band")

_AGE_PATHS = """
    SELECT 'age_band' AS attribute, unnest([['Any', '17-39', '17-26'], ['Any', '17-39', '27-39'],
                                            ['Any', '40-90', '40-59'], ['Any', '40-90', '60-90']]) AS path"""

ANONYMIZE_WITH_AGE_BANDS = build_query(
    TAXONOMY_DOCUMENTS_CTES,
    f"""nodes AS (FROM main_nodes UNION ALL BY NAME {nodes_from_paths(_AGE_PATHS)}),
    banded AS (
        SELECT *, CASE WHEN age BETWEEN 17 AND 26 THEN '17-26' WHEN age BETWEEN 27 AND 39 THEN '27-39'
                       WHEN age BETWEEN 40 AND 59 THEN '40-59' WHEN age BETWEEN 60 AND 90 THEN '60-90' END AS age_band
        FROM census)""",
    matched("banded", _QIDS_WITH_AGE),
    steps(_QIDS_WITH_AGE),
    CHOSEN_STEP_CTE,
    f"SELECT {QID_LIST}, age_band, row_count FROM step_groups JOIN chosen USING (part, step_no)",
)
