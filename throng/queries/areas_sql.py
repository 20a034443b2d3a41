"""DuckDB reference SQL for the geographic hierarchy queries."""

from throng.queries.office_sql import SCORES_CTES, build_query

_ROOTED_CTE = """
    rooted AS (
        SELECT area_id, [area_id] AS path FROM areas WHERE parent_id IS NULL
        UNION ALL
        SELECT a.area_id, list_append(path, a.area_id) FROM rooted r JOIN areas a ON a.parent_id = r.area_id)"""

_LINEAGE_CTES = f"""{_ROOTED_CTE},
    lineage AS (
        SELECT 0 AS part, 'area' AS attribute, unnest(path) AS node, unnest(path[2:]) AS child, income
        FROM census JOIN rooted USING (area_id))"""

AREA_PATHS = build_query(
    _ROOTED_CTE,
    """orphans AS (
        SELECT area_id FROM areas WHERE parent_id NOT IN (SELECT area_id FROM areas)
        UNION ALL
        SELECT a.area_id FROM orphans o JOIN areas a ON a.parent_id = o.area_id)""",
    """SELECT area_id,
           CASE WHEN path IS NOT NULL THEN 'ok' WHEN area_id IN (FROM orphans) THEN 'orphan' ELSE 'cycle' END
               AS status,
           path[1] AS root_id, (len(path) - 1)::INT AS depth, array_to_string(path, '/') AS id_path,
           NOT EXISTS (FROM areas child WHERE child.parent_id = a.area_id) AS is_leaf
    FROM areas a LEFT JOIN rooted USING (area_id)""",
)

AREA_GENERALIZE_BY_LEVEL = build_query(
    _ROOTED_CTE,
    "SELECT record_id, coalesce(path[3], path[1]) AS area_id_generalized FROM census LEFT JOIN rooted USING (area_id)",
)

AREA_SPLIT_SCORES = build_query(
    _LINEAGE_CTES,
    SCORES_CTES,
    """SELECT area_id, coalesce(row_count, 0) AS row_count, coalesce(info_gain, 0) AS info_gain,
           coalesce(anonymity_loss, 0) AS anonymity_loss, coalesce(score, 0) AS score
    FROM rooted LEFT JOIN scores ON node = area_id WHERE area_id IN (SELECT parent_id FROM areas)""",
)

AREA_ANONYMIZE = build_query(
    _LINEAGE_CTES,
    """parts AS (SELECT node, child, count(*) AS n FROM lineage GROUP BY ALL),
    published AS (
        SELECT area_id, 0 AS depth FROM areas
        WHERE parent_id IS NULL AND area_id IN (SELECT node FROM parts GROUP BY node HAVING sum(n) >= 100)
        UNION ALL
        SELECT a.area_id, depth + 1 FROM published p JOIN areas a ON a.parent_id = p.area_id
        WHERE p.area_id NOT IN (SELECT node FROM parts WHERE n < 100)),
    homes AS (
        SELECT r.area_id, arg_max(ancestor, depth) AS published_area_id
        FROM (SELECT area_id, unnest(path) AS ancestor FROM rooted) r JOIN published p ON p.area_id = ancestor
        GROUP BY ALL)""",
    """SELECT record_id, published_area_id,
           nullif(count(published_area_id) OVER (PARTITION BY published_area_id), 0) AS group_size
    FROM census LEFT JOIN homes USING (area_id)""",
)
