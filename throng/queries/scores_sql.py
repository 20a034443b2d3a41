"""DuckDB reference SQL for the scoring queries."""

from throng.datasets.census import QIDS
from throng.queries.office_sql import (
    MATCHED_CTES,
    SCORES_CTES,
    expand_template,
    lineage,
    build_query,
)

NODE_SUPPORT = build_query(
    MATCHED_CTES,
    lineage(),
    """SELECT attribute, node, count(part) AS row_count, count(part) FILTER (WHERE child IS NULL) AS direct_rows,
           count(*) FILTER (WHERE income = '<=50K') AS low_income_rows,
           count(*) FILTER (WHERE income = '>50K') AS high_income_rows
    FROM nodes LEFT JOIN lineage USING (attribute, node) GROUP BY ALL""",
)

SPLIT_STATISTICS = build_query(
    MATCHED_CTES,
    lineage(),
    """SELECT attribute, node, 'child_class' AS grain, child, income, count(*) AS row_count
    FROM lineage WHERE child IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT attribute, node, 'child', child, NULL, count(*) FROM lineage WHERE child IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT attribute, node, 'node_class', NULL, income, count(*) FROM lineage GROUP BY ALL
    UNION ALL
    SELECT attribute, node, 'node', NULL, NULL, count(*) FROM lineage GROUP BY ALL""",
)

_MEASURES = (
    "row_count",
    "entropy",
    "child_entropy",
    "info_gain",
    "anonymity_loss",
    "score",
)

_ALL_SCORES_CTES = f"""{MATCHED_CTES}, {lineage()}, {SCORES_CTES},
    all_scores AS (
        SELECT attribute, node, {expand_template("coalesce(#, 0) AS #", _MEASURES)}
        FROM nodes LEFT JOIN scores USING (attribute, node))"""

SPLIT_SCORES = build_query(_ALL_SCORES_CTES, "FROM all_scores")

BEST_SPLIT = build_query(
    _ALL_SCORES_CTES,
    f"""SELECT cut_name, candidate_set, attribute, node, score,
           (count(*) OVER (PARTITION BY cut_name, candidate_set))::INT AS candidate_count
    FROM (SELECT DISTINCT * FROM cut_nodes)
    JOIN nodes USING (attribute, node)
    JOIN all_scores USING (attribute, node)
    JOIN (VALUES ('all'), ('non_leaf')) sets(candidate_set) ON candidate_set = 'all' OR NOT is_leaf
    QUALIFY row_number() OVER (PARTITION BY cut_name, candidate_set
        ORDER BY score DESC, list_position({list(QIDS)}, attribute) DESC, position DESC) = 1""",
)
