"""DuckDB reference SQL for the taxonomy queries."""

from throng.datasets.census import QIDS
from throng.queries.office_sql import (
    TAXONOMY_DOCUMENTS_CTES,
    NODES_CTES,
    VALUE_COUNTS_CTE,
    build_query,
)

TAXONOMY_VALIDATE = build_query(
    TAXONOMY_DOCUMENTS_CTES,
    """SELECT d.taxonomy, status, tree_count, node_count, leaf_count, max_depth, duplicate_labels
    FROM documents d
    LEFT JOIN document_sizes s ON s.taxonomy = d.taxonomy AND status IN ('valid', 'duplicate_label')""",
)

TAXONOMY_EDGES = build_query(
    TAXONOMY_DOCUMENTS_CTES,
    "SELECT taxonomy, attribute, node, parent_node, coalesce(position[-1], 0) AS ordinal FROM all_nodes",
)

TAXONOMY_PATHS = build_query(
    TAXONOMY_DOCUMENTS_CTES,
    """SELECT taxonomy, attribute, node, array_to_string(path, ' > ') AS node_path, depth, is_leaf,
           (SELECT count(*) FROM all_nodes leaf
            WHERE leaf.taxonomy = n.taxonomy AND leaf.attribute = n.attribute
              AND leaf.is_leaf AND list_contains(leaf.path, n.node))::INT AS leaf_count
    FROM all_nodes n""",
)

TAXONOMY_REVISION_IMPACT = build_query(
    TAXONOMY_DOCUMENTS_CTES,
    VALUE_COUNTS_CTE,
    """editions AS (
        SELECT attribute, node,
               max(array_to_string(path, ' > ')) FILTER (WHERE taxonomy = 'main') AS old_path,
               max(array_to_string(path, ' > ')) FILTER (WHERE taxonomy = 'revised') AS new_path
        FROM all_nodes GROUP BY ALL)""",
    """SELECT attribute, node,
           CASE WHEN old_path IS NULL THEN 'added' WHEN new_path IS NULL THEN 'removed' ELSE 'moved' END
               AS change_type,
           old_path, new_path, coalesce(row_count, 0) AS row_count
    FROM editions LEFT JOIN value_counts USING (attribute, node)
    WHERE old_path IS DISTINCT FROM new_path""",
)

CUT_VALIDATE = build_query(
    NODES_CTES,
    VALUE_COUNTS_CTE,
    f"""checked AS (
        SELECT cut_name, attribute FROM cut_nodes UNION SELECT cut_name, unnest({list(QIDS)}) FROM cut_nodes),
    unknown AS (
        SELECT cut_name, attribute, count(DISTINCT node) AS n
        FROM cut_nodes ANTI JOIN nodes USING (attribute, node) GROUP BY ALL),
    coverage AS (
        SELECT cut_name, attribute, node,
               (SELECT count(DISTINCT c.node) FROM cut_nodes c
                WHERE c.cut_name = checked.cut_name AND c.attribute = checked.attribute
                  AND list_contains(path, c.node)) AS covers
        FROM checked JOIN nodes USING (attribute) WHERE is_leaf)""",
    """SELECT cut_name, attribute, coalesce(max(n), 0)::INT AS unknown_nodes,
           (count(*) FILTER (WHERE covers = 0))::INT AS uncovered_leaves,
           (count(*) FILTER (WHERE covers > 1))::INT AS overlapped_leaves,
           coalesce(sum(row_count) FILTER (WHERE covers != 1), 0)::BIGINT AS affected_rows,
           unknown_nodes + uncovered_leaves + overlapped_leaves = 0 AS is_valid
    FROM checked
    LEFT JOIN unknown USING (cut_name, attribute)
    LEFT JOIN coverage USING (cut_name, attribute)
    LEFT JOIN value_counts USING (attribute, node)
    GROUP BY cut_name, attribute""",
)

SPECIALIZE_CUT = build_query(
    NODES_CTES,
    """steps AS (
        SELECT plan_name, attribute, node, row_number() OVER (PARTITION BY plan_name ORDER BY step_no) AS turn
        FROM split_plans),
    families AS (SELECT attribute, parent_node AS node, list([attribute, node]) AS children FROM nodes GROUP BY 1, 2),
    played AS (
        SELECT DISTINCT plan_name, 1 AS turn, (SELECT list([attribute, node]) FROM nodes WHERE depth = 0) AS chosen
        FROM steps
        UNION ALL
        SELECT plan_name, turn + 1,
               CASE WHEN children IS NOT NULL AND list_contains(chosen, [attribute, node])
                    THEN list_filter(chosen, lambda n: n != [attribute, node]) || children
                    ELSE chosen END
        FROM played JOIN steps USING (plan_name, turn) LEFT JOIN families USING (attribute, node))""",
    """SELECT plan_name, attribute, node, list_contains(chosen, [attribute, node]) AS in_cut,
           coalesce(list_filter(path, lambda n: list_contains(chosen, [attribute, n]))[1], node) AS label
    FROM (SELECT plan_name, arg_max(chosen, turn) AS chosen FROM played GROUP BY ALL), nodes""",
)
