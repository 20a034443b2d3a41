"""Shared common table expressions (CTEs) for the DuckDB reference queries.

They favor readability over performance and share no logic with the Spark implementation.
"""

from collections.abc import Sequence

from throng.datasets.census import QIDS

QID_LIST = ", ".join(QIDS)
IS_APPROVED_CUT = "cut_name IN ('coarse', 'fine', 'regional', 'standard')"


def build_query(*parts: str) -> str:
    """Build a `WITH RECURSIVE` query from CTEs followed by a final SELECT."""
    return f"WITH RECURSIVE {','.join(parts[:-1])} {parts[-1]}"


def expand_template(
    template: str, columns: Sequence[str] = QIDS, separator: str = ", "
) -> str:
    """Substitute each column name for `#` in `template` and join the results with `separator`."""
    return separator.join(template.replace("#", column) for column in columns)


def labelled(
    cte_name: str,
    source_sql: str,
    label_table: str,
    join_keys: Sequence[str],
    qids: Sequence[str] = QIDS,
) -> str:
    """Build a CTE that replaces each quasi-identifier value with its `label_table` label for the row's `join_keys`."""
    key_condition = " AND ".join(f"#_label.{key} = r.{key}" for key in join_keys)
    join_template = f"LEFT JOIN {label_table} #_label ON {key_condition} AND #_label.attribute = '#' AND #_label.node = r.#"
    return f"""
    {cte_name} AS (
        SELECT r.* REPLACE ({expand_template("#_label.label AS #", qids)})
        FROM ({source_sql}) r {expand_template(join_template, qids, " ")})"""


def matched(source_table: str = "census", qids: Sequence[str] = QIDS) -> str:
    """Build the CTEs `matched` (unmatched values set to null) and `complete` (no null quasi-identifier or income)."""
    join_template = f"LEFT JOIN nodes #_node ON #_node.attribute = '#' AND #_node.depth > 0 AND #_node.node = {trim('s.#')}"
    return f"""
    matched AS (SELECT s.* REPLACE ({expand_template("#_node.node AS #", qids)}) FROM {source_table} s {expand_template(join_template, qids, " ")}),
    complete AS (FROM matched WHERE income IS NOT NULL AND {expand_template("# IS NOT NULL", qids, " AND ")})"""


def trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def lineage(partition_expr: str = "0", qids: Sequence[str] = QIDS) -> str:
    """Build a CTE that explodes each `matched` value into the nodes on its taxonomy path; `child` is the next node."""
    unpivot_sql = expand_template(
        f"SELECT {partition_expr} AS part, '#' AS attribute, # AS value, income FROM matched",
        qids,
        " UNION ALL ",
    )
    return f"""
    lineage AS (
        SELECT part, v.attribute, unnest(path) AS node, unnest(path[2:]) AS child, income
        FROM ({unpivot_sql}) v JOIN nodes n ON n.attribute = v.attribute AND n.node = v.value)"""


TAXONOMY_DOCUMENTS_CTES = """
    json_nodes AS (
        SELECT taxonomy, tree.key AS attribute, tree.value AS item, [tree.value ->> 'parent'] AS labels,
               []::INT[] AS position
        FROM taxonomy_docs, json_each(CASE WHEN json_valid(body) THEN body ELSE '{}' END) tree
        UNION ALL
        SELECT taxonomy, attribute, child.value, list_append(labels, child.value ->> 'parent'),
               list_append(position, try_cast(child.key AS INT))
        FROM json_nodes, json_each(item -> 'leaves') child),
    document_sizes AS (
        SELECT taxonomy,
               bool_and(coalesce(json_type(item, 'parent') = 'VARCHAR' AND json_type(item, 'leaves') = 'ARRAY',
                                 false)) AS is_shaped,
               count_if(len(position) = 0)::INT AS tree_count,
               count(*)::INT AS node_count,
               count_if(json_array_length(item, 'leaves') = 0)::INT AS leaf_count,
               max(len(position))::INT AS max_depth,
               (count(DISTINCT (attribute, labels[-1])) FILTER (WHERE copies > 1))::INT AS duplicate_labels
        FROM (SELECT *, count(*) OVER (PARTITION BY taxonomy, attribute, labels[-1]) AS copies FROM json_nodes)
        GROUP BY taxonomy),
    documents AS (
        SELECT taxonomy,
               CASE WHEN NOT json_valid(body) THEN 'bad_json'
                    WHEN json_type(body) != 'OBJECT' OR is_shaped IS NOT TRUE THEN 'bad_shape'
                    WHEN duplicate_labels > 0 THEN 'duplicate_label'
                    ELSE 'valid' END AS status
        FROM taxonomy_docs LEFT JOIN document_sizes USING (taxonomy)),
    all_nodes AS (
        SELECT taxonomy, attribute, labels[-1] AS node, labels[-2] AS parent_node, labels AS path, position,
               len(position)::INT AS depth, json_array_length(item, 'leaves') = 0 AS is_leaf
        FROM json_nodes JOIN documents USING (taxonomy)
        WHERE status = 'valid'),
    main_nodes AS (SELECT * EXCLUDE (taxonomy) FROM all_nodes WHERE taxonomy = 'main')"""

NODES_CTES = f"""{TAXONOMY_DOCUMENTS_CTES},
    nodes AS (FROM main_nodes),
    leaves_below AS (SELECT attribute, unnest(path) AS node, node AS leaf FROM nodes WHERE is_leaf)"""

MATCHED_CTES = f"{NODES_CTES}, {matched()}"

VALUE_COUNTS_CTE = f"""
    value_counts AS (
        SELECT attribute, {trim("value")} AS node, count(*) AS row_count
        FROM (UNPIVOT (SELECT {QID_LIST} FROM census) ON COLUMNS(*) INTO NAME attribute VALUE value)
        GROUP BY ALL)"""

CUT_LABELS_CTES = """
    cuts AS (SELECT cut_name, list([attribute, node]) AS chosen FROM cut_nodes GROUP BY cut_name),
    cut_labels AS (
        SELECT cut_name, attribute, node,
               coalesce(list_filter(path, lambda n: list_contains(chosen, [attribute, n]))[1], node) AS label
        FROM cuts, nodes)"""

CUT_ROWS_CTE = labelled(
    "cut_rows",
    "SELECT cut_name, complete.* FROM cuts, complete",
    "cut_labels",
    ["cut_name"],
)

CUT_GROUPS_CTES = f"""{MATCHED_CTES}, {CUT_LABELS_CTES}, {CUT_ROWS_CTE},
    cut_groups AS (
        SELECT cut_name, {QID_LIST}, count(*) AS row_count, count(DISTINCT record_id) AS records,
               count(*) FILTER (WHERE income = '>50K') AS high_income_rows
        FROM cut_rows GROUP BY ALL)"""

# Split scores for the nodes in the `lineage` CTE.
SCORES_CTES = """
    node_sizes AS (SELECT part, attribute, node, count(*) AS n FROM lineage GROUP BY ALL),
    child_sizes AS (
        SELECT part, attribute, node, child, count(*) AS child_n FROM lineage WHERE child IS NOT NULL GROUP BY ALL),
    entropies AS (
        SELECT part, attribute, node,
               coalesce(sum(-m / n * log2(m / n)) FILTER (WHERE income IS NOT NULL), 0) AS entropy
        FROM (SELECT part, attribute, node, income, count(*) AS m FROM lineage GROUP BY ALL)
        JOIN node_sizes USING (part, attribute, node)
        GROUP BY ALL),
    after_split AS (
        SELECT c.part, c.attribute, c.node, sum(child_n * entropy) AS weighted, min(child_n) AS smallest
        FROM child_sizes c JOIN entropies e ON (e.part, e.attribute, e.node) = (c.part, c.attribute, c.child)
        GROUP BY ALL),
    scores AS (
        SELECT part, attribute, node, n AS row_count, entropy, coalesce(weighted / n, 0) AS child_entropy,
               round(entropy - child_entropy, 12) + 0 AS info_gain,
               n - coalesce(smallest, 0) AS anonymity_loss,
               CASE WHEN anonymity_loss = 0 THEN info_gain ELSE info_gain / anonymity_loss END AS score
        FROM node_sizes
        JOIN entropies USING (part, attribute, node)
        LEFT JOIN after_split USING (part, attribute, node))"""
