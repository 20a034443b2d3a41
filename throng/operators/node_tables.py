"""Operators on taxonomies and cuts in tabular form, for the data stewards who maintain them.

`nodes` is the output of `flatten_documents` and must hold a single taxonomy, except in `node_paths`.
`cut_nodes` has the columns `cut_name`, `attribute` and `node`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.functions.literals import literal, quoted
from throng.functions.text import trim_padding
from throng.toolkit.frames import aggregate, add_pushdown_barrier

NODE_KEY = ["attribute", "node"]
_PATH_TEXT = "array_join(path, ' > ')"


def node_paths(nodes: DataFrame) -> DataFrame:
    """Return each node's path from the root as text, its depth, and the number of leaves in its subtree."""
    ancestors = nodes.where("is_leaf").selectExpr(
        "*", "posexplode(path) AS (level, ancestor)"
    )
    return aggregate(
        ancestors,
        [
            "taxonomy",
            "attribute",
            "ancestor AS node",
            "array_join(slice(path, 1, level + 1), ' > ') AS node_path",
            "level AS depth",
            "level = depth AS is_leaf",
        ],
        "int(count(*)) AS leaf_count",
    )


def label_counts(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the `row_count` per `attribute` and trimmed value (`node`), including values not in the taxonomy.

    Values are aggregated before trimming, so each distinct raw value is trimmed only once.
    """
    values = df.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in attributes)
    )
    raw_counts = aggregate(
        values.unpivot([], None, "attribute", "value"),
        ["attribute", "value"],
        "count(*) AS n",
    )
    trimmed_counts = add_pushdown_barrier(
        raw_counts.selectExpr("*", f"{trim_padding('value')} AS node"), ["node"]
    )
    return aggregate(trimmed_counts, NODE_KEY, "sum(n) AS row_count")


def diff_nodes(
    old_nodes: DataFrame, new_nodes: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return the nodes added, removed or moved between taxonomy versions, with row counts from `label_counts`."""
    old_paths = old_nodes.selectExpr(*NODE_KEY, f"{_PATH_TEXT} AS old_path")
    new_paths = new_nodes.selectExpr(*NODE_KEY, f"{_PATH_TEXT} AS new_path")
    change_type_sql = "CASE WHEN old_path IS NULL THEN 'added' WHEN new_path IS NULL THEN 'removed' ELSE 'moved' END"
    return (
        old_paths.join(new_paths, NODE_KEY, "full")
        .where("old_path IS DISTINCT FROM new_path")
        .join(counts, NODE_KEY, "left")
        .selectExpr(
            *NODE_KEY,
            f"{change_type_sql} AS change_type",
            "old_path",
            "new_path",
            "nvl(row_count, 0) AS row_count",
        )
    )


def validate_cuts(
    cut_nodes: DataFrame, nodes: DataFrame, counts: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Count unknown nodes, uncovered or multiply covered leaves, and those leaves' rows, per cut and attribute.

    `attributes` are checked in every cut; any other attribute only in the cuts that reference it.
    """
    required_attributes = (
        cut_nodes.select("cut_name")
        .distinct()
        .selectExpr("cut_name", _explode_attributes(attributes))
    )
    selected_nodes = aggregate(
        cut_nodes.unionByName(required_attributes, allowMissingColumns=True),
        ["cut_name", "attribute"],
        "collect_set(node) AS chosen",
    )
    coverage = selected_nodes.join(
        nodes.join(counts, NODE_KEY, "left"), "attribute", "left"
    ).selectExpr("*", "IF(is_leaf, size(array_intersect(path, chosen)), 1) AS covers")
    error_counts = aggregate(
        coverage,
        ["cut_name", "attribute"],
        "int(max(size(chosen)) - count_if(array_contains(chosen, node))) AS unknown_nodes",
        "int(count_if(covers = 0)) AS uncovered_leaves",
        "int(count_if(covers > 1)) AS overlapped_leaves",
        "coalesce(sum(row_count) FILTER (WHERE covers != 1), 0) AS affected_rows",
    )
    return error_counts.selectExpr(
        "*", "unknown_nodes + uncovered_leaves + overlapped_leaves = 0 AS is_valid"
    )


def replay_splits(
    plans: DataFrame, nodes: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Replay each plan's steps from the roots, returning one row per plan and node with `in_cut` and `label`.

    `plans` has `plan_name`, `step_no`, `attribute` and `node`. A step splits its node if that is a
    non-leaf node in the current cut, and is ignored otherwise. The only state needed per path is the
    cut depth, which is incremented when a step references the path's node at that depth.
    """
    required_attributes = (
        plans.select("plan_name")
        .distinct()
        .selectExpr("plan_name", _explode_attributes(attributes))
    )
    steps = aggregate(
        plans.unionByName(required_attributes, allowMissingColumns=True),
        ["plan_name", "attribute"],
        "sort_array(collect_list(struct(step_no, node))).node AS steps",
    )
    cut_depth_sql = "aggregate(steps, 0, (reached, step) -> reached + IF(step = get(path, reached), 1, 0))"
    return (
        steps.join(nodes.where(F.col("attribute").isin(list(attributes))), "attribute")
        .selectExpr("*", f"{cut_depth_sql} AS cut_depth")
        .selectExpr(
            "plan_name",
            *NODE_KEY,
            "IF(is_leaf, cut_depth >= depth, cut_depth = depth) AS in_cut",
            "path[least(cut_depth, depth)] AS label",
        )
    )


def best_splits(
    cut_nodes: DataFrame, nodes: DataFrame, scores: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return each cut's highest-scoring node, among 'all' its nodes and among the 'non_leaf' ones.

    Ties go to the last in the order of `attributes`, then in document order.
    """
    tree_position_sql = (
        f"array_position({literal(list(attributes), 'array<string>')}, attribute)"
    )
    candidates = (
        cut_nodes.join(nodes, NODE_KEY)
        .join(scores, NODE_KEY)
        .selectExpr(
            "cut_name",
            "explode(IF(is_leaf, array('all'), array('all', 'non_leaf'))) AS candidate_set",
            f"struct(score, {tree_position_sql} AS tree_no, position, attribute, node) AS candidate",
        )
    )
    candidate_sets = aggregate(
        candidates,
        ["cut_name", "candidate_set"],
        "collect_set(candidate) AS candidates",
    )
    return candidate_sets.selectExpr("*", "array_max(candidates) AS best").selectExpr(
        "cut_name",
        "candidate_set",
        "best.attribute",
        "best.node",
        "best.score",
        "size(candidates) AS candidate_count",
    )


def _explode_attributes(attributes: Sequence[str]) -> str:
    return f"explode({literal(list(attributes), 'array<string>')}) AS attribute"
