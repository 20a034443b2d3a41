"""Learn taxonomies by agglomerative clustering of values with similar class distributions."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from throng.functions.entropy import GAIN_DIGITS
from throng.functions.literals import literal, array_lookup
from throng.operators.matching import node_name_exprs
from throng.operators.microdata import CLASS, NODE, ROWS, Microdata
from throng.taxonomy import MAX_NODES, Taxonomy
from throng.toolkit.execution import collect_bounded

# Pickle this module by value so that executors can run the clustering without this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MERGE_TYPES = {
    "attribute": "string",
    "merge_no": "int",
    "left_name": "string",
    "right_name": "string",
    "row_count": "bigint",
    "cost": "double",
}


def merge_leaves(data: Microdata) -> DataFrame:
    """Return, per attribute, the greedy sequence of lowest-cost merges that joins all observed leaves into one cluster.

    A merge's `cost` is the loss of information about the class, in bits per row. A cluster is named
    after its first leaf. Spark aggregates the rows to counts per leaf and class. Each merge depends
    on the previous ones, so each tree is then built from those counts in a single task.
    """
    is_leaf = array_lookup(
        (not children for children in data.taxonomy.children), NODE, "boolean"
    )
    counts = data.value_counts(CLASS).where(f"{is_leaf} AND {CLASS} IS NOT NULL")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _MERGE_TYPES.items()
    )
    labelled_df = counts.selectExpr(*node_name_exprs(data.taxonomy, NODE), CLASS, ROWS)
    return labelled_df.groupBy("attribute").applyInPandas(_build_merge_tree, schema)


def merges_to_edges(merges: DataFrame, root: str = "Any") -> DataFrame:
    """Convert merges to binary trees in the edge table format that `load_edges` reads.

    Internal nodes are named 'Group n', where n is the number of the merge that created them.
    """
    last_merge_expr = "max(merge_no) OVER (PARTITION BY attribute)"
    with_parent_df = merges.selectExpr(
        "*",
        f"IF(merge_no = {last_merge_expr}, {literal(root)}, 'Group ' || merge_no) AS parent",
    )
    children_df = with_parent_df.selectExpr(
        "attribute",
        "merge_no",
        "parent",
        "posexplode(array(left_name, right_name)) AS (position, name)",
    )
    # A name refers to the leaf in its first merge, and to the leaf's latest cluster in subsequent merges.
    previous_cluster_expr = (
        "lag(parent) OVER (PARTITION BY attribute, name ORDER BY merge_no)"
    )
    # The root is never the child in a merge, so emit its row together with its first child's.
    child_edge = "child, parent, position"
    root_edge = f"IF(parent = {literal(root)} AND position = 0, parent, NULL), NULL, 0"
    return (
        children_df.selectExpr("*", f"nvl({previous_cluster_expr}, name) AS child")
        .selectExpr(
            "attribute",
            f"stack(2, {child_edge}, {root_edge}) AS (node, parent_node, ordinal)",
        )
        .where("node IS NOT NULL")
    )


def learned_taxonomy(data: Microdata) -> Taxonomy:
    """Build a taxonomy from the output of `merge_leaves`. Attributes with no merges keep their original tree."""
    original_taxonomy = data.taxonomy
    edges_df = merges_to_edges(merge_leaves(data)).select(
        "ordinal", "attribute", "node", "parent_node"
    )
    learned_edges = [
        row[1:] for row in sorted(collect_bounded(edges_df, MAX_NODES, "learned nodes"))
    ]
    merged_attributes = {attribute for attribute, _, _ in learned_edges}
    unchanged_edges = [
        node
        for node in original_taxonomy.nodes
        if node.attribute not in merged_attributes
    ]
    return Taxonomy.from_edges([*learned_edges, *unchanged_edges]).select(
        original_taxonomy.attributes
    )


def _build_merge_tree(counts: pd.DataFrame) -> pd.DataFrame:
    contingency_table = counts.pivot_table(
        ROWS, "node", CLASS, aggfunc="sum", fill_value=0
    ).sort_index()
    names = list(contingency_table.index)
    class_counts = contingency_table.to_numpy(dtype=np.int64, copy=True)
    total_rows = class_counts.sum()
    is_active = np.ones(len(names), dtype=bool)
    impurities = _impurity(class_counts)
    costs = np.full(len(names), np.inf)
    neighbours = np.zeros(len(names), dtype=int)

    def compute_merge_costs(cluster: int, others: slice) -> np.ndarray:
        info_loss = _impurity(class_counts[others] + class_counts[cluster]) - (
            impurities[others] + impurities[cluster]
        )
        return np.where(
            is_active[others],
            np.abs(np.round(info_loss / total_rows, GAIN_DIGITS)),
            np.inf,
        )

    def update_nearest_neighbour(cluster: int) -> None:
        """Cache the cluster's lowest-cost merge with a later cluster. Clusters are sorted by name to break ties."""
        candidate_costs = np.append(
            compute_merge_costs(cluster, slice(cluster + 1, None)), np.inf
        )
        costs[cluster], neighbours[cluster] = (
            candidate_costs.min(),
            cluster + 1 + candidate_costs.argmin(),
        )

    merges, stale_clusters = [], range(len(names))
    for merge_no in range(1, len(names)):
        for cluster in stale_clusters:
            update_nearest_neighbour(cluster)
        left = costs.argmin()
        right = neighbours[left]
        class_counts[left] += class_counts[right]
        merges.append(
            (
                counts["attribute"][0],
                merge_no,
                names[left],
                names[right],
                class_counts[left].sum(),
                costs[left],
            )
        )
        impurities[left], is_active[right], costs[right] = (
            _impurity(class_counts[left]),
            False,
            np.inf,
        )
        is_affected = np.isin(neighbours, (left, right))
        is_affected[:left] |= compute_merge_costs(left, slice(left)) <= costs[:left]
        stale_clusters = np.flatnonzero(is_affected & is_active)
    return pd.DataFrame(merges, columns=list(_MERGE_TYPES))


def _impurity(counts: np.ndarray) -> np.ndarray:
    """Return entropy multiplied by row count, given class counts along the last axis."""
    return (
        counts * np.log2(counts.sum(axis=-1, keepdims=True) / np.maximum(counts, 1))
    ).sum(axis=-1)
