"""Score each node's split by information gain relative to anonymity loss.

The rows under a node do not depend on the cut, so one pass over the data scores every node of every
tree for the entire search. A row counts toward each tree it matches, regardless of its other values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.functions.entropy import impurity_agg, rounded_gain
from throng.functions.literals import literal, array_lookup, quoted
from throng.operators.matching import label_sql, node_name_exprs
from throng.operators.microdata import CLASS, NODE, ROWS, Microdata
from throng.taxonomy import Taxonomy
from throng.toolkit.frames import aggregate

PARENT = "_parent"
SCORE_COLUMNS = (
    "row_count",
    "entropy",
    "child_entropy",
    "info_gain",
    "anonymity_loss",
    "score",
)


def score_splits(class_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Score the nodes of any hierarchy from weighted row counts by `NODE`, `PARENT` and `CLASS`.

    - `entropy` covers non-null classes; rows with a null class count only toward `row_count`.
    - `child_entropy` is the weighted entropy of the children; rows matching the node itself are in no child.
    - `anonymity_loss` is the node's row count minus that of its smallest non-empty child.
    - `score` is `info_gain / anonymity_loss`, or `info_gain` when the loss is zero.

    `child_count` is the number of children present in the input, including those with zero weight.
    """
    node_stats = aggregate(
        class_counts,
        [*keys, NODE, PARENT],
        f"sum({ROWS}) AS n",
        f"{impurity_agg(ROWS, f'{CLASS} IS NOT NULL')} AS impurity",
    )
    # Emit each node's stats twice, keyed by the node and by its parent, to avoid a self-join.
    stacked = node_stats.selectExpr(
        *keys, "n", "impurity", f"stack(2, {NODE}, true, {PARENT}, false) AS (_to, own)"
    )
    split_stats = aggregate(
        stacked.where("_to IS NOT NULL"),
        [*keys, f"_to AS {NODE}"],
        "sum(IF(own, n, 0)) AS row_count",
        "sum(IF(own, impurity, 0)) AS impurity",
        "sum(IF(own, 0, impurity)) AS child_impurity",
        "coalesce(min(n) FILTER (WHERE NOT own AND n > 0), 0) AS smallest_child",
        "count_if(NOT own) AS child_count",
    )
    return split_stats.selectExpr(
        *keys,
        NODE,
        "child_count",
        "row_count",
        "impurity / greatest(row_count, 1) AS entropy",
        "child_impurity / greatest(row_count, 1) AS child_entropy",
        f"{rounded_gain('entropy - child_entropy')} AS info_gain",
        "row_count - smallest_child AS anonymity_loss",
        "info_gain / greatest(anonymity_loss, 1) AS score",
    )


def class_counts_by_node(
    value_counts: DataFrame, taxonomy: Taxonomy, keys: Sequence[str] = ()
) -> DataFrame:
    """Roll up counts by matched `NODE` and `CLASS` to every ancestor, as input for `score_splits`."""
    ancestors = value_counts.selectExpr(
        "*", f"explode({_node_path_sql(taxonomy)}) AS _ancestor"
    )
    counts = aggregate(
        ancestors, [*keys, f"_ancestor AS {NODE}", CLASS], f"sum({ROWS}) AS {ROWS}"
    )
    return counts.selectExpr("*", f"{array_lookup(taxonomy.parents, NODE)} AS {PARENT}")


def node_scores(data: Microdata) -> DataFrame:
    """Return scores for non-empty nodes, keyed by `data.keys` and `NODE`."""
    return score_splits(
        class_counts_by_node(data.value_counts(CLASS), data.taxonomy, data.keys),
        data.keys,
    )


def split_scores(data: Microdata, with_leaves: bool = True) -> DataFrame:
    """Return scores for each `attribute` and `node`, including empty nodes."""
    counts = class_counts_by_node(
        _with_empty_nodes(data.value_counts(CLASS), data.taxonomy), data.taxonomy
    )
    scores = (
        score_splits(counts)
        if with_leaves
        else score_splits(counts).where("child_count > 0")
    )
    return scores.selectExpr(*node_name_exprs(data.taxonomy, NODE), *SCORE_COLUMNS)


def node_support(
    data: Microdata, classes: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each node's total row count, direct match count, and a count column for each of `classes`.

    `classes` maps output column names to sensitive values. Empty nodes are included with zero counts.
    """
    classes = classes or {}
    counts = _with_empty_nodes(
        data.value_counts(*([CLASS] if classes else [])), data.taxonomy
    )
    support = aggregate(
        counts.selectExpr(
            "*", f"explode({_node_path_sql(data.taxonomy)}) AS _ancestor"
        ),
        ["_ancestor"],
        f"sum({ROWS}) AS row_count",
        f"sum(IF({NODE} = _ancestor, {ROWS}, 0)) AS direct_rows",
        *(
            f"sum(IF({CLASS} = {literal(value)}, {ROWS}, 0)) AS {quoted(name)}"
            for name, value in classes.items()
        ),
    )
    return support.selectExpr(
        *node_name_exprs(data.taxonomy, "_ancestor"), "* EXCEPT (_ancestor)"
    )


def split_statistics(data: Microdata, sensitive_col: str) -> DataFrame:
    """Return the contingency table underlying the scores, omitting empty cells.

    `grain` is 'node', 'node_class', 'child' or 'child_class'. Rows that match a node directly belong
    to none of its children, so they count only at the first two grains.
    """
    path_counts = (
        data.value_counts(CLASS)
        .selectExpr(CLASS, ROWS, f"{_node_path_sql(data.taxonomy)} AS path")
        .selectExpr("*", f"posexplode(path) AS (depth, {NODE})")
        .selectExpr(NODE, "get(path, depth + 1) AS _child", CLASS, ROWS)
    )
    grouping_sets = [[NODE], [NODE, CLASS], [NODE, "_child"], [NODE, "_child", CLASS]]
    grain_sql = f"IF(grouping(_child) = 1, 'node', 'child') || IF(grouping({CLASS}) = 1, '', '_class')"
    return (
        path_counts.groupingSets(grouping_sets, NODE, "_child", CLASS)
        .agg(F.expr(f"{grain_sql} AS grain"), F.expr(f"sum({ROWS}) AS row_count"))
        .where("grain LIKE 'node%' OR _child IS NOT NULL")
        .selectExpr(
            *node_name_exprs(data.taxonomy, NODE),
            "grain",
            f"{label_sql(data.taxonomy, '_child')} AS child",
            f"{CLASS} AS {quoted(sensitive_col)}",
            "row_count",
        )
    )


def _node_path_sql(taxonomy: Taxonomy) -> str:
    return array_lookup(taxonomy.paths, NODE, "array<int>")


def _with_empty_nodes(value_counts: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    nodes = value_counts.sparkSession.range(len(taxonomy), numPartitions=1)
    zero_counts = nodes.selectExpr(f"int(id) AS {NODE}", f"0L AS {ROWS}")
    return value_counts.unionByName(zero_counts, allowMissingColumns=True)
