"""Operators for hierarchies that grow with the data, such as a geography, and so stay in DataFrames.

`edges` has one row per `node_id`, with a `parent_id` that is null for a root. The data may be heavily
skewed, with most rows sharing one node, parent or ancestor, so counts are pre-aggregated before the
shuffle and lookups use `join_lookup`.
"""

from pyspark.sql import DataFrame

from throng.functions.literals import quoted
from throng.operators.microdata import CLASS, NODE, ROWS
from throng.operators.scoring import PARENT, SCORE_COLUMNS, score_splits
from throng.toolkit.execution import checkpoint
from throng.toolkit.frames import aggregate
from throng.toolkit.joins import SizedTable, join_lookup

_PENDING_COUNT_SQL = "count_if(status IS NULL) AS pending"


def resolve_paths(edges: DataFrame) -> DataFrame:
    """Return each `node_id` with its `status` and, if that is 'ok', its `path` of ids from the root.

    Nodes with a missing ancestor are 'orphan', and those on or below a cycle are 'cycle'. Paths are
    built by pointer jumping: each iteration prepends the next ancestor's partial path, doubling the
    distance covered, so the number of iterations is logarithmic in the depth.
    """
    initial_paths = edges.selectExpr(
        "node_id",
        "array(node_id) AS path",
        "parent_id AS next_id",
        "IF(parent_id IS NULL, 'ok', NULL) AS status",
    )
    state = SizedTable.of(initial_paths, _PENDING_COUNT_SQL)
    previous_pending = None
    # Each iteration resolves a node of every acyclic chain, so nodes left when progress stops lead to a cycle.
    while state.figures["pending"] not in (0, previous_pending):
        previous_pending = state.figures["pending"]
        state = SizedTable.of(_jump(state), _PENDING_COUNT_SQL)
    return state.df.selectExpr(
        "node_id",
        "nvl(status, 'cycle') AS status",
        "IF(status = 'ok', path, NULL) AS path",
    )


def _jump(state: SizedTable) -> DataFrame:
    ancestors = state.df.selectExpr(
        "node_id AS next_id", "struct(path, next_id, status) AS above"
    )
    extended_paths = join_lookup(
        state.df.where("status IS NULL"), SizedTable(ancestors, state.size), ["next_id"]
    ).selectExpr(
        "node_id",
        "concat(above.path, path) AS path",
        "above.next_id",
        """CASE WHEN above IS NULL THEN 'orphan'
                WHEN arrays_overlap(above.path, path) THEN 'cycle'
                ELSE above.status END AS status""",
    )
    return state.df.where("status IS NOT NULL").unionByName(extended_paths)


def describe_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's `status` from `resolve_paths`, with `root_id`, `depth`, the path as text and `is_leaf`."""
    parents = edges.selectExpr("parent_id AS node_id", "true AS is_parent").distinct()
    return (
        resolve_paths(edges)
        .join(parents, "node_id", "left")
        .selectExpr(
            "node_id",
            "status",
            "path[0] AS root_id",
            "array_size(path) - 1 AS depth",
            "array_join(CAST(path AS array<string>), '/') AS id_path",
            "is_parent IS NULL AS is_leaf",
        )
    )


def ancestors_at(
    df: DataFrame, column: str, edges: DataFrame, level: int, top: int | None = None
) -> DataFrame:
    """Add the `ancestor_id` at `level` of the node in `column`, or its root if the path ends before that.

    If `top` is given, that node is treated as the root, at level 0. Unknown nodes, invalid nodes and
    nodes outside its subtree yield null.
    """
    if level < 0:
        raise ValueError("a level cannot be negative")
    paths = get_valid_paths(edges)
    if top is not None:
        subpath_sql = f"slice(path, int(array_position(path, {top:d})), size(path))"
        paths = paths.where(f"array_contains(path, {top:d})").selectExpr(
            "node_id", f"{subpath_sql} AS path"
        )
    ancestors = paths.selectExpr(
        f"node_id AS {quoted(column)}",
        f"nvl(get(path, {level:d}), path[0]) AS ancestor_id",
    )
    return join_lookup(df, ancestors, [column])


def score_nodes(
    df: DataFrame, column: str, sensitive: str, edges: DataFrame
) -> DataFrame:
    """Compute split scores for every valid non-leaf `node_id`, from rows whose `column` references a valid node."""
    counts = aggregate(
        df,
        [f"{quoted(column)} AS node_id", f"{quoted(sensitive)} AS {CLASS}"],
        f"count(*) AS {ROWS}",
    )
    return score_counts(counts, get_valid_paths(edges))


def score_counts(counts: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute the same scores as `score_nodes` from counts pre-aggregated by `node_id` and class."""
    ancestors = (
        paths.join(counts, "node_id", "left")
        .selectExpr("*", f"posexplode(path) AS (depth, {NODE})")
        .selectExpr(NODE, f"get(path, depth - 1) AS {PARENT}", CLASS, ROWS)
    )
    class_counts = aggregate(
        ancestors, [NODE, PARENT, CLASS], f"coalesce(sum({ROWS}), 0) AS {ROWS}"
    )
    return (
        score_splits(class_counts)
        .where("child_count > 0")
        .selectExpr(f"{NODE} AS node_id", *SCORE_COLUMNS)
    )


def find_publishable_nodes(
    df: DataFrame, column: str, edges: DataFrame, k: int
) -> DataFrame:
    """Return the most specific k-anonymous `published_id` and its `group_size` for each `node_id` in use.

    A node can be split if each non-empty subgroup has at least `k` rows; the subgroups are its children
    and the rows that reference the node itself. Splits are independent, so no search is needed: rows map
    to the first node on their path that cannot be split. Trees with fewer than `k` rows are omitted.
    """
    counts = aggregate(df, [f"{quoted(column)} AS node_id"], "count(*) AS own_rows")
    ancestors = checkpoint(get_valid_paths(edges).join(counts, "node_id")).selectExpr(
        "*", "posexplode(path) AS (depth, published_id)"
    )
    subgroups = aggregate(
        ancestors,
        ["published_id", "get(path, depth + 1) AS child_id"],
        "sum(own_rows) AS n",
    )
    unsplittable = aggregate(
        subgroups, ["published_id"], "sum(n) AS all_rows", "min(n) AS smallest"
    ).where(f"smallest < {k:d}")
    candidates = join_lookup(
        ancestors.drop("path"), unsplittable, ["published_id"]
    ).where("smallest > 0 OR published_id = node_id")
    return aggregate(
        candidates,
        ["node_id"],
        "min_by(published_id, depth) AS published_id",
        "min_by(coalesce(all_rows, own_rows), depth) AS group_size",
    ).where(f"group_size >= {k:d}")


def anonymize_column(df: DataFrame, column: str, edges: DataFrame, k: int) -> DataFrame:
    """Add `published_id` and `group_size` to every row; both are null if no node makes it k-anonymous."""
    return join_lookup(
        df,
        find_publishable_nodes(df, column, edges, k).withColumnRenamed(
            "node_id", column
        ),
        [column],
    )


def get_valid_paths(edges: DataFrame) -> DataFrame:
    """Return the `path` of each `node_id` that is reachable from a root."""
    return resolve_paths(edges).where("status = 'ok'").drop("status")
