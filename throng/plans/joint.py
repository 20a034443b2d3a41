"""Joint search over a taxonomy and a hierarchy that grows with the data, such as a geography.

Nodes of both are evaluated in best-first order, and splits that violate k-anonymity are skipped. For a given
taxonomy cut, whether a hierarchy node can be split is independent of other hierarchy splits. All hierarchy nodes
ordered between two taxonomy splits are therefore evaluated as one batch in Spark, so the number of passes does
not grow with the hierarchy.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame

from throng.errors import UnreachableAnonymity
from throng.functions.literals import literal, quoted
from throng.operators.hierarchy import score_counts, get_valid_paths
from throng.operators.microdata import CLASS, ROWS, Microdata
from throng.plans.anonymize import ProfileCounts
from throng.plans.criteria import KAnonymityWithin
from throng.plans.exhaustive import evaluate_next_splits
from throng.taxonomy import Cut, Taxonomy
from throng.toolkit.execution import checkpoint, run_with_metrics
from throng.toolkit.frames import aggregate
from throng.toolkit.joins import SizedTable, join_lookup

PUBLISHED_ID = "published_id"

# Sentinel scores for the roots' virtual parents. They break ties as if the taxonomy roots were added first.
_ABOVE_TAXONOMY, _ABOVE_HIERARCHY = 2e300, 1e300


@dataclass(frozen=True)
class JointCut:
    """The taxonomy `cut`, and checkpointed `cells` with released row counts by label, `PUBLISHED_ID` and class."""

    cut: Cut
    cells: Microdata
    input_rows: int


def specialize_jointly(
    df: DataFrame,
    taxonomy: Taxonomy,
    sensitive: str,
    node_column: str,
    edges: DataFrame,
    k: int,
) -> JointCut:
    """Specialize the taxonomy columns and `node_column` (node IDs from `edges`) until no safe split remains.

    Complete rows with a valid hierarchy node are released if their root has at least `k` such rows. All rows
    contribute to the scores. Raises `UnreachableAnonymity` if no root has enough rows. `df` is read once.
    """
    source = Microdata.of(
        df.selectExpr("*", f"{quoted(node_column)} AS _home"), taxonomy, sensitive
    )
    profiles = ProfileCounts.of(source, sensitive, "_home")
    lineage = _build_lineage(profiles, get_valid_paths(edges), k)
    rows = profiles.eligible
    criterion = KAnonymityWithin(k, (PUBLISHED_ID,))

    def get_priority(node: int) -> list[float]:
        return _priority_key(taxonomy.paths[node], profiles.scores.score)

    plan, steps = profiles.plan(), 0
    while True:
        cut = plan.cut_at(steps)
        pending = [split.node for split in plan.splits[steps:]]
        resolved = _resolve_published_nodes(
            rows.under(cut), lineage, k, get_priority(pending[0]) if pending else None
        )
        published = rows.with_df(
            join_lookup(
                rows.df, resolved.select("_home", PUBLISHED_ID), ["_home"], "inner"
            )
        )
        if not pending:
            return JointCut(
                cut,
                published.under(cut).grouped(PUBLISHED_ID, CLASS).checkpoint(),
                profiles.input_rows,
            )
        next_priority = resolved.figures["next_turn"]
        ready_nodes = list(
            takewhile(
                lambda node: next_priority is None
                or get_priority(node) < next_priority,
                pending,
            )
        )
        plan, steps = evaluate_next_splits(
            published, plan, criterion, steps, len(ready_nodes)
        )


def _priority_key(path: Sequence[int], scores: Mapping[int, float]) -> list[float]:
    """Return a sort key that puts nodes from different trees in best-first order.

    A node's priority is the minimum score on its path. Ties go to the most recently added node, which is the
    one whose parent was visited last. The key therefore lists the path's distinct running minima, deepest
    first, alternating between descending and ascending sort order.
    """
    minima = sorted(
        set(
            accumulate(
                (scores.get(node, 0.0) for node in path), min, initial=_ABOVE_TAXONOMY
            )
        )
    )
    return [score if idx % 2 else -score for idx, score in enumerate(minima)]


def _build_lineage(profiles: ProfileCounts, paths: DataFrame, k: int) -> DataFrame:
    """Return one row per released `_home` and path node: `node_id`, `depth`, priority key `turn` and next `child`."""
    counts = aggregate(
        profiles.data.df, ["_home AS node_id", CLASS], f"sum({ROWS}) AS {ROWS}"
    )
    source_nodes = paths.join(
        aggregate(profiles.eligible.df, ["_home AS node_id"], f"sum({ROWS}) AS n"),
        "node_id",
    )
    source_nodes = checkpoint(
        source_nodes.selectExpr("node_id AS _home", "path", "path[0] AS root", "n")
    )
    roots = (
        aggregate(source_nodes, ["root"], "sum(n) AS n").where(f"n >= {k:d}").drop("n")
    )
    nodes = join_lookup(source_nodes, roots, ["root"], "inner").selectExpr(
        "_home", "path", "posexplode(path) AS (depth, node_id)"
    )
    scored = join_lookup(
        nodes, score_counts(counts, paths).select("node_id", "score"), ["node_id"]
    )
    path_window = "OVER (PARTITION BY _home ORDER BY depth)"
    minima_expr = f"array_append(sort_array(collect_set(low) {path_window}), {_ABOVE_HIERARCHY!r}D)"
    lineage = (
        scored.selectExpr("*", f"min(score) {path_window} AS low")
        .selectExpr("*", f"{minima_expr} AS lows")
        .selectExpr(
            *("_home", "node_id", "depth", "get(path, depth + 1) AS child"),
            "transform(lows, (low, place) -> IF(place % 2 = 1, low, -low)) AS turn",
        )
    )
    checkpointed, metrics = run_with_metrics(lineage, checkpoint, "count(*) AS rows")
    if not metrics["rows"]:
        raise UnreachableAnonymity(
            f"k = {k} was requested, but no root has that many complete rows"
        )
    return checkpointed


def _resolve_published_nodes(
    rows: Microdata, lineage: DataFrame, k: int, cutoff: list[float] | None
) -> SizedTable:
    """Map each `_home` to its published node just before the search reaches the priority key `cutoff`.

    The `next_turn` metric is the priority key of the next split that could change this mapping.

    No state is needed between calls: a node that was unsafe under a coarser cut is still unsafe, and one that
    was split still has large enough groups. Rows resolve to the first node that is unsafe or past the cutoff.
    """
    cells = rows.grouped("_home").df.join(lineage, "_home")
    child_counts = aggregate(
        cells, ["node_id", "child", *rows.codes], f"sum({ROWS}) AS n"
    )
    unsafe = (
        child_counts.where(f"n < {k:d}")
        .selectExpr("node_id", "true AS is_unsafe")
        .distinct()
    )
    is_pending = f"turn > {literal(cutoff, 'array<double>')}" if cutoff else "false"
    candidates = join_lookup(lineage, unsafe, ["node_id"]).where(
        f"is_unsafe OR child IS NULL OR {is_pending}"
    )
    shallowest = aggregate(
        candidates,
        ["_home"],
        f"min_by(node_id, depth) AS {PUBLISHED_ID}",
        "min_by(IF(is_unsafe OR child IS NULL, NULL, turn), depth) AS turn",
    )
    resolved = SizedTable.of(shallowest)
    return SizedTable(
        resolved.df,
        resolved.size,
        {"next_turn": resolved.df.selectExpr("min(turn)").first()[0]},
    )
