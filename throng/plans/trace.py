"""Compute group metrics for every step of a plan in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from throng.functions.literals import literal, array_lookup
from throng.operators.matching import node_name_exprs
from throng.operators.microdata import ROWS, VARIANT, Microdata, aggregate_by_variant
from throng.plans.order import SplitPlan
from throng.toolkit.frames import aggregate


def step_figures(rows: Microdata, plan: SplitPlan) -> DataFrame:
    """Compute `group_count`, `k` and the row-weighted `mean_group_size` for each `step_no`."""
    lifetime_stats = aggregate(
        _group_lifetimes(rows, plan),
        ["formed", "dissolved"],
        "count(*) AS groups",
        f"min({ROWS}) AS smallest",
        f"sum({ROWS}) AS total",
        f"sum(double({ROWS}) * {ROWS}) AS squares",
    )
    return aggregate_by_variant(
        lifetime_stats.selectExpr(
            "*", f"explode(sequence(formed, dissolved - 1)) AS {VARIANT}"
        ),
        plan.last_step + 1,
        "coalesce(sum(groups), 0) AS group_count",
        "min(smallest) AS k",
        "try_divide(sum(squares), sum(total)) AS mean_group_size",
    ).withColumnRenamed(VARIANT, "step_no")


def trace(rows: Microdata, plan: SplitPlan) -> DataFrame:
    """Return one row per step with its split, score, and resulting `group_count` and `k`. Step 0 has no split."""
    node_expr = array_lookup([None, *(split.node for split in plan.splits)], "step_no")
    score_expr = array_lookup(
        [None, *(split.score for split in plan.splits)], "step_no", "double"
    )
    return step_figures(rows, plan).selectExpr(
        "step_no",
        *node_name_exprs(plan.taxonomy, node_expr),
        f"{score_expr} AS score",
        "group_count",
        "k",
    )


def find_stopping_steps(
    rows: Microdata, plan: SplitPlan, k_values: Sequence[int]
) -> DataFrame:
    """Return the plan's stopping step for each requested k, with status 'refused' if there are too few rows."""
    steps = step_figures(rows, plan).selectExpr(
        "*",
        "struct(step_no AS splits, k AS final_k, group_count, mean_group_size) AS outcome",
        f"explode({literal(list(k_values), 'array<bigint>')}) AS requested_k",
    )
    first_exact = "min(outcome) FILTER (WHERE k = requested_k)"
    last_above = "max(outcome) FILTER (WHERE k > requested_k)"
    return aggregate(
        steps, ["requested_k"], f"coalesce({first_exact}, {last_above}) AS outcome"
    ).selectExpr(
        "requested_k",
        "IF(outcome IS NULL, 'refused', 'released') AS status",
        "outcome.*",
    )


def _group_lifetimes(rows: Microdata, plan: SplitPlan) -> DataFrame:
    """Return one row per group that exists at any step, with its step range [`formed`, `dissolved`).

    A row changes group only when an ancestor of one of its values is split. It is replicated only for those
    steps, so the cost scales with tree depth rather than tree size.
    """
    taxonomy = plan.taxonomy
    step_by_node = {node: step for step, node in plan.steps}
    steps_on_path = [
        [step_by_node[node] for node in path if node in step_by_node]
        for path in taxonomy.paths
    ]

    def build_label_expr(code: str, tree: list[int]) -> str:
        """Build the SQL expression for the first node on the value's path that has not been split yet."""
        levels = range(max(len(steps_on_path[node]) for node in tree))
        depth = " + ".join(
            [
                "0",
                *(
                    f"IF(get({code}_steps, {level}) <= formed, 1, 0)"
                    for level in levels
                ),
            ]
        )
        return f"coalesce(get({array_lookup(taxonomy.paths, code, 'array<int>')}, {depth}), {code}) AS {code}"

    step_exprs = (
        f"{array_lookup(steps_on_path, code, 'array<int>')} AS {code}_steps"
        for code in rows.codes
    )
    step_columns = ", ".join(f"{code}_steps" for code in rows.codes)
    finest_groups = rows.under(plan.cut_at(plan.last_step)).grouped()
    memberships = (
        finest_groups.df.selectExpr("*", *step_exprs)
        .selectExpr("*", f"sort_array(concat(array(0), {step_columns})) AS changes")
        # The array is never empty. posexplode_outer keeps Catalyst from recomputing it for an emptiness check.
        .selectExpr("*", "posexplode_outer(changes) AS (change_no, formed)")
        .selectExpr(
            "*",
            f"coalesce(get(changes, change_no + 1), {plan.last_step + 1}) AS dissolved",
        )
        .where("formed < dissolved")
    )
    labels = map(build_label_expr, rows.codes, taxonomy.trees.values())
    return (
        rows.with_df(memberships.selectExpr(*labels, "formed", "dissolved", ROWS))
        .grouped("formed", "dissolved")
        .df
    )
