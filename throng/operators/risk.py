"""Disclosure risk metrics for cuts. Operators expect complete rows and evaluate multiple cuts per pass."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from throng.functions.entropy import impurity_agg
from throng.functions.literals import literal, array_lookup, quoted
from throng.operators.matching import node_name_exprs
from throng.operators.microdata import (
    CLASS,
    ROWS,
    VARIANT,
    Microdata,
    with_baseline_rows,
    aggregate_by_variant,
    variant_name_sql,
)
from throng.taxonomy import Cut
from throng.toolkit.frames import aggregate
from throng.toolkit.joins import SizedTable, join_lookup

# The relative rank error of `percentile_approx` is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def risk_by_cut(data: Microdata, cuts: Mapping[str, Cut], k: int) -> DataFrame:
    """Return the minimum group size, groups and rows below `k`, and mean re-identification risk per `cut_name`."""
    metrics = aggregate_by_variant(
        data.grouped_under_each(list(cuts.values())).df,
        len(cuts),
        f"min({ROWS}) AS k",
        f"count({ROWS}) AS group_count",
        f"count_if({ROWS} < {k:d}) AS small_groups",
        f"sum(IF({ROWS} < {k:d}, {ROWS}, 0)) AS rows_at_risk",
        f"try_divide(count({ROWS}), sum({ROWS})) AS mean_risk",
    )
    return metrics.selectExpr(
        f"{variant_name_sql(list(cuts))} AS cut_name", f"* EXCEPT ({VARIANT})"
    )


def group_size_quantiles(
    data: Microdata, cuts: Mapping[str, Cut], percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate group size percentiles for each cut, weighting all groups equally."""
    quantiles_sql = literal(
        [percentile / 100 for percentile in percentiles], "array<double>"
    )
    size_quantiles = aggregate_by_variant(
        data.grouped_under_each(list(cuts.values())).df,
        len(cuts),
        f"percentile_approx({ROWS}, {quantiles_sql}, {QUANTILE_ACCURACY}) AS sizes",
    )
    return size_quantiles.selectExpr(
        "*",
        f"posexplode({literal(list(percentiles), 'array<int>')}) AS (position, percentile)",
    ).selectExpr(
        f"{variant_name_sql(list(cuts))} AS cut_name",
        "percentile",
        "sizes[position] AS group_size",
    )


def split_impacts(data: Microdata, cut: Cut, k: int) -> DataFrame:
    """Return the group metrics that would result from splitting each internal node of the cut on its own."""
    internal_nodes = [node for node in cut.nodes if cut.taxonomy.children[node]]
    groups = data.grouped_under_each([*map(cut.split, internal_nodes), cut])
    metrics = aggregate_by_variant(
        with_baseline_rows(groups.df, len(internal_nodes)),
        len(internal_nodes),
        f"min({ROWS}) FILTER (WHERE _baseline) AS k_before",
        f"min({ROWS}) FILTER (WHERE NOT _baseline) AS k_after",
        "count_if(NOT _baseline) AS group_count",
        f"sum(IF(NOT _baseline AND {ROWS} < {k:d}, {ROWS}, 0)) AS rows_at_risk",
    )
    name_exprs = node_name_exprs(cut.taxonomy, array_lookup(internal_nodes, VARIANT))
    return metrics.selectExpr(
        *name_exprs, f"* EXCEPT ({VARIANT})", "rows_at_risk = 0 AS is_safe"
    )


def pooled_risk(data: Microdata, cuts: Mapping[str, Cut], k: int) -> DataFrame:
    """Return group metrics for each pair of cuts, assuming an attacker knows a row's labels under both.

    `newly_exposed_rows` counts rows whose group size is at least `k` under each cut, but not under both combined.
    """
    pairs = list(combinations(sorted(cuts), 2))
    joint_groups = data.grouped_under_each([cuts[a].refine(cuts[b]) for a, b in pairs])

    def group_size_sql(side: int) -> str:
        """Build the group size expression for one cut in each pair.

        The window has one row per joint group, so its size is bounded by the cuts regardless of data volume.
        """
        mapping_sql = array_lookup(
            (cuts[pair[side]].image for pair in pairs), VARIANT, "array<int>"
        )
        labels_sql = ", ".join(f"{mapping_sql}[{code}]" for code in data.codes)
        return f"sum({ROWS}) OVER (PARTITION BY {VARIANT}, {labels_sql})"

    metrics = aggregate_by_variant(
        joint_groups.df.selectExpr(
            VARIANT,
            ROWS,
            f"{group_size_sql(0)} AS size_a",
            f"{group_size_sql(1)} AS size_b",
        ),
        len(pairs),
        "min(size_a) AS k_a",
        "min(size_b) AS k_b",
        f"min({ROWS}) AS joint_k",
        f"count({ROWS}) AS joint_groups",
        f"sum(IF({ROWS} < {k:d} AND least(size_a, size_b) >= {k:d}, {ROWS}, 0)) AS newly_exposed_rows",
    )
    return metrics.selectExpr(
        f"{variant_name_sql([a for a, _ in pairs])} AS cut_a",
        f"{variant_name_sql([b for _, b in pairs])} AS cut_b",
        f"* EXCEPT ({VARIANT})",
    )


def records_at_risk(data: Microdata, cut: Cut, k: int, key_col: str) -> DataFrame:
    """Return one row per distinct `key_col` value in each group with fewer than `k` rows.

    `risk` is 1 divided by the number of distinct keys in the group. Large groups are filtered out
    before any records are shuffled, so each window partition has fewer than `k` rows.
    """
    generalized = data.under(cut)
    small_groups = (
        generalized.grouped()
        .where(f"{ROWS} < {k:d}")
        .df.withColumnRenamed(ROWS, "group_size")
    )
    records = join_lookup(
        generalized.df.selectExpr(quoted(key_col), *data.codes),
        small_groups,
        data.codes,
        "inner",
    )
    key_count_sql = f"count(*) OVER (PARTITION BY {', '.join(data.codes)})"
    return (
        records.repartition(*data.codes)
        .distinct()
        .selectExpr(quoted(key_col), "group_size", f"{key_count_sql} AS group_records")
        .selectExpr("*", "1 / group_records AS risk")
    )


def class_disclosure(data: Microdata, cut: Cut) -> DataFrame:
    """Measure sensitive attribute disclosure per group, which group size alone does not limit.

    `distance` is the total variation distance between the group's class distribution and the table's.
    It equals the sum of the positive share differences, so classes absent from a group need no rows.
    """
    class_counts = SizedTable.of(
        data.under(cut).grouped(CLASS).df, f"coalesce(sum({ROWS}), 0) AS total"
    )
    overall_shares = aggregate(
        class_counts.df,
        [CLASS],
        f"sum({ROWS}) / {class_counts.figures['total']} AS overall_share",
    )
    share_sql = f"{ROWS} / sum({ROWS}) OVER (PARTITION BY {', '.join(data.codes)})"
    shares = join_lookup(class_counts.df, overall_shares, [CLASS]).selectExpr(
        "*", f"{share_sql} AS share"
    )
    measures = {
        "class_count": "int(count(*))",
        "top_share": "max(share)",
        "entropy": f"{impurity_agg(ROWS)} / sum({ROWS})",
        "distance": "sum(greatest(share - overall_share, 0))",
    }
    groups = data.with_df(shares).grouped(
        measures=[f"{expr} AS {name}" for name, expr in measures.items()]
    )
    return groups.labelled(f"{ROWS} AS row_count", *measures)
