"""Discretize integer columns into intervals by splitting at the thresholds with the highest information gain.

Intervals, values and classes are all stored as DataFrame rows, so their cardinality is not limited.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.functions.entropy import rounded_gain
from throng.functions.literals import array_lookup, quoted
from throng.toolkit.frames import aggregate, add_running_totals
from throng.toolkit.joins import SizedTable, join_lookup

LOWEST, HIGHEST = -(2**31), 2**31 - 1

# An interval is identified by its column index and lower bound.
INTERVAL_KEY = ("column_no", "low")


def learn_intervals(
    df: DataFrame, columns: Sequence[str], sensitive: str, min_rows: int, levels: int
) -> DataFrame:
    """Learn a binary tree of intervals for each 32-bit integer column in a single scan of `df`.

    Returns one row per non-empty interval with its `depth`, min and max values and row count, plus
    `split_value` and `info_gain` if it is split. Both sides of a split have at least `min_rows` rows.
    """
    values_df = df.selectExpr(
        f"string({quoted(sensitive)}) AS class",
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (column_no, value)",
    ).dropna()
    value_counts = SizedTable.of(
        aggregate(values_df, ["column_no", "value", "class"], "count(*) AS n"),
        "count(*) AS rows",
    )
    counts_df = value_counts.df.selectExpr("*", f"{LOWEST} AS low", "'' AS group_id")
    level_dfs = []
    for depth in range(levels):
        best_splits = SizedTable.of(
            find_best_thresholds(counts_df, min_rows, value_counts.figures["rows"])
        )
        level_dfs.append(best_splits.df.selectExpr("*", f"{depth} AS depth"))
        split_df = join_lookup(
            counts_df, best_splits.select(*INTERVAL_KEY, "split_value"), INTERVAL_KEY
        ).where("split_value IS NOT NULL")
        counts_df = split_df.withColumn(
            "low", F.expr("IF(value > split_value, split_value + 1, low)")
        ).drop("split_value")
    min_max_exprs = "min(value) AS low_value", "max(value) AS high_value"
    last_level_df = aggregate(
        counts_df,
        INTERVAL_KEY,
        *min_max_exprs,
        "sum(n) AS row_count",
        f"{levels} AS depth",
    )
    last_level_df = last_level_df.selectExpr(
        "*", "int(NULL) AS split_value", "double(NULL) AS info_gain"
    )
    return reduce(DataFrame.unionByName, level_dfs, last_level_df).selectExpr(
        f"{array_lookup(columns, 'column_no', 'string')} AS column_name",
        *("depth", "low_value", "high_value", "row_count", "split_value", "info_gain"),
    )


def find_best_thresholds(
    counts_df: DataFrame, min_rows: int, max_values: int
) -> DataFrame:
    """Find the valid threshold with the highest information gain per interval, choosing the smallest on ties.

    `counts_df` holds the row count `n` per `INTERVAL_KEY`, `value`, `class` and `group_id`, with at most
    `max_values` values per column. A threshold is valid if every group it splits has at least `min_rows` rows
    on each side. The result has each interval's `low_value`, `high_value` and `row_count`, plus `split_value`
    and `info_gain`, which are null unless a valid threshold has positive gain.

    Moving the threshold past a value affects only the classes and groups containing that value. Both the gain and
    the number of groups violating `min_rows` are running totals of these deltas, so all thresholds are scored at once.
    """

    def entropy_terms_sql(left: str, total: str) -> str:
        return " + ".join(
            f"({side}) * log2(greatest({side}, 1))"
            for side in (left, f"{total} - ({left})")
        )

    def size_violation_sql(left: str) -> str:
        return f"int(least({left}, n_total - ({left})) BETWEEN 1 AND {min_rows - 1:d})"

    partition_keys = [*INTERVAL_KEY, "is_class", "part"]
    stacked_df = counts_df.selectExpr(
        *INTERVAL_KEY,
        "value",
        "n",
        "stack(2, true, class, false, group_id) AS (is_class, part)",
    )
    stacked_df = add_running_totals(
        aggregate(stacked_df, [*partition_keys, "value"], "sum(n) AS n"),
        partition_keys,
        "value",
        ["n"],
        max_values,
    )
    deltas_df = aggregate(
        stacked_df,
        [*INTERVAL_KEY, "value"],
        "sum(IF(is_class, n, 0)) AS n",
        f"sum(IF(is_class, {entropy_terms_sql('n_so_far', 'n_total')} - ({entropy_terms_sql('n_so_far - n', 'n_total')}), 0)) AS bits",
        f"sum(IF(is_class, 0, {size_violation_sql('n_so_far')} - {size_violation_sql('n_so_far - n')})) AS broken",
    )
    gain_expr = rounded_gain(
        f"({entropy_terms_sql('0', 'n_total')} - ({entropy_terms_sql('n_so_far', 'n_total')}) + bits_so_far) / n_total"
    )
    thresholds_df = add_running_totals(
        deltas_df, INTERVAL_KEY, "value", ["n", "bits", "broken"], max_values
    )
    is_candidate = "broken_so_far = 0 AND n_so_far < n_total AND gain > 0"
    return aggregate(
        thresholds_df.selectExpr("*", f"{gain_expr} AS gain"),
        INTERVAL_KEY,
        "min(value) AS low_value",
        "max(value) AS high_value",
        "sum(n) AS row_count",
        f"min_by(value, struct(-gain, value)) FILTER (WHERE {is_candidate}) AS split_value",
        f"max(gain) FILTER (WHERE {is_candidate}) AS info_gain",
    )
