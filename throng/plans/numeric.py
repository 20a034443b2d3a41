"""Anonymize integer columns alongside categorical ones, without a predefined taxonomy for the integers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame

from throng.functions.literals import literal, quoted
from throng.learning.intervals import HIGHEST, LOWEST, find_best_thresholds
from throng.operators.bands import ROOT_LABEL
from throng.operators.microdata import CLASS, ROWS, Microdata
from throng.plans.anonymize import ProfileCounts
from throng.plans.criteria import KAnonymityWithin
from throng.plans.exhaustive import evaluate_next_splits
from throng.plans.order import NodeScores, SplitPlan
from throng.taxonomy import Cut, Taxonomy
from throng.toolkit.frames import aggregate, repeat_rows
from throng.toolkit.joins import SizedTable, join_lookup

# The default score favours small nodes. Intervals can be split almost indefinitely, so it would exhaust the
# anonymity budget on narrow intervals of one column. Weighting the gain by row count prioritizes broad splits.
TOTAL_GAIN = "info_gain * row_count"


@dataclass(frozen=True)
class IntervalRelease:
    """Search result: the `cut`, and `cells` with row counts by label, interval and class."""

    cut: Cut
    cells: Microdata
    numeric: Sequence[str]
    sensitive: str
    row_count: int

    def groups(self) -> DataFrame:
        """Return one row per group with its labels, intervals and `row_count`."""
        return self.cells.grouped(*_bound_columns(len(self.numeric))).labelled(
            *self._intervals(), f"{ROWS} AS row_count"
        )

    def release(self) -> DataFrame:
        """Return one row per released record with its labels, intervals and sensitive value."""
        rows = self.cells.with_df(repeat_rows(self.cells.df, ROWS, self.row_count))
        return rows.labelled(*self._intervals(), f"{CLASS} AS {quoted(self.sensitive)}")

    def _intervals(self) -> list[str]:
        return [
            f"""CASE WHEN _low{idx} = {LOWEST} AND _high{idx} = {HIGHEST} THEN {literal(ROOT_LABEL)}
                     WHEN _low{idx} = {LOWEST} THEN '<=' || _high{idx}
                     WHEN _high{idx} = {HIGHEST} THEN '>=' || _low{idx}
                     WHEN _low{idx} = _high{idx} THEN string(_low{idx})
                     ELSE _low{idx} || '-' || _high{idx} END AS {quoted(column)}"""
            for idx, column in enumerate(self.numeric)
        ]


def anonymize_with_intervals(
    df: DataFrame,
    taxonomy: Taxonomy,
    numeric_columns: Sequence[str],
    sensitive: str,
    k: int,
) -> IntervalRelease:
    """Specialize until no safe split remains, publishing the 32-bit `numeric_columns` as intervals.

    Each iteration finds the best threshold per interval that keeps at least `k` rows in every current group.
    Taxonomy nodes with a higher total gain than any such threshold are split first. Otherwise the column with
    the best threshold is split. Its intervals are disjoint, so all of them are split in the same iteration, and
    the iteration count scales with interval depth rather than interval count. Interval bounds are columns of
    the aggregated rows and are never collected to the driver.

    Once one column has been split, the others get their first split next. Otherwise the highest-gain columns
    would exhaust the anonymity budget. Rows with a null numeric value are suppressed. `df` is read once.

    The counts by raw label and numeric value are nearly as large as `df`, so they are materialized once and read
    only to evaluate taxonomy splits. Intervals are chosen and split on the much smaller aggregate for the
    current cut.
    """
    value_columns = {idx: f"_value{idx}" for idx in range(len(numeric_columns))}
    source = df.selectExpr(
        "*",
        *(
            f"{quoted(numeric_columns[idx])} AS {alias}"
            for idx, alias in value_columns.items()
        ),
    )
    profiles = ProfileCounts.of(
        Microdata.of(source, taxonomy, sensitive), sensitive, *value_columns.values()
    )
    profiles.require(k)
    bound_columns = _bound_columns(len(numeric_columns))
    criterion = KAnonymityWithin(k, bound_columns)
    plan = SplitPlan.best_first(
        taxonomy, NodeScores.collect(profiles.eligible, TOTAL_GAIN).score
    )
    steps = 0
    interval_lookups: dict[int, SizedTable] = {}
    get_rows = partial(
        _with_intervals, profiles.eligible, len(numeric_columns), interval_lookups
    )

    def aggregate_by_cut(cut: Cut, *extra_columns: str) -> Microdata:
        return (
            get_rows()
            .under(cut)
            .grouped(CLASS, *bound_columns, *extra_columns)
            .checkpoint()
        )

    counts = aggregate_by_cut(plan.cut_at(steps), *value_columns.values())
    max_values = max(
        counts.df.selectExpr(
            *(f"approx_count_distinct({c})" for c in value_columns.values())
        ).first()
    )
    while value_columns:
        thresholds = _safe_thresholds(
            counts, list(value_columns), criterion, max_values
        )
        gains = {
            idx: gain
            for idx in value_columns
            if (gain := thresholds.figures[f"gain{idx}"])
        }
        # A column with no safe threshold has none under finer groups either, so its values can be dropped.
        value_columns = {idx: value_columns[idx] for idx in gains}
        if not gains:
            break
        unsplit = [idx for idx in gains if idx not in interval_lookups]
        best = max(unsplit or gains, key=gains.get)
        ready_splits = (
            []
            if interval_lookups and unsplit
            else takewhile(lambda split: split.score > gains[best], plan.splits[steps:])
        )
        steps_before = steps
        if num_ready := len(list(ready_splits)):
            plan, steps = evaluate_next_splits(
                get_rows(), plan, criterion, steps, num_ready
            )
        if steps > steps_before:
            counts = aggregate_by_cut(plan.cut_at(steps), *value_columns.values())
        else:
            counts = _split_intervals(counts, best, thresholds)
            interval_lookups[best] = SizedTable.of(
                counts.df.select(
                    value_columns[best], f"_low{best}", f"_high{best}"
                ).distinct()
            )
    cells = aggregate_by_cut(plan.cut_at(plan.last_step))
    plan, steps = evaluate_next_splits(cells, plan, criterion, steps, plan.last_step)
    cut = plan.cut_at(steps)
    return IntervalRelease(
        cut,
        cells.under(cut).grouped(CLASS, *bound_columns),
        numeric_columns,
        sensitive,
        profiles.eligible_rows,
    )


def _bound_columns(columns: int) -> tuple[str, ...]:
    return tuple(
        f"_{bound}{idx}" for idx in range(columns) for bound in ("low", "high")
    )


def _with_intervals(
    rows: Microdata, columns: int, divided: Mapping[int, SizedTable]
) -> Microdata:
    """Add each column's interval bounds. `divided` holds a value-to-bounds lookup table for each split column."""
    df = rows.df
    for idx in range(columns):
        if idx in divided:
            df = join_lookup(df, divided[idx], [f"_value{idx}"], "inner")
        else:
            df = df.selectExpr(
                "*", f"{LOWEST} AS _low{idx}", f"{HIGHEST} AS _high{idx}"
            )
    return rows.with_df(df)


def _safe_thresholds(
    rows: Microdata,
    columns: Sequence[int],
    criterion: KAnonymityWithin,
    max_values: int,
) -> SizedTable:
    """Return the intervals that can be split, with each column's maximum total `gain` as a metric."""
    stack_args = ", ".join(f"{idx}, _low{idx}, _value{idx}" for idx in columns)
    group_keys = (*rows.codes, *criterion.beside)
    stack_columns = ("column_no", "low", "value")
    stacked = rows.df.selectExpr(
        "*", f"stack({len(columns)}, {stack_args}) AS ({', '.join(stack_columns)})"
    )
    # A single column has far lower cardinality than all columns combined, so build `group_id` after aggregating.
    counts = aggregate(
        stacked, [*group_keys, *stack_columns, CLASS], f"sum({ROWS}) AS n"
    ).selectExpr(
        f"concat_ws(',', {', '.join(f'string({name})' for name in group_keys)}) AS group_id",
        f"string({CLASS}) AS class",
        "n",
        *stack_columns,
    )
    best = find_best_thresholds(counts, criterion.k, max_values).where(
        "split_value IS NOT NULL"
    )
    return SizedTable.of(
        best,
        *(
            f"max(IF(column_no = {idx}, {TOTAL_GAIN}, NULL)) AS gain{idx}"
            for idx in columns
        ),
    )


def _split_intervals(
    rows: Microdata, column_idx: int, thresholds: SizedTable
) -> Microdata:
    low = f"_low{column_idx}"
    high = f"_high{column_idx}"
    value = f"_value{column_idx}"
    column_thresholds = thresholds.df.where(f"column_no = {column_idx}").selectExpr(
        f"low AS {low}", "split_value"
    )
    return rows.with_df(
        join_lookup(
            rows.df, SizedTable(column_thresholds, thresholds.size), [low]
        ).selectExpr(
            f"* EXCEPT ({low}, {high}, split_value)",
            f"IF({value} > split_value, split_value + 1, {low}) AS {low}",
            f"IF({value} <= split_value, split_value, {high}) AS {high}",
        )
    )
