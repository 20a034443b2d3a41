"""Anonymize a table by using top-down specialization to find a cut that can be published."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from throng.errors import UnreachableAnonymity
from throng.functions.literals import quoted
from throng.operators.microdata import CLASS, ROWS, Microdata
from throng.operators.releases import cut_support, expand_release_rows
from throng.plans.criteria import KAnonymity
from throng.plans.exhaustive import keep_safe_splits
from throng.plans.order import NodeScores, SplitPlan
from throng.plans.search import ESTIMATE_MARGIN, StepSearch, run_searches, summarize
from throng.plans.trace import find_stopping_steps, trace
from throng.taxonomy import Cut, Taxonomy
from throng.toolkit.execution import checkpoint, run_with_metrics
from throng.toolkit.spread import SkewPartitioner

# Counts grouped by an extra column, such as a household ID, are about as large as the source.
EXACT_STEPS_PER_PASS = 3


class Strategy(StrEnum):
    """How the search handles a split that violates the criterion.

    - `LAST_VALID` rolls back the split and stops.
    - `LAGGED` counts leaves as steps, rolls back two steps and stops, matching legacy releases.
    - `SKIP_UNSAFE` skips the split and continues until no safe split remains.
    """

    LAST_VALID = "last_valid"
    LAGGED = "lagged"
    SKIP_UNSAFE = "skip_unsafe"


class Summary(NamedTuple):
    """Anonymization metrics. `initial_k` is k at the root cut, where all eligible rows form one group."""

    requested_k: int
    initial_k: int
    final_k: int
    splits: int
    group_count: int
    input_rows: int
    suppressed_rows: int


@dataclass(frozen=True)
class ProfileCounts:
    """A frequency table of node codes, checkpointed so that the source is not read again.

    All unmatched values map to null, so the table's size is bounded by the taxonomy and the classes,
    regardless of how many rows or free-text values the source has.
    """

    data: Microdata
    sensitive: str
    is_eligible: str
    input_rows: int
    eligible_rows: int
    spread: SkewPartitioner = SkewPartitioner()

    @classmethod
    def of(
        cls,
        source: Microdata,
        sensitive_col: str,
        *required_cols: str,
        spread: SkewPartitioner = SkewPartitioner(),
    ) -> ProfileCounts:
        """Count rows by profile, class and `required_cols`. Rows with a null required column are ineligible.

        With required columns, the table grows with the source. For large sources, pass a `spread`
        partitioner on those columns.
        """
        counts = source.grouped(CLASS, *required_cols, spread=spread)
        is_eligible = " AND ".join(
            [counts.is_complete, *(f"{column} IS NOT NULL" for column in required_cols)]
        )
        checkpointed_df, totals = run_with_metrics(
            counts.df,
            checkpoint,
            f"coalesce(sum({ROWS}), 0) AS input_rows",
            f"coalesce(sum(IF({is_eligible}, {ROWS}, 0)), 0) AS eligible_rows",
        )
        return cls(
            counts.with_df(checkpointed_df),
            sensitive_col,
            is_eligible,
            **totals,
            spread=spread,
        )

    @cached_property
    def eligible(self) -> Microdata:
        return self.data.where(self.is_eligible)

    @cached_property
    def by_unit(self) -> Microdata:
        """The eligible rows, partitioned by unit. Even a large unit has only one row per profile."""
        return self.eligible.with_df(self.spread.deal(self.eligible.df))

    @cached_property
    def scores(self) -> NodeScores:
        return NodeScores.collect(self.data)

    def plan(
        self, start: list[int] | None = None, count_leaves: bool = False
    ) -> SplitPlan:
        return SplitPlan.best_first(
            self.data.taxonomy, self.scores.score, start, count_leaves
        )

    def search(
        self,
        plan: SplitPlan,
        criterion: KAnonymity,
        after_pass: Callable[[StepSearch], None] | None = None,
    ) -> StepSearch:
        """Evaluate the plan's steps until the stopping step is determined."""
        self.require(criterion.k)
        search = StepSearch(plan, criterion, self.scores.likely_stop(plan, criterion.k))
        if criterion.source_columns:
            # Units never outnumber rows, so a cheap row-count search gives an upper bound on the stopping step.
            # Distinct units are counted only near that bound.
            row_search = StepSearch(plan, KAnonymity(criterion.k), search.guess)
            run_searches(self.eligible.grouped().checkpoint(), [row_search])
            bound = plan.last_step if row_search.stop is None else row_search.stop
            search = StepSearch(
                plan,
                criterion,
                max(bound - ESTIMATE_MARGIN, 0),
                steps_per_pass=EXACT_STEPS_PER_PASS,
            )
        run_searches(self.by_unit, [search], after_pass)
        return search

    def require(self, k: int) -> None:
        if self.eligible_rows < k:
            raise UnreachableAnonymity(
                f"k = {k} was requested, but only {self.eligible_rows} rows are complete"
            )


@dataclass(frozen=True)
class Anonymization:
    """The result of a search. `plan` holds the accepted splits; output tables are evaluated lazily."""

    profiles: ProfileCounts
    criterion: KAnonymity
    plan: SplitPlan
    is_collapsed: bool = False

    @property
    def splits(self) -> int:
        return self.plan.last_step

    @cached_property
    def cut(self) -> Cut:
        return self.plan.cut_at(self.splits)

    @cached_property
    def generalized(self) -> Microdata:
        """The eligible rows, generalized to the cut."""
        return self.profiles.by_unit.under(self.cut)

    @cached_property
    def figures(self) -> Row:
        """The criterion's metrics, recomputed for the chosen cut."""
        return summarize(self.generalized, self.criterion).first()

    @cached_property
    def summary(self) -> Summary:
        return Summary(
            requested_k=self.criterion.k,
            initial_k=self.profiles.eligible_rows,
            final_k=self.figures.k,
            splits=self.splits,
            group_count=self.figures.group_count,
            input_rows=self.profiles.input_rows,
            suppressed_rows=self.profiles.input_rows - self.figures.released_rows,
        )

    def collapsed(self) -> Anonymization:
        """Return the same result backed by checkpointed group counts, making its tables cheap to compute."""
        if self.is_collapsed:
            return self
        counts = self.generalized.grouped(
            CLASS, *self.criterion.source_columns
        ).checkpoint()
        return replace(
            self,
            profiles=replace(self.profiles, data=counts, is_eligible="true"),
            is_collapsed=True,
        )

    def groups(self) -> DataFrame:
        """Return one row per released group with its labels, `row_count` and criterion-specific measures."""
        groups = self.criterion.releasable(self.criterion.groups(self.generalized))
        measures = [
            name for name in groups.df.columns if name not in (*groups.codes, ROWS)
        ]
        return groups.labelled(f"{ROWS} AS row_count", *measures)

    def cells(self) -> DataFrame:
        """Return the release in aggregated form, with a `row_count` per group and sensitive value."""
        return self._cells().labelled(
            f"{CLASS} AS {quoted(self.profiles.sensitive)}", f"{ROWS} AS row_count"
        )

    def release(self) -> DataFrame:
        """Return one row per released record, containing only its labels and sensitive value."""
        return expand_release_rows(
            self._cells(), self.profiles.sensitive, self.profiles.eligible_rows
        )

    def cut_table(self) -> DataFrame:
        """Return the eligible row count for each node in the cut."""
        return cut_support(self.profiles.eligible, self.cut)

    def trace(self) -> DataFrame:
        """Return the accepted splits with the minimum group size after each one."""
        return trace(self.profiles.eligible, self.plan)

    def _cells(self) -> Microdata:
        return self.criterion.releasable(
            self.profiles.eligible.under(self.cut).grouped(CLASS)
        )


def anonymize(
    df: DataFrame,
    taxonomy: Taxonomy,
    sensitive_col: str,
    k: int | KAnonymity,
    strategy: Strategy | str = Strategy.LAST_VALID,
    weight: str | None = None,
) -> Anonymization:
    """Specialize the taxonomy's columns from their roots in best-first order while `k` is satisfied.

    `k` is a minimum group size or any criterion from `throng.plans.criteria`. Rows with an unmatched
    value or a null sensitive value contribute to the scores but are not released. `df` is read once,
    after an initial scan of just the unit column if the criterion has one.

    Raises `UnreachableAnonymity` if even the root cut fails the criterion.
    """
    if sensitive_col in taxonomy.attributes:
        raise ValueError(
            f"{sensitive_col} cannot be both sensitive and a quasi-identifier"
        )
    criterion = k if isinstance(k, KAnonymity) else KAnonymity(k)
    strategy = Strategy(strategy)
    source = Microdata.of(df, taxonomy, sensitive_col, weight)
    partitioner = SkewPartitioner.of(df, criterion.source_columns)
    return specialize(
        ProfileCounts.of(
            source, sensitive_col, *criterion.source_columns, spread=partitioner
        ),
        criterion,
        strategy,
    )


def specialize(
    profiles: ProfileCounts,
    criterion: KAnonymity,
    strategy: Strategy = Strategy.LAST_VALID,
) -> Anonymization:
    """Run the `anonymize` search on precomputed profile counts, which can be reused across searches."""
    profiles.require(criterion.k)
    plan = profiles.plan(count_leaves=strategy is Strategy.LAGGED)
    step = profiles.search(plan, criterion).chosen_step(
        rollback=2 if strategy is Strategy.LAGGED else 1
    )
    if strategy is Strategy.SKIP_UNSAFE:
        return Anonymization(
            profiles,
            criterion,
            keep_safe_splits(profiles.by_unit, plan, criterion, step),
        )
    return Anonymization(profiles, criterion, plan.until(step))


def sweep_k(profiles: ProfileCounts, k_values: Sequence[int]) -> DataFrame:
    """Report what would be released for each of `k_values`, reusing a single search for the smallest k."""
    plan = profiles.plan()
    is_feasible = min(k_values) <= profiles.eligible_rows
    max_step = (
        profiles.search(plan, KAnonymity(min(k_values))).chosen_step()
        if is_feasible
        else 0
    )
    return find_stopping_steps(profiles.eligible, plan.until(max_step), k_values)
