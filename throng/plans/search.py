"""Find a plan's stopping step, evaluating multiple steps per pass."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from throng.errors import UnreachableAnonymity
from throng.functions.literals import array_lookup
from throng.operators.microdata import VARIANT, Microdata
from throng.plans.criteria import KAnonymity
from throng.plans.order import SplitPlan
from throng.taxonomy import Cut
from throng.toolkit.frames import aggregate

# A pass replicates each group of its finest cut once per step, and extends ESTIMATE_MARGIN steps past the estimate.
STEPS_PER_PASS = 12
ESTIMATE_MARGIN = 2

# Key column identifying which search in a batch a row belongs to.
SEARCH = "_search"


@dataclass
class StepSearch:
    """The state of one search, holding metrics for the steps evaluated so far.

    Cuts far past the stopping step have the most groups and are the most expensive, so the first pass only
    evaluates steps up to just past `guess`. Later passes advance with a growing stride if the estimate was too
    low, or narrow the range once the stopping step is bracketed. A poor estimate costs extra passes but never
    changes the result.
    """

    plan: SplitPlan
    criterion: KAnonymity
    guess: int = 0
    figures: dict[int, Row] = field(default_factory=dict)
    steps_per_pass: int = field(default_factory=lambda: STEPS_PER_PASS)

    @property
    def passed(self) -> int:
        """The last step known not to end the search; initially -1."""
        return max(
            (step for step in self.figures if not self._ends_at(step)), default=-1
        )

    @property
    def stop(self) -> int | None:
        """The first step known to end the search."""
        return min((step for step in self.figures if self._ends_at(step)), default=None)

    def next_steps(self) -> list[int]:
        """Return the steps to evaluate in the next pass, or an empty list once the search has converged."""
        first, end = self.passed + 1, self.stop
        if end is None:
            overshoot = 2 * max(first - self.guess, 0) + ESTIMATE_MARGIN
            end = min(self.guess + overshoot, self.plan.last_step) + 1
        if not self.figures:
            first = max(end - self.steps_per_pass, 0)
        stride = max(1, -(-(end - first) // self.steps_per_pass))
        return sorted(range(end - 1, first - 1, -stride))

    def chosen_step(self, rollback: int = 1) -> int:
        """Return the step to release: the stopping step if it meets the criterion, else `rollback` steps earlier."""
        stop = self.stop
        if stop is None:
            return self.plan.last_step
        if self.criterion.holds(self.figures[stop]):
            return stop
        if stop == 0:
            raise UnreachableAnonymity(
                f"the starting cut fails {self.criterion}: {self.figures[0].asDict()}"
            )
        return max(stop - rollback, 0)

    def _ends_at(self, step: int) -> bool:
        return self.criterion.ends_search(self.figures[step])


def run_searches(
    rows: Microdata,
    searches: Sequence[StepSearch],
    after_pass: Callable[[StepSearch], None] | None = None,
) -> None:
    """Run searches with the same criterion in shared passes until all have converged.

    Multiple searches require the `SEARCH` key in `rows`. Each search must have at least one row.
    """
    while any(pending := [search.next_steps() for search in searches]):
        cuts = [
            [search.plan.cut_at(step) for step in steps]
            for search, steps in zip(searches, pending)
        ]
        for (search_idx, variant), metrics in measure_cuts(
            rows, cuts, searches[0].criterion
        ).items():
            searches[search_idx].figures[pending[search_idx][variant]] = metrics
        if after_pass:
            for search in searches:
                after_pass(search)


def measure_cuts(
    rows: Microdata, cuts: Sequence[Sequence[Cut]], criterion: KAnonymity
) -> dict[tuple[int, int], Row]:
    """Compute the criterion's metrics for each `cuts[search][variant]` in one pass, collecting one row per cut."""
    if SEARCH not in rows.keys:
        rows = rows.keyed(**{SEARCH: "int(0)"})
    if not all(cuts):
        rows = rows.where(array_lookup(map(bool, cuts), SEARCH, "boolean"))
    finest_mappings = [
        Cut(rows.taxonomy).refine(*search_cuts).image for search_cuts in cuts
    ]
    mappings = [[cut.image for cut in search_cuts] for search_cuts in cuts]
    preaggregated = criterion.condense(
        rows.recoded(array_lookup(finest_mappings, SEARCH, "array<int>"))
    )
    variants = preaggregated.under_images(
        array_lookup(mappings, SEARCH, "array<array<int>>")
    )
    return {
        (row[SEARCH], row[VARIANT]): row
        for row in summarize(variants, criterion).collect()
    }


def summarize(rows: Microdata, criterion: KAnonymity) -> DataFrame:
    """Compute the criterion's metrics per key for generalized rows."""
    metric_exprs = (f"{expr} AS {name}" for name, expr in criterion.figures().items())
    return aggregate(criterion.groups(rows).df, rows.keys, *metric_exprs)
