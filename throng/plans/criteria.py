"""Privacy criteria for a release, and the Spark aggregations that evaluate them for a cut.

The search relies on every criterion being monotonic: if a cut fails, so does every finer cut.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Row

from throng.functions.literals import quoted
from throng.operators.microdata import CLASS, ROWS, Microdata


@dataclass(frozen=True)
class KAnonymity:
    """Require at least `k` rows per group. The search stops as soon as a group has exactly `k`."""

    k: int

    def __post_init__(self):
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")

    @property
    def source_columns(self) -> list[str]:
        """Additional columns required by the criterion. Rows with a null in any of them are not released."""
        return []

    def condense(self, data: Microdata) -> Microdata:
        """Pre-aggregate the data as far as possible without changing the result for any coarser cut."""
        return data.grouped()

    def groups(self, data: Microdata) -> Microdata:
        """Return one row per group with the columns required by `figures`."""
        return data.grouped()

    def figures(self) -> dict[str, str]:
        """Return SQL aggregate expressions over a cut's groups, keyed by metric name."""
        return {
            "k": f"min({ROWS})",
            "group_count": "count(*)",
            "released_rows": f"sum({ROWS})",
        }

    def holds(self, metrics: Row) -> bool:
        return metrics.k >= self.k

    def ends_search(self, metrics: Row) -> bool:
        return metrics.k <= self.k

    def releasable(self, counts: Microdata) -> Microdata:
        """Return the publishable subset of a passing cut's counts, given by group or by group and class."""
        return counts


@dataclass(frozen=True)
class KAnonymityWithin(KAnonymity):
    """Require at least `k` rows per group, grouping by the codes and the extra published columns in `beside`."""

    beside: tuple[str, ...]

    def condense(self, data: Microdata) -> Microdata:
        return data.grouped(*self.beside)

    def groups(self, data: Microdata) -> Microdata:
        return data.grouped(*self.beside)


@dataclass(frozen=True)
class DistinctUnits(KAnonymity):
    """Require at least `k` distinct values of `unit`, such as household IDs, per group."""

    unit: str

    @property
    def source_columns(self) -> list[str]:
        return [quoted(self.unit)]

    def condense(self, data: Microdata) -> Microdata:
        return data.grouped(*self.source_columns)

    def groups(self, data: Microdata) -> Microdata:
        return data.grouped(*self.source_columns).grouped(
            measures=["count(*) AS unit_count"]
        )

    def figures(self) -> dict[str, str]:
        return super().figures() | {"k": "min(unit_count)"}


@dataclass(frozen=True)
class Diversity(KAnonymity):
    """Require at least `k` rows per group, with no class exceeding `max_share` of the group."""

    max_share: float

    def condense(self, data: Microdata) -> Microdata:
        return data.grouped(CLASS)

    def groups(self, data: Microdata) -> Microdata:
        return data.grouped(CLASS).grouped(
            measures=[f"max({ROWS}) / sum({ROWS}) AS top_share"]
        )

    def figures(self) -> dict[str, str]:
        return super().figures() | {"top_share": "max(top_share)"}

    def holds(self, metrics: Row) -> bool:
        return super().holds(metrics) and metrics.top_share <= self.max_share

    def ends_search(self, metrics: Row) -> bool:
        return not self.holds(metrics)


@dataclass(frozen=True)
class OutlierBudget(KAnonymity):
    """Suppress groups with fewer than `k` rows. The fraction of rows suppressed must not exceed `budget`."""

    budget: float

    def __post_init__(self):
        super().__post_init__()
        if not 0 <= self.budget < 1:
            raise ValueError(
                f"the budget must be at least 0 and below 1, not {self.budget}"
            )

    def figures(self) -> dict[str, str]:
        release_aggs = {
            name: f"{expr} FILTER (WHERE {ROWS} >= {self.k})"
            for name, expr in super().figures().items()
        }
        return release_aggs | {"outlier_rows": f"sum(IF({ROWS} < {self.k}, {ROWS}, 0))"}

    def holds(self, metrics: Row) -> bool:
        total_rows = metrics.outlier_rows + (metrics.released_rows or 0)
        return metrics.outlier_rows <= Fraction(str(self.budget)) * total_rows

    def ends_search(self, metrics: Row) -> bool:
        return not self.holds(metrics)

    def releasable(self, counts: Microdata) -> Microdata:
        return counts.in_groups_of(self.k)
