"""Interval hierarchies for generalizing an integer column like any other quasi-identifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from throng.functions.literals import literal
from throng.taxonomy import Taxonomy

ROOT_LABEL = "Any"


@dataclass(frozen=True)
class Band:
    """An inclusive integer interval from `low` to `high`; None means unbounded on that side.

    `parts` are contiguous sub-bands that partition the band, in ascending order.
    """

    low: int | None
    high: int | None
    parts: tuple[Band, ...] = ()

    @classmethod
    def over(cls, *parts: Band) -> Band:
        return cls(parts[0].low, parts[-1].high, parts)

    @property
    def label(self) -> str:
        if self.low is None:
            return "All" if self.high is None else f"<={self.high}"
        if self.high is None:
            return f">={self.low}"
        return str(self.low) if self.low == self.high else f"{self.low}-{self.high}"

    def taxonomy(self, attribute: str) -> Taxonomy:
        """Build the label taxonomy. A band without sub-bands is added as a leaf, since values never match the root."""
        edges = (
            edge
            for part in self.parts or [self]
            for edge in part._edges(attribute, ROOT_LABEL)
        )
        return Taxonomy.from_edges([(attribute, ROOT_LABEL, None), *edges])

    def leaf(self, value: str) -> str:
        """Return a SQL expression for the label of the leaf band that contains `value`."""
        checks = [f"{value} IS NOT NULL"]
        checks += [
            f"{value} {op} {bound}"
            for op, bound in ((">=", self.low), ("<=", self.high))
            if bound is not None
        ]
        return f"IF({' AND '.join(checks)}, {self._descend(value)}, NULL)"

    def _edges(self, attribute: str, parent: str) -> Iterator[tuple[str, str, str]]:
        yield attribute, self.label, parent
        for part in self.parts:
            yield from part._edges(attribute, self.label)

    def _descend(self, value: str) -> str:
        if not self.parts:
            return literal(self.label)
        label_expr = self.parts[-1]._descend(value)
        for part in reversed(self.parts[:-1]):
            label_expr = (
                f"IF({value} <= {part.high}, {part._descend(value)}, {label_expr})"
            )
        return label_expr
