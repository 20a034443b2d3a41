"""Best-first ordering of splits."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count
from math import prod
from typing import NamedTuple

from pyspark.sql import Row

from throng.operators.microdata import NODE, Microdata
from throng.operators.scoring import node_scores
from throng.taxonomy import Cut, Taxonomy


class Split(NamedTuple):
    node: int
    score: float


@dataclass(frozen=True)
class SplitPlan:
    """A starting cut and the splits that follow. Step 0 is the start; step `n` is after `n` splits.

    `start` lists the cut's nodes in insertion order, which is used to break ties.
    """

    taxonomy: Taxonomy
    start: tuple[int, ...]
    splits: tuple[Split, ...]

    @classmethod
    def best_first(
        cls,
        taxonomy: Taxonomy,
        scores: Mapping[int, float],
        start: Sequence[int] | None = None,
        count_leaves: bool = False,
    ) -> SplitPlan:
        """Build a plan that always splits the cut's highest-scoring node. Ties go to the most recently added.

        This differs from sorting by score, since a node can only be split after its parent. Missing scores
        default to 0. With `count_leaves`, selecting a leaf also counts as a step, though it changes no label.
        """
        start = tuple(start or taxonomy.roots)
        candidates = []
        insertion_order = count()
        splits = []

        def enqueue(nodes: Sequence[int]) -> None:
            for node in nodes:
                if count_leaves or taxonomy.children[node]:
                    heapq.heappush(
                        candidates,
                        (-scores.get(node, 0.0), -next(insertion_order), node),
                    )

        enqueue(start)
        while candidates:
            *_, node = heapq.heappop(candidates)
            splits.append(Split(node, scores.get(node, 0.0)))
            enqueue(taxonomy.children[node])
        return cls(taxonomy, start, tuple(splits))

    @property
    def last_step(self) -> int:
        return len(self.splits)

    @property
    def steps(self) -> list[tuple[int, int]]:
        """The (step, node) pair for every split. Splits implied by the starting cut have step 0."""
        implied = [(0, node) for node in self.cut_at(0).splits]
        return [*implied, *enumerate((split.node for split in self.splits), start=1)]

    def until(self, step: int) -> SplitPlan:
        return replace(self, splits=self.splits[:step])

    def cut_at(self, step: int) -> Cut:
        start_parents = {self.taxonomy.parents[node] for node in self.start} - {None}
        return Cut(self.taxonomy).split(
            *start_parents, *(split.node for split in self.splits[:step])
        )

    def nodes_at(self, step: int) -> list[int]:
        """Return the cut's nodes at `step` in insertion order. A plan that starts from them resumes this one."""
        children = self.taxonomy.children
        added = [
            *self.start,
            *(child for split in self.splits[:step] for child in children[split.node]),
        ]
        replaced = self.cut_at(step).splits
        return [node for node in added if node not in replaced]


@dataclass(frozen=True)
class NodeScores:
    """The `score` and row count (`rows`) of each non-empty node."""

    score: dict[int, float]
    rows: dict[int, int]

    @classmethod
    def collect(cls, data: Microdata, score_expr: str = "score") -> NodeScores:
        """Score the data using a SQL expression over the score columns. Collects one row per node."""
        return cls.of(
            node_scores(data)
            .selectExpr(NODE, f"{score_expr} AS score", "row_count")
            .collect()
        )

    @classmethod
    def of(cls, rows: Sequence[Row]) -> NodeScores:
        return cls(
            {row[NODE]: row.score for row in rows},
            {row[NODE]: row.row_count for row in rows},
        )

    def likely_stop(self, plan: SplitPlan, k: int) -> int:
        """Estimate the step at which a group shrinks to `k` rows, assuming independent attributes."""
        taxonomy = plan.taxonomy
        total = min(self.rows.get(root, 0) for root in taxonomy.roots)
        min_fractions = dict.fromkeys(taxonomy.roots, 1.0)
        for step, node in plan.steps:
            child_counts = [
                self.rows.get(child, 0) for child in taxonomy.children[node]
            ]
            group_sizes = filter(
                None, [*child_counts, self.rows.get(node, 0) - sum(child_counts)]
            )
            root = taxonomy.paths[node][0]
            min_fractions[root] = min(
                [min_fractions[root], *(size / self.rows[root] for size in group_sizes)]
            )
            if total * prod(min_fractions.values()) <= k:
                return step
        return plan.last_step
