"""Run an independent search per table partition, such as each quarter, sharing passes over the data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame

from throng.functions.literals import literal, array_lookup
from throng.operators.microdata import NODE, ROWS, Microdata
from throng.operators.scoring import node_scores
from throng.plans.criteria import KAnonymity
from throng.plans.order import NodeScores, SplitPlan
from throng.plans.search import SEARCH, StepSearch, run_searches
from throng.taxonomy import MAX_NODES
from throng.toolkit.execution import collect_bounded
from throng.toolkit.frames import aggregate, create_small_df

MAX_PARTITIONS = 50_000


@dataclass(frozen=True)
class PartitionedCuts:
    """The accepted splits for each released partition. The only key of `profiles` is the partition key."""

    profiles: Microdata
    plans: Mapping[Any, SplitPlan]

    def generalized(self) -> Microdata:
        """Generalize each released partition's complete rows by its own cut, adding that cut's `splits` count."""
        batch_dfs = []
        for batch, rows in _iter_batches(self.profiles.complete(), list(self.plans)):
            plans = [self.plans[partition] for partition in batch]
            mapping_expr = array_lookup(
                (plan.cut_at(plan.last_step).image for plan in plans),
                SEARCH,
                "array<int>",
            )
            splits_expr = array_lookup((plan.last_step for plan in plans), SEARCH)
            batch_dfs.append(
                rows.recoded(mapping_expr).df.selectExpr(
                    f"* EXCEPT ({SEARCH})", f"{splits_expr} AS splits"
                )
            )
        empty_df = self.profiles.df.selectExpr("*", "0 AS splits").limit(0)
        return self.profiles.with_df(reduce(DataFrame.unionByName, batch_dfs, empty_df))

    def cut_table(self) -> DataFrame:
        """Return one row per released partition and node of its cut."""
        (key,) = self.profiles.keys
        rows = [
            (partition, *label)
            for partition, plan in self.plans.items()
            for label in plan.cut_at(plan.last_step).labels
        ]
        schema = {
            key: _key_type(self.profiles),
            "attribute": "string",
            "node": "string",
        }
        return create_small_df(self.profiles.spark, rows, **schema)


def count_partition_rows(profiles: Microdata) -> DataFrame:
    """Count `input_rows` and `complete_rows` per partition."""
    complete_rows_expr = f"sum(IF({profiles.is_complete}, {ROWS}, 0)) AS complete_rows"
    return aggregate(
        profiles.df, profiles.keys, f"sum({ROWS}) AS input_rows", complete_rows_expr
    )


def collect_partition_sizes(profiles: Microdata) -> dict[Any, int]:
    """Collect the number of complete rows in each partition."""
    return {
        row[0]: row.complete_rows
        for row in collect_bounded(
            count_partition_rows(profiles), MAX_PARTITIONS, "parts"
        )
    }


def specialize_partitions(
    profiles: Microdata, parts: Sequence[Any], k: int
) -> PartitionedCuts:
    """Score and search each partition in `parts` independently. Each must have at least `k` complete rows.

    `profiles` should be checkpointed counts grouped by a single partition key, codes and class.
    """
    plans = {}
    for batch, rows in _iter_batches(profiles, parts):
        score_rows = [[] for _ in batch]
        for row in (
            node_scores(rows).select(SEARCH, NODE, "score", "row_count").collect()
        ):
            score_rows[row[SEARCH]].append(row)
        searches = []
        for scores in map(NodeScores.of, score_rows):
            plan = SplitPlan.best_first(rows.taxonomy, scores.score)
            searches.append(
                StepSearch(plan, KAnonymity(k), scores.likely_stop(plan, k))
            )
        run_searches(rows.complete(), searches)
        plans.update(
            (partition, search.plan.until(search.chosen_step()))
            for partition, search in zip(batch, searches)
        )
    return PartitionedCuts(profiles, plans)


def _iter_batches(
    profiles: Microdata, parts: Sequence[Any]
) -> Iterator[tuple[Sequence[Any], Microdata]]:
    """Yield batches of partitions with their rows indexed by `SEARCH`. Batching bounds the lookup table size."""
    (key,) = profiles.keys
    for batch in batched(parts, MAX_NODES // len(profiles.taxonomy)):
        index_expr = f"int(array_position({literal(batch, f'array<{_key_type(profiles)}>')}, {key})) - 1"
        yield batch, profiles.keyed(**{SEARCH: f"nullif({index_expr}, -1)"}).where(
            f"{SEARCH} IS NOT NULL"
        )


def _key_type(profiles: Microdata) -> str:
    return profiles.df.schema[profiles.keys[0]].dataType.simpleString()
