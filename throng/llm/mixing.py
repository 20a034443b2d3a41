"""Mix data sources to target weights using balanced sampling.

A source's target implies a fractional number of copies of each document. The integer part is always included.
The fractional parts are inclusion probabilities, rounded with the cube method (Deville and Tillé, 2004): a random
walk that preserves the source's word and document counts until almost all probabilities are 0 or 1. Unlike
independent sampling, this meets the totals to within about one document, regardless of source size.
"""

from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from throng.llm.columns import WORD_PATTERN, quoted_col, text_col
from throng.llm.tables import materialize, with_rank
from throng.llm.tasks import map_groups, splitmix64
from throng.toolkit.frames import unique_column_name
from throng.toolkit.joins import join_lookup

# Each source is balanced in partitions of about this many documents. Undecided units carry over to the next round.
PART_SIZE = 512

# The flight phase stops at this many undecided units; the landing phase then tries every way of rounding them.
LANDING_SIZE = 10

# Landing-phase cost of word count error (measured in average documents) relative to document count error.
WORD_PRIORITY = 10

_ROUNDING_TOLERANCE = 1e-9

# Use decimals because, unlike doubles, their sum does not depend on row order.
_WEIGHT_TYPE = "decimal(38, 18)"


def round_robin_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources, ordered by code point with nulls last."""
    return F.lit(list(weights))[(F.col("source_rank") % len(weights)).cast("int")]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the sampling plan for each document: `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    Sizes are word counts. `budget` times the total word count is allocated to sources in proportion to `weight`,
    evaluated to 18 decimal places. `weight` is an expression over `source`, `source_size` and `source_rank`
    (zero-based, ordered by code point, nulls last). Targets are capped at `max_repeats` times the source size, and
    the excess is redistributed to the other sources.

    A null source is treated like any other. Sources without a positive weight or without words contribute nothing,
    and a null text has zero words. The output has one row per input row, and rows with the same id (including
    null), source and text get the same number of copies. The result is deterministic for a given seed, regardless
    of row order or partitioning. Documents are never truncated, other columns are not read, and empty input
    returns no rows.
    """
    units = _draw_balanced_sample(
        docs, weight, budget, max_repeats, seed, doc_id, source, text
    )
    exploded = units.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.select(
        "doc_id", "stratum.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Repeat each row of `docs` the number of times given by `plan_mix`, preserving all columns."""
    unit_col = unique_column_name("unit", docs)
    copies_col = unique_column_name("copies", docs)
    units = _draw_balanced_sample(
        docs, weight, budget, max_repeats, seed, doc_id, source, text
    ).where("copies > 0")
    copy_counts = materialize(
        units.select(F.col("unit").alias(unit_col), F.col("copies").alias(copies_col))
    )
    sampled = join_lookup(
        docs.withColumn(unit_col, _sampling_unit_key(doc_id, source, text)),
        copy_counts,
        [unit_col],
        "inner",
    )
    return sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(unit_col, copies_col)


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    row_counts: np.ndarray,
    random_bits: np.ndarray,
    until: int,
) -> np.ndarray:
    """Round all but at most `until` (2 or more) probabilities, preserving expectations and both weighted totals.

    The totals impose two constraints, so three or more undecided units always have a null-space direction. Each
    step moves randomly forward or backward along one until a probability reaches 0 or 1. `sizes` must be sorted
    in descending order, and `random_bits` holds 64 random bits per unit.
    """
    probs = probs.copy()
    uniform_draws = iter(splitmix64(random_bits) / 2.0**64)
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > until:
        current = probs[undecided]
        direction = (
            _null_space_direction(sizes[undecided], current * (1 - current))
            / row_counts[undecided]
        )
        with np.errstate(divide="ignore"):
            forward_step = (
                np.where(direction > 0, 1 - current, current) / abs(direction)
            ).min()
            backward_step = (
                np.where(direction > 0, current, 1 - current) / abs(direction)
            ).min()
        updated = current + direction * (
            forward_step
            if next(uniform_draws) < backward_step / (forward_step + backward_step)
            else -backward_step
        )
        probs[undecided] = np.where(
            abs(updated - 0.5) > 0.5 - _ROUNDING_TOLERANCE, updated > 0.5, updated
        )
    return probs


def _null_space_direction(sizes: np.ndarray, slack: np.ndarray) -> np.ndarray:
    """Return a vector that sums to 0, both unweighted and weighted by `sizes`.

    The vector moves the largest unit and distributes the correction over the others in proportion to their `slack`.
    Large units are thus decided while others can still offset them, leaving small units for the landing phase.
    """
    if sizes[1] == sizes[-1]:
        return np.append(np.zeros(len(sizes) - 2), (1, -1))
    weights = slack[1:] / slack[1:].sum()
    deviations = sizes - weights @ sizes[1:]
    variance = weights @ deviations[1:] ** 2
    return np.append(variance, -weights * (variance + deviations[0] * deviations[1:]))


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Round the few remaining probabilities to minimize the error in the totals. `sizes` are relative to the mean."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    errors = (roundings - probs[undecided]) * row_counts[undecided]
    costs = WORD_PRIORITY * abs((errors * sizes[undecided]).sum(axis=1)) + abs(
        errors.sum(axis=1)
    )
    probs = probs.copy()
    probs[undecided] = roundings[costs.argmin()]
    return probs


def _sampling_unit_key(doc_id: str, source: str, text: str) -> Column:
    """Build the composite key (id, source, text hash) that groups rows into one sampling unit."""
    return F.struct(
        quoted_col(doc_id).alias("id"),
        quoted_col(source).cast("string").alias("source"),
        F.xxhash64(text_col(text)).alias("text"),
    )


def _draw_balanced_sample(
    docs: DataFrame,
    weight: Column,
    budget: float,
    max_repeats: int,
    seed: int,
    doc_id: str,
    source: str,
    text: str,
) -> DataFrame:
    word_count = F.regexp_count(text_col(text), F.lit(WORD_PATTERN)).cast("long")
    unit_stats = docs.groupBy(
        _sampling_unit_key(doc_id, source, text).alias("unit")
    ).agg(F.max(word_count).alias("size"), F.count("*").alias("rows"))
    # Wrap the source in a struct to make the join key null-safe.
    units = materialize(unit_stats).df.withColumns(
        {"stratum": F.struct("unit.source"), "draw": F.xxhash64(F.lit(seed), "unit")}
    )
    sources = units.groupBy("stratum").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.sum("rows").alias("source_rows"),
        F.ceil(F.count("*") / PART_SIZE).alias("parts"),
    )
    targets = materialize(
        _with_targets(sources, weight, budget, max_repeats),
        "nvl(max(parts), 1) AS parts",
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    pending = join_lookup(units, targets, ["stratum"], "inner").withColumns(
        {"whole": F.floor(rate), "chance": rate % 1}
    )

    decided_dfs = []
    max_partitions = targets.figures["parts"]
    is_decided = F.col("chance").isin(0.0, 1.0)
    while True:
        partitions = pending.groupBy("stratum", F.pmod("draw", "parts").alias("part"))
        balanced = map_groups(
            partitions,
            partial(_balance_partition, landing_size=LANDING_SIZE),
            pending.schema,
        )
        if max_partitions == 1:
            break
        balanced = materialize(balanced).df
        decided_dfs.append(balanced.where(is_decided))
        pending = balanced.where(~is_decided).withColumns(
            {
                "parts": F.ceil(F.col("parts") * LANDING_SIZE / PART_SIZE),
                "draw": F.xxhash64("draw"),
            }
        )
        max_partitions = ceil(max_partitions * LANDING_SIZE / PART_SIZE)
    return reduce(DataFrame.unionByName, decided_dfs, balanced).withColumns(
        {
            "doc_id": F.col("unit.id"),
            "copies": (F.col("whole") + F.col("chance")).cast("int"),
        }
    )


def _with_targets(
    sources: DataFrame, weight: Column, budget: float, max_repeats: int
) -> DataFrame:
    """Add each source's `target` word count: its weight times a shared scale factor, up to its cap."""
    sources = with_rank(
        sources.select("*", "stratum.source"), F.asc_nulls_last("source"), "source_rank"
    )
    weight = weight.try_cast(_WEIGHT_TYPE)
    sources = sources.withColumns(
        {
            "weight": F.when(weight > 0, weight),
            "cap": F.col("source_size") * max_repeats,
        }
    )
    uncapped_target = F.coalesce(
        F.col("weight") * _solve_words_per_weight(sources, budget), F.lit(0.0)
    )
    return sources.withColumn("target", F.least("cap", uncapped_target)).drop(
        "source", "source_rank", "weight", "cap"
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight that exhaust the budget or bring every source to its cap.

    Each iteration runs one aggregation that reallocates the remaining budget to the uncapped sources. This is
    Newton's method on a concave piecewise-linear function, so a few iterations suffice for any number of sources.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        next_estimate = sources.agg(
            remaining_budget / F.sum(F.when(~is_capped, F.col("weight")))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _balance_partition(part: pa.Table, landing_size: int) -> pa.Table:
    part = part.take(np.lexsort((part["draw"].to_numpy(), -part["size"].to_numpy())))
    probs, sizes, row_counts, random_bits = (
        part[name].to_numpy() for name in ("chance", "size", "rows", "draw")
    )
    probs = run_flight_phase(
        probs, sizes, row_counts, random_bits.view(np.uint64), landing_size
    )
    if part["parts"][0].as_py() == 1:
        mean_size = (
            max(part["source_size"][0].as_py(), 1) / part["source_rows"][0].as_py()
        )
        probs = run_landing_phase(probs, sizes / mean_size, row_counts)
    return part.set_column(
        part.schema.get_field_index("chance"), "chance", pa.array(probs)
    )
