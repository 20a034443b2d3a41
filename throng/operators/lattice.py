"""Measure k across a generalization lattice: every combination of a few candidate cuts per column."""

from collections.abc import Mapping, Sequence
from itertools import compress, product
from math import prod

from pyspark.sql import DataFrame

from throng.functions.literals import literal, array_lookup, quoted
from throng.operators.matching import code_columns
from throng.operators.microdata import (
    ROWS,
    VARIANT,
    Microdata,
    aggregate_by_variant,
    variant_name_sql,
)
from throng.taxonomy import Cut, Taxonomy
from throng.toolkit.frames import aggregate, get_shuffle_partitions

MAX_FAN_OUT = 16


def k_by_subset(data: Microdata) -> DataFrame:
    """Measure k-anonymity of ungeneralized values for every non-empty subset of the quasi-identifiers."""
    attributes = data.taxonomy.attributes
    root_and_finest_cuts = [Cut(data.taxonomy), Cut.finest(data.taxonomy)]
    subsets = [
        list(compress(attributes, mask))
        for mask in product((0, 1), repeat=len(attributes))
    ]
    return (
        _measure_lattice(data, dict.fromkeys(attributes, root_and_finest_cuts))
        .where(f"{VARIANT} > 0")
        .selectExpr(
            f"{variant_name_sql([','.join(subset) for subset in subsets])} AS column_set",
            f"bit_count({VARIANT}) AS column_count",
            "k",
            "group_count",
            "unique_rows",
        )
    )


def k_by_depths(
    data: Microdata, attributes: Sequence[str], max_depth: int, k: int
) -> DataFrame:
    """Measure k-anonymity for every combination of uniform depths for `attributes`; others stay at their roots.

    `is_finest` marks the k-anonymous combinations in which no column can be specialized further.
    """
    depths = range(max_depth + 1)
    points = list(product(depths, repeat=len(attributes)))
    cuts = [Cut.at_depth(data.taxonomy, depth) for depth in depths]
    metrics = _measure_lattice(data, dict.fromkeys(attributes, cuts))

    # k never increases with depth, so each point's result only needs to propagate to its direct generalizations.
    strides = [len(depths) ** position for position in reversed(range(len(attributes)))]
    self_and_parents = [
        [index, *(index - stride for stride in compress(strides, point))]
        for index, point in enumerate(points)
    ]
    point_metrics = aggregate(
        metrics.selectExpr(
            "*",
            f"explode({array_lookup(self_and_parents, VARIANT, 'array<int>')}) AS point",
        ),
        ["point"],
        f"max(k) FILTER (WHERE point = {VARIANT}) AS k",
        f"max(group_count) FILTER (WHERE point = {VARIANT}) AS group_count",
        f"count_if(k >= {k:d}) AS safe_reports",
    )
    depth_exprs = (
        f"{array_lookup(attribute_depths, 'point')} AS {quoted(f'{attribute}_depth')}"
        for attribute, attribute_depths in zip(attributes, zip(*points))
    )
    return point_metrics.selectExpr(
        *depth_exprs,
        "k",
        "group_count",
        "safe_reports > 0 AS is_safe",
        "safe_reports = 1 AS is_finest",
    )


def _measure_lattice(
    data: Microdata, candidate_cuts: Mapping[str, Sequence[Cut]]
) -> DataFrame:
    """Compute `k`, `group_count` and `unique_rows` per `VARIANT`, a combination's index in `itertools.product` order.

    A cube would replicate every row once per combination and shuffle all the groups. Instead, columns
    fan out in small batches, so coarser groups are rolled up from finer ones. Each stage first repartitions
    by the columns outside its batch, which keeps the replicated rows, and the largest tables, out of the shuffle.
    """
    taxonomy = data.taxonomy
    columns = code_columns(data.taxonomy)
    required_splits = [
        node
        for name, cuts in candidate_cuts.items()
        for cut in cuts
        for node in cut.splits & {*taxonomy.trees[name]}
    ]
    keys = [columns[name] for name in candidate_cuts]
    groups = aggregate(
        data.under(Cut(taxonomy).split(*required_splits)).df,
        keys,
        f"sum({ROWS}) AS {ROWS}",
    )

    variant_sql = "0"
    for batch_index, batch in enumerate(_batch_columns(candidate_cuts)):
        fan_out = prod(map(len, batch.values()))
        keys = [key for key in keys if key not in map(columns.get, batch)]
        partitioned = groups.repartition(get_shuffle_partitions(data.spark), *keys)
        exploded = partitioned.selectExpr(
            "*", f"explode({literal(list(range(fan_out)), 'array<int>')}) AS choice"
        )
        batch_key_sql = f"{_batch_key(taxonomy, batch)} AS bundle{batch_index}"
        groups = aggregate(exploded, [*keys, batch_key_sql], f"sum({ROWS}) AS {ROWS}")
        keys.append(f"bundle{batch_index}")
        variant_sql = f"({variant_sql}) * {fan_out} + bundle{batch_index} % {fan_out}"

    return aggregate_by_variant(
        groups.selectExpr(f"int({variant_sql}) AS {VARIANT}", ROWS),
        prod(map(len, candidate_cuts.values())),
        f"min({ROWS}) AS k",
        f"count({ROWS}) AS group_count",
        f"count_if({ROWS} = 1) AS unique_rows",
    )


def _batch_columns(
    candidate_cuts: Mapping[str, Sequence[Cut]],
) -> list[dict[str, Sequence[Cut]]]:
    """Split the columns into batches that have at most `MAX_FAN_OUT` combinations and fit in one 64-bit key."""
    batches = []
    for name, cuts in candidate_cuts.items():
        if (
            not batches
            or prod(
                max(len(column_cuts), 2)
                for column_cuts in (*batches[-1].values(), cuts)
            )
            > MAX_FAN_OUT
        ):
            batches.append({})
        batches[-1][name] = cuts
    return batches


def _batch_key(taxonomy: Taxonomy, batch: Mapping[str, Sequence[Cut]]) -> str:
    """Return SQL for a mixed-radix key: the lowest digit is `choice`, and the others are its generalized nodes."""
    combinations = list(product(*batch.values()))
    terms, multiplier = ["choice"], len(combinations)
    for position, name in enumerate(batch):
        tree = taxonomy.trees[name]
        digits = [
            [
                (cuts[position].image[node] - tree[0]) * multiplier
                for cuts in combinations
            ]
            for node in tree
        ]
        terms.append(
            f"{array_lookup(digits, f'{code_columns(taxonomy)[name]} - {tree[0]}', 'array<bigint>')}[choice]"
        )
        multiplier *= len(tree)
    return " + ".join(terms)
