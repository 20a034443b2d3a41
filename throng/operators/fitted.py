"""Generate synthetic rows that preserve a table's skew and each column's class-conditional distribution."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.functions.codegen import force_codegen_split
from throng.functions.draws import random_bits, uniform
from throng.functions.literals import quoted
from throng.operators.microdata import CLASS, NODE, ROWS, Microdata
from throng.operators.synthesis import ROW_NO, generate
from throng.toolkit.frames import aggregate, add_running_totals
from throng.toolkit.joins import SizedTable, join_lookup


def generate_fitted(
    data: Microdata, sensitive: str, factor: int, seed: int
) -> DataFrame:
    """Generate `factor` times as many rows as the complete rows in `data`, numbered by `row_no` from 0.

    Each row samples its class first, then each quasi-identifier independently given that class, so
    records are never copied whole. Values are chosen by inverse transform sampling: each value maps
    to a contiguous range of integers, one per source row, and an integer is drawn uniformly.
    """
    models = SizedTable.of(
        _fit_class_models(data),
        "count(*) AS classes",
        "nvl(sum(class_rows), 0) AS total",
    )
    num_classes = models.figures["classes"]
    total_rows = models.figures["total"]

    def random_index_sql(column: str, size: int | str) -> str:
        return uniform(random_bits(seed, column, ROW_NO), 0, f"{size} - 1")

    # Bin the range join with as many bins as classes, so a bin overlaps at most two classes on average.
    bin_size = max(ceil(total_rows / max(num_classes, 1)), 1)
    binned_models = _with_cumulative_offsets(models.df, num_classes).selectExpr(
        "*",
        f"explode(sequence(first DIV {bin_size}, (first + class_rows - 1) DIV {bin_size})) AS book",
    )
    samples = generate(data.spark, factor * total_rows, {}, seed)
    samples = samples.selectExpr(
        ROW_NO,
        f"{random_index_sql(sensitive, max(total_rows, 1))} AS ticket",
        f"ticket DIV {bin_size} AS book",
    )
    samples = join_lookup(samples, binned_models, ["book"], "inner").where(
        "ticket BETWEEN first AND first + class_rows - 1"
    )

    # A class's offsets are cumulative across trees, and each tree spans `class_rows` of them.
    trees = dict(zip(data.codes, data.taxonomy.trees.values()))
    draw_exprs = (
        f"{tree_index} * class_rows + {random_index_sql(attribute, 'class_rows')} AS {code}_ticket"
        for tree_index, (code, attribute) in enumerate(
            zip(trees, data.taxonomy.attributes)
        )
    )
    samples = samples.selectExpr(
        "*", *(f"{tree[0]} AS {code}" for code, tree in trees.items()), *draw_exprs
    )
    samples = _binary_search(
        samples, "starts", {code: len(tree) for code, tree in trees.items()}
    )
    return data.with_df(samples).labelled(
        f"{CLASS} AS {quoted(sensitive)}", leading=[ROW_NO]
    )


def _fit_class_models(data: Microdata) -> DataFrame:
    """Return one row per class, with its row count and the cumulative start offset of each node."""
    counts = aggregate(
        data.value_counts(CLASS),
        [CLASS],
        f"map_from_entries(collect_list(struct({NODE}, {ROWS}))) AS counts",
        f"sum({ROWS}) div {len(data.codes)} AS class_rows",
    )
    offsets_sql = f"""aggregate(sequence(0, {len(data.taxonomy) - 1}), array(0L),
        (starts, node) -> array_append(starts, starts[node] + coalesce(counts[node], 0)))"""
    return counts.selectExpr(CLASS, "class_rows", f"{offsets_sql} AS starts")


def _with_cumulative_offsets(models: DataFrame, num_classes: int) -> DataFrame:
    """Add each class's start offset as `first`. Classes are ordered by hash, then by value on collisions."""
    hashed = models.selectExpr("*", f"hash({CLASS}) AS place")
    hash_counts = aggregate(hashed, ["place"], "sum(class_rows) AS n").selectExpr(
        "*", "true AS everyone"
    )
    hash_offsets = add_running_totals(
        hash_counts, ["everyone"], "place", ["n"], num_classes
    ).selectExpr("place", "n_so_far - n AS before")
    offset_sql = f"before + sum(class_rows) OVER (PARTITION BY place ORDER BY {CLASS}) - class_rows"
    return hashed.join(hash_offsets, "place").selectExpr(
        *models.columns, f"{offset_sql} AS first"
    )


def _binary_search(
    df: DataFrame, offsets_column: str, range_sizes: Mapping[str, int]
) -> DataFrame:
    """Advance each index column `x`, within its range, to the last offset that is at most `x_ticket`.

    The search is unrolled so that it stays within Spark's generated code.
    """
    for bit in reversed(range(max(range_sizes.values()).bit_length())):
        step = 1 << bit
        updates = {
            index: F.expr(
                force_codegen_split(
                    f"{index} + IF(get({offsets_column}, {index} + {step}) <= {index}_ticket, {step}, 0)"
                )
            )
            for index, size in range_sizes.items()
            if size > step
        }
        df = df.withColumns(updates)
    return df
