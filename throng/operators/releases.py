"""Build release tables from aggregated group counts."""

from pyspark.sql import DataFrame

from throng.functions.literals import array_lookup, quoted
from throng.operators.matching import node_name_exprs
from throng.operators.microdata import CLASS, NODE, ROWS, Microdata
from throng.taxonomy import Cut
from throng.toolkit.frames import aggregate, repeat_rows, create_small_df


def expand_release_rows(
    class_counts: Microdata, sensitive_col: str, estimated_rows: int
) -> DataFrame:
    """Expand `class_counts` into about `estimated_rows` rows, each with its keys, labels and sensitive value.

    Rebuilding rows from their counts avoids a second scan of the source. It also discards the source
    row order, which could be used to link a released row to its original record.
    """
    expanded = class_counts.with_df(repeat_rows(class_counts.df, ROWS, estimated_rows))
    return expanded.labelled(
        f"{CLASS} AS {quoted(sensitive_col)}", leading=class_counts.keys
    )


def cut_support(data: Microdata, cut: Cut) -> DataFrame:
    """Return the `row_count` for each `attribute` and `node` in the cut, including empty nodes."""
    zero_counts = create_small_df(
        data.spark, ((node, 0) for node in cut.nodes), **{NODE: "int", ROWS: "bigint"}
    )
    labels = [None if node in cut.splits else node for node in cut.image]
    counts = (
        data.value_counts()
        .unionByName(zero_counts)
        .selectExpr(f"{array_lookup(labels, NODE)} AS _label", ROWS)
    )
    support = aggregate(
        counts.where("_label IS NOT NULL"), ["_label"], f"sum({ROWS}) AS row_count"
    )
    return support.selectExpr(*node_name_exprs(cut.taxonomy, "_label"), "row_count")
