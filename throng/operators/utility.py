"""Data utility metrics for cuts. All operators expect complete rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.functions.entropy import impurity_agg
from throng.functions.literals import literal, array_lookup, quoted
from throng.operators.matching import code_columns, label_sql
from throng.operators.microdata import (
    CLASS,
    NODE,
    ROWS,
    Microdata,
    with_baseline_rows,
    aggregate_by_variant,
    variant_name_sql,
)
from throng.taxonomy import Cut
from throng.toolkit.frames import aggregate, create_small_df

TOTAL = "*"


def detail_lost(data: Microdata, cuts: Mapping[str, Cut]) -> DataFrame:
    """Return `mean_loss` per cut and attribute. Loss is 0 for a leaf and 1 for a label covering the whole tree."""
    taxonomy = data.taxonomy
    spans = [len(leaves) - 1 for leaves in taxonomy.leaves]
    losses = create_small_df(
        data.spark,
        (
            (
                name,
                taxonomy.nodes[node].attribute,
                node,
                label,
                spans[label] / max(spans[taxonomy.paths[node][0]], 1),
            )
            for name, cut in cuts.items()
            for node, label in enumerate(cut.image)
        ),
        **{
            "cut_name": "string",
            "attribute": "string",
            NODE: "int",
            "label": "int",
            "loss": "double",
        },
    )
    # The counts have at most one row per taxonomy node, so they are safe to broadcast.
    return aggregate(
        losses.join(F.broadcast(data.value_counts()), NODE, "left"),
        ["cut_name", "attribute"],
        f"try_divide(sum(loss * {ROWS}), sum({ROWS})) AS mean_loss",
        f"size(collect_set(label) FILTER (WHERE {ROWS} > 0)) AS labels_used",
        f"coalesce(sum({ROWS}) FILTER (WHERE label = {NODE}), 0) AS unchanged_rows",
    )


def class_information(data: Microdata, cuts: Mapping[str, Cut]) -> DataFrame:
    """Return each cut's class information gain and the number of rows outside their group's majority class."""
    class_counts = data.grouped_under_each([*cuts.values(), Cut(data.taxonomy)], CLASS)
    groups = class_counts.grouped(
        measures=[f"{impurity_agg(ROWS)} AS impurity", f"max({ROWS}) AS majority"]
    )

    def mean_entropy_sql(condition: str) -> str:
        return f"coalesce(sum(impurity) FILTER (WHERE {condition}) / sum({ROWS}) FILTER (WHERE {condition}), 0)"

    metrics = aggregate_by_variant(
        with_baseline_rows(groups.df, len(cuts)),
        len(cuts),
        f"{mean_entropy_sql('_baseline')} AS entropy",
        f"{mean_entropy_sql('NOT _baseline')} AS group_entropy",
        f"sum(IF(NOT _baseline, {ROWS} - majority, 0)) AS minority_rows",
    )
    return metrics.selectExpr(
        f"{variant_name_sql(list(cuts))} AS cut_name",
        "entropy",
        "group_entropy",
        "entropy - group_entropy AS info_gain",
        "minority_rows",
    )


def estimate_errors(data: Microdata, cut: Cut, attributes: Sequence[str]) -> DataFrame:
    """Compare true and estimated row counts for every combination of the attributes' leaves.

    The estimate uses only the published labels and distributes each row uniformly over their leaves.
    """
    taxonomy = data.taxonomy
    codes = [code_columns(taxonomy)[attribute] for attribute in attributes]
    is_leaf = [not children for children in taxonomy.children]
    mappings = {
        "true": [node if is_leaf[node] else None for node in range(len(taxonomy))],
        "published": cut.image,
    }
    exploded = data.df.selectExpr(
        "*",
        f"explode({literal(mappings, 'map<string, array<int>>')}) AS (_view, _image)",
    )
    counts = aggregate(
        exploded,
        ["_view", *(f"_image[{code}] AS {code}" for code in codes)],
        f"sum({ROWS}) AS {ROWS}",
    )

    # Add a zero-count row at the roots so that leaf combinations with no data still appear in the output.
    roots = [taxonomy.trees[attribute][0] for attribute in attributes]
    schema = {"_view": "string", **dict.fromkeys(codes, "int"), ROWS: "bigint"}
    shares = counts.unionByName(
        create_small_df(data.spark, [("published", *roots, 0)], **schema)
    )
    shares = shares.selectExpr("*", f"double({ROWS}) AS share")
    for code in codes:
        leaves_sql = array_lookup(taxonomy.leaves, code, "array<int>")
        shares = shares.withColumn("share", F.expr(f"share / size({leaves_sql})"))
        shares = shares.withColumn(code, F.expr(f"explode({leaves_sql})"))

    totals = aggregate(
        shares,
        codes,
        f"sum(IF(_view = 'true', {ROWS}, 0)) AS true_rows",
        "sum(IF(_view = 'published', share, 0)) AS estimated_rows",
    )
    return totals.selectExpr(
        *(
            f"{label_sql(taxonomy, code)} AS {quoted(attribute)}"
            for attribute, code in zip(attributes, codes)
        ),
        "true_rows",
        "estimated_rows",
        "round(abs(estimated_rows - true_rows) / greatest(true_rows, 1), 9) AS relative_error",
    )


def released_groups(data: Microdata, cut: Cut, k: int, target_class: str) -> DataFrame:
    """Return groups of at least `k` rows with their labels, `row_count` and `target_class` count (`target_rows`)."""
    target_rows_sql = (
        f"sum(IF({CLASS} = {literal(target_class)}, {ROWS}, 0)) AS target_rows"
    )
    groups = (
        data.under(cut).grouped(measures=[target_rows_sql]).where(f"{ROWS} >= {k:d}")
    )
    return groups.labelled(f"{ROWS} AS row_count", "target_rows")


def crosstab(groups: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Cube the output of `released_groups` by `attributes`, marking rolled-up columns with '*'.

    Totals include only released groups, so suppressed rows cannot be inferred by subtracting cells.
    """
    columns = [quoted(attribute) for attribute in attributes]
    cube_df = groups.cube(*columns).agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(target_rows) / sum(row_count) AS target_share"),
    )
    return cube_df.selectExpr(
        *(f"nvl({name}, '{TOTAL}') AS {name}" for name in columns),
        "row_count",
        "target_share",
    )
