"""Match values to taxonomy nodes.

A value matches if, once trimmed, it equals a non-root label of its tree. Matching is sensitive to
case and Unicode normalization form, and includes the labels of internal nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.functions.codegen import force_codegen_split
from throng.functions.literals import literal, array_lookup, quoted
from throng.functions.text import trim_padding
from throng.taxonomy import Taxonomy
from throng.toolkit.frames import add_pushdown_barrier, create_small_df

# Lookups in a map literal are linear scans; beyond this many labels a hash join is faster.
MAX_INLINE_LABELS = 256


def code_columns(taxonomy: Taxonomy) -> dict[str, str]:
    """Map each attribute to the name of its node code column."""
    return {
        attribute: f"_code{position}"
        for position, attribute in enumerate(taxonomy.attributes)
    }


def encode(df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add the matching node code for each quasi-identifier, or null if unmatched. Requires no shuffle."""
    columns, lookup_exprs = code_columns(taxonomy), []
    for attribute, column in columns.items():
        codes_by_label = _matchable_labels(taxonomy, attribute)
        value_sql = quoted(attribute)
        if len(codes_by_label) <= MAX_INLINE_LABELS:
            lookup_exprs.append(
                f"{_node_code_sql(value_sql, codes_by_label)} AS {column}"
            )
        else:
            lookup_df = create_small_df(
                df.sparkSession,
                codes_by_label.items(),
                **{"_label": "string", column: "int"},
            )
            df = df.join(
                F.broadcast(lookup_df),
                F.expr(f"_label = {trim_padding(value_sql)}"),
                "left",
            ).drop("_label")
    return add_pushdown_barrier(
        df.selectExpr("*", *lookup_exprs), list(columns.values())
    )


def label_sql(taxonomy: Taxonomy, code: str) -> str:
    """Return SQL that looks up the label of a node code."""
    return array_lookup(taxonomy.labels, code, "string")


def node_name_exprs(taxonomy: Taxonomy, code: str) -> list[str]:
    """Return SQL expressions that decode a node code into the columns `attribute` and `node`."""
    attribute = array_lookup(
        (node.attribute for node in taxonomy.nodes), code, "string"
    )
    return [f"{attribute} AS attribute", f"{label_sql(taxonomy, code)} AS node"]


def _node_code_sql(value_sql: str, codes_by_label: dict[str, int]) -> str:
    map_sql = literal(codes_by_label, "map<string, int>")
    # Try the raw value first: few values are padded, and trimming costs more than a lookup.
    return force_codegen_split(
        f"coalesce({map_sql}[string({value_sql})], {map_sql}[{trim_padding(value_sql)}])"
    )


def _matchable_labels(taxonomy: Taxonomy, attribute: str) -> dict[str, int]:
    """Map non-root labels to node codes, skipping padded labels because no trimmed value can match them."""
    codes_by_label = {
        taxonomy.labels[code]: code for code in taxonomy.trees[attribute][1:]
    }
    return {
        label: code
        for label, code in codes_by_label.items()
        if not label or min(label[0], label[-1]) > " "
    }
