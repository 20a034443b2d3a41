"""Replace values with more general labels. All operators are row-wise and support batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from throng.functions.literals import array_lookup, quoted
from throng.operators.matching import code_columns, encode
from throng.taxonomy import Cut, Taxonomy

GENERALIZED_COLUMN_TEMPLATE = "{attribute}_generalized"


def generalize(
    df: DataFrame, cut: Cut, name_template: str = GENERALIZED_COLUMN_TEMPLATE
) -> DataFrame:
    """Add each quasi-identifier's generalized label under `cut`, or null if the value is unmatched."""
    return _with_labels(df, cut.taxonomy, {name_template: cut.image})


def generalize_to_level(
    df: DataFrame,
    taxonomy: Taxonomy,
    level: int,
    name_template: str = GENERALIZED_COLUMN_TEMPLATE,
) -> DataFrame:
    """Add the ancestor at `level` of each quasi-identifier value, where the root is level 0.

    A value whose path ends before that level maps to the root, never to itself.
    """
    return generalize_to_levels(df, taxonomy, {name_template: level})


def generalize_to_levels(
    df: DataFrame, taxonomy: Taxonomy, levels: dict[str, int]
) -> DataFrame:
    """Apply `generalize_to_level` for several `levels` at once, keyed by output column name template."""
    if any(level < 0 for level in levels.values()):
        raise ValueError("a level cannot be negative")
    node_mappings = {
        name_template: [
            path[level] if level < len(path) else path[0] for path in taxonomy.paths
        ]
        for name_template, level in levels.items()
    }
    return _with_labels(df, taxonomy, node_mappings)


def _with_labels(
    df: DataFrame, taxonomy: Taxonomy, node_mappings: dict[str, Sequence[int]]
) -> DataFrame:
    label_exprs = []
    for name_template, mapping in node_mappings.items():
        labels = [taxonomy.labels[node] for node in mapping]
        for attribute, code in code_columns(taxonomy).items():
            label_exprs.append(
                f"{array_lookup(labels, code, 'string')} AS {quoted(name_template.format(attribute=attribute))}"
            )
    return encode(df, taxonomy).selectExpr(*map(quoted, df.columns), *label_exprs)
