"""Load small settings tables to the driver, subject to a row limit."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.taxonomy import MAX_NODES, Cut, Taxonomy
from throng.toolkit.execution import collect_bounded

MAX_SETTINGS_ROWS = 100_000


def load_edges(edges_df: DataFrame, attributes: Sequence[str]) -> Taxonomy:
    """Load a taxonomy from a table of `attribute`, `node` and `parent_node`, e.g. one derived from a dimension.

    Siblings are ordered by `ordinal` if that column exists, and otherwise by label.
    """
    sort_col = "ordinal" if "ordinal" in edges_df.columns else "node"
    selected_df = edges_df.where(F.col("attribute").isin(list(attributes))).orderBy(
        sort_col, "node"
    )
    rows = collect_bounded(
        selected_df.select("attribute", "node", "parent_node"),
        MAX_NODES,
        "taxonomy nodes",
    )
    return Taxonomy.from_edges(rows).select(attributes)


def load_cuts(
    cut_nodes_df: DataFrame, taxonomy: Taxonomy, names: Sequence[str] | None = None
) -> dict[str, Cut]:
    """Load cuts from a table of `cut_name`, `attribute` and `node`.

    Cuts requested by name must be valid. Without `names`, all cuts are loaded in non-strict mode,
    so that invalid drafts can be evaluated too.
    """
    if names is not None:
        cut_nodes_df = cut_nodes_df.where(F.col("cut_name").isin(list(names)))
    labels_by_cut = defaultdict(list)
    for row in collect_bounded(cut_nodes_df, MAX_SETTINGS_ROWS, "cut nodes"):
        labels_by_cut[row.cut_name].append((row.attribute, row.node))
    if names is None:
        return {
            name: Cut.from_labels(taxonomy, labels_by_cut[name], strict=False)
            for name in sorted(labels_by_cut)
        }
    return {name: Cut.from_labels(taxonomy, labels_by_cut[name]) for name in names}


def load_codebook(codebook_df: DataFrame) -> dict[str, dict[int, str]]:
    """Load `{attribute: {code: label}}`, sorted by code, from a table with those three columns."""
    rows = collect_bounded(
        codebook_df.select("attribute", "code", "label"),
        MAX_SETTINGS_ROWS,
        "codebook rows",
    )
    labels_by_attribute = {}
    for attribute, code, label in sorted(rows):
        labels_by_attribute.setdefault(attribute, {})[code] = label
    return labels_by_attribute
