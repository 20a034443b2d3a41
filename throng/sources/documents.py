"""Parse, validate and flatten JSON taxonomy documents.

A document maps each attribute to its root node. A node is an object whose "parent" is its own label
and whose "leaves" are its direct children. Document tables have the columns `taxonomy` (the name)
and `body`. Each document is processed within a single row, so no shuffle is needed.

Documents are parsed with Python's strict JSON parser because Spark's built-in JSON functions ignore
trailing text, reject duplicate keys and are limited to 500 levels of nodes.
"""

import json
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from throng.errors import InvalidTaxonomy, TooLarge
from throng.sources.entries import entry_name_sql
from throng.taxonomy import Taxonomy
from throng.toolkit.execution import collect_bounded

# Pickle the parser by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Size limit for collecting a document as a `Taxonomy`. It does not apply to flattening or validation.
MAX_DOCUMENT_BYTES = 64 * 1024 * 1024

_NODE_SCHEMA = """struct<attribute: string, node: string, parent_node: string, ordinal: int, depth: int, is_leaf: boolean,
                  path: array<string>, position: array<int>>"""


class _ParsedDocument(NamedTuple):
    """The result of parsing one document.

    `nodes` are in document order and follow `_NODE_SCHEMA`. `nodes` and `duplicate_labels` are None
    unless the document has the expected structure.
    """

    status: str
    nodes: list[tuple] | None = None
    duplicate_labels: int | None = None


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each JSON file as one row, named after its entry in `path` without the `.json` suffix."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    name_sql = entry_name_sql(spark, path, "_metadata.file_path")
    return files_df.selectExpr(
        rf"regexp_replace({name_sql}, r'\.json\z', '') AS taxonomy", "value AS body"
    )


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document with its status and, if it has the expected structure, tree statistics.

    The status is 'bad_json', 'bad_shape', 'duplicate_label', 'valid', or 'too_deep' when thousands of
    nesting levels exceed the parser's recursion limit. For duplicate keys, the last value is used.
    """
    return _parse_documents(documents).selectExpr(
        "taxonomy",
        "status",
        "array_size(filter(nodes, n -> n.depth = 0)) AS tree_count",
        "array_size(nodes) AS node_count",
        "array_size(filter(nodes, n -> n.is_leaf)) AS leaf_count",
        "array_max(nodes.depth) AS max_depth",
        "duplicate_labels",
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Return one row per node of each valid document. Invalid documents are skipped.

    `path` holds the labels from the root down to the node. `position` holds the sibling ordinals
    along that path, so sorting a tree by it gives document order.
    """
    return _parse_documents(documents).selectExpr(
        "taxonomy", "inline(IF(status = 'valid', nodes, NULL))"
    )


def load_taxonomies(documents: DataFrame, names: Sequence[str]) -> dict[str, Taxonomy]:
    """Load the named taxonomies with their trees sorted by attribute, skipping missing or invalid documents."""
    return {
        name: _build_taxonomy(doc)
        for name, doc in _collect_documents(documents, names).items()
        if doc.status == "valid"
    }


def load_taxonomy(
    documents: DataFrame, name: str, attributes: Sequence[str]
) -> Taxonomy:
    """Load the trees for `attributes` from the document `name`, which must exist and be valid."""
    document = _collect_documents(documents, [name]).get(
        name, _ParsedDocument("missing")
    )
    if document.status != "valid":
        raise InvalidTaxonomy(f"taxonomy {name!r} is unusable: {document.status}")
    return _build_taxonomy(document).select(attributes)


def read_taxonomy(
    spark: SparkSession, path: str, attributes: Sequence[str]
) -> Taxonomy:
    """Read the trees for `attributes` from a single JSON file."""
    return load_taxonomy(
        read_documents(spark, path).withColumn("taxonomy", F.lit(path)),
        path,
        attributes,
    )


def _parse_documents(documents: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(
        f"status string, nodes array<{_NODE_SCHEMA}>, duplicate_labels int"
    )
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parse_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(map(_parse_document, bodies.to_pylist()), arrow_type)

    return documents.select("taxonomy", parse_udf("body").alias("parsed")).select(
        "taxonomy", "parsed.*"
    )


def _collect_documents(
    documents: DataFrame, names: Sequence[str]
) -> dict[str, _ParsedDocument]:
    selected_df = documents.where(F.col("taxonomy").isin(list(names))).selectExpr(
        "taxonomy",
        f"octet_length(body) > {MAX_DOCUMENT_BYTES} AS is_large",
        "IF(is_large, NULL, body) AS body",
    )
    rows = collect_bounded(selected_df, len(names), "taxonomy documents")
    if oversized := [row.taxonomy for row in rows if row.is_large]:
        raise TooLarge(
            f"the documents {oversized} have more than {MAX_DOCUMENT_BYTES} bytes"
        )
    return {row.taxonomy: _parse_document(row.body) for row in rows}


def _build_taxonomy(document: _ParsedDocument) -> Taxonomy:
    return Taxonomy.from_edges(
        node[:3] for node in sorted(document.nodes, key=lambda node: node[0])
    )


def _parse_document(body: str | None) -> _ParsedDocument:
    try:
        # Numbers are unused, so parse integers as floats to avoid the integer length limit.
        # Parsing constants with `int` rejects NaN and Infinity, which are not valid JSON.
        nodes = list(
            _iter_nodes(json.loads(body or "", parse_int=float, parse_constant=int))
        )
    except RecursionError:
        return _ParsedDocument("too_deep")
    except (TypeError, UnicodeError):
        return _ParsedDocument("bad_shape")
    except ValueError:
        return _ParsedDocument("bad_json")
    duplicate_count = sum(
        count > 1 for count in Counter(node[:2] for node in nodes).values()
    )
    return _ParsedDocument(
        "duplicate_label" if duplicate_count else "valid", nodes, duplicate_count
    )


def _iter_nodes(trees: object) -> Iterator[tuple]:
    """Yield nodes in document order.

    Raises TypeError for a malformed node, and UnicodeError for a name with an unpaired surrogate.
    """
    if not isinstance(trees, dict) or not trees:
        raise TypeError("no trees")
    stack = [(attribute, root, [], []) for attribute, root in reversed(trees.items())]
    while stack:
        match stack.pop():
            case (
                attribute,
                {"parent": str(label), "leaves": list(children)},
                ancestors,
                position,
            ):
                (attribute + label).encode()
                parent, ordinal = (
                    (ancestors[-1], position[-1]) if ancestors else (None, 0)
                )
                path = [*ancestors, label]
                yield attribute, label, parent, ordinal, len(
                    ancestors
                ), not children, path, position
                stack += reversed(
                    [
                        (attribute, child, path, [*position, i])
                        for i, child in enumerate(children)
                    ]
                )
            case _:
                raise TypeError("not a node")
