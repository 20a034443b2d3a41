"""Validate and profile CSV files landed as a table of `file_name`, `line_no` (1-based) and `line_text`."""

from pyspark.sql import DataFrame

from throng.functions.literals import array_lookup
from throng.functions.text import (
    split_csv_fields,
    is_decimal,
    is_integer,
    unquote_field,
)
from throng.sources.layout import CsvLayout
from throng.toolkit.frames import aggregate, add_pushdown_barrier

# Ordered from narrowest to widest.
_CANDIDATE_TYPES = ("int", "bigint", "double", "string")


def find_invalid_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the lines that make their file invalid, with `reason`, `bad_column` and `field_count`.

    Records are validated against `layout` regardless of their file's header, so no shuffle is needed.
    """
    error_sql = f"IF(line_no = 1, {layout.header_fault('line_text')}, {layout.fault('line_text')})"
    validated_df = add_pushdown_barrier(
        lines_df.selectExpr("*", f"{error_sql} AS fault"), ["fault"]
    )
    return validated_df.where("fault IS NOT NULL").selectExpr(
        "file_name",
        "line_no",
        "fault.*",
        f"size({split_csv_fields('line_text')}) AS field_count",
        "line_text",
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and header field, with the narrowest type that fits all of its values.

    Only records with the same field count as their header are considered. Grouping by field count
    matches them to that header without a join, regardless of file size.
    """
    fields_df = (
        lines_df.where("line_no = 1 OR line_text != ''")
        .selectExpr(
            "file_name",
            "line_no = 1 AS is_header",
            f"{split_csv_fields('line_text')} AS fields",
        )
        .selectExpr("*", "size(fields) AS width")
        .selectExpr(
            "file_name",
            "is_header",
            "width",
            "posexplode_outer(fields) AS (position, field)",
        )
        .selectExpr("*", f"{unquote_field('field')} AS text")
    )
    # No number starts with a character that sorts after '9', so most strings skip the regex checks.
    type_index_sql = f"""CASE
        WHEN is_header OR text = '' THEN NULL
        WHEN text >= ':' THEN 3
        WHEN {is_integer("text")} THEN 0
        WHEN {is_integer("text", "bigint")} THEN 1
        WHEN {is_decimal("text")} THEN 2
        ELSE 3 END"""
    group_keys = ["file_name", "width", "position"]
    type_counts_df = aggregate(
        fields_df,
        [
            *group_keys,
            "IF(is_header, text, NULL) AS name",
            f"{type_index_sql} AS type_no",
        ],
        "count(*) AS n",
    )
    column_stats_df = aggregate(
        type_counts_df,
        group_keys,
        "max(name) AS column_name",
        f"coalesce({array_lookup(_CANDIDATE_TYPES, 'max(type_no)', 'string')}, 'string') AS inferred_type",
        "sum(IF(type_no IS NULL, 0, n)) AS value_count",
        "sum(IF(type_no IS NULL AND name IS NULL, n, 0)) AS null_count",
    )
    return column_stats_df.where("column_name IS NOT NULL").selectExpr(
        "file_name", "position + 1 AS column_no", f"* EXCEPT ({', '.join(group_keys)})"
    )
