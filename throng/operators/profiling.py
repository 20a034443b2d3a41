"""Exact column profiling, for choosing quasi-identifiers and cleaning values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from throng.functions.literals import literal, array_lookup, quoted
from throng.functions.text import trim_padding
from throng.operators.microdata import CLASS, ROWS, Microdata
from throng.toolkit.frames import aggregate


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count, distinct count, min and max (integers only), and most frequent value.

    Ties for `top_value` go to the value that sorts first. All columns are profiled in a single scan.
    """

    def value_struct_sql(name: str) -> str:
        if isinstance(df.schema[name].dataType, IntegralType):
            return f"struct({quoted(name)} AS number, string(NULL) AS text)"
        return f"struct(int(NULL) AS number, string({quoted(name)}) AS text)"

    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(map(value_struct_sql, columns))})) AS (position, cell)"
    )
    counts = aggregate(
        unpivoted, ["position", "cell.number", "cell.text"], "count(*) AS n"
    )
    not_null_sql = "number IS NOT NULL OR text IS NOT NULL"
    profiles = aggregate(
        counts,
        ["position"],
        f"sum(IF({not_null_sql}, 0, n)) AS null_count",
        f"count_if({not_null_sql}) AS distinct_count",
        "min(number) AS min_value",
        "max(number) AS max_value",
        f"min(struct(-n AS rank, number, text)) FILTER (WHERE {not_null_sql}) AS top",
    )
    column_names = df.sparkSession.sql(
        f"SELECT posexplode({literal(list(columns), 'array<string>')}) AS (position, name)"
    )
    return column_names.join(profiles, "position", "left").selectExpr(
        "name AS column_name",
        "nvl(null_count, 0) AS null_count",
        "nvl(distinct_count, 0) AS distinct_count",
        "min_value",
        "max_value",
        "nvl(top.text, string(top.number)) AS top_value",
        "-top.rank AS top_count",
    )


def unmatched_values(data: Microdata) -> DataFrame:
    """Count the trimmed values that match no node, with a `reason` for each. `data` must be ungrouped.

    `sole_fault_rows` counts the rows that would be complete if only that value were corrected.
    """
    taxonomy = data.taxonomy
    error_count_sql = " + ".join(
        f"int({column} IS NULL)" for column in (*data.codes, CLASS)
    )
    stack_args = ", ".join(
        f"{tree_index}, {code}, string({quoted(attribute)})"
        for tree_index, (attribute, code) in enumerate(
            zip(taxonomy.attributes, data.codes)
        )
    )
    unmatched = (
        data.incomplete()
        .df.selectExpr(
            ROWS,
            f"{error_count_sql} AS faults",
            f"stack({len(data.codes)}, {stack_args}) AS (tree, code, value)",
        )
        .where("code IS NULL")
    )
    counts = aggregate(
        unmatched,
        ["tree", f"{trim_padding('value')} AS value"],
        f"sum({ROWS}) AS row_count",
        f"sum(IF(faults = 1, {ROWS}, 0)) AS sole_fault_rows",
    )
    root_label_sql = array_lookup(
        (taxonomy.labels[root] for root in taxonomy.roots), "tree", "string"
    )
    return counts.selectExpr(
        f"{array_lookup(taxonomy.attributes, 'tree', 'string')} AS attribute",
        f"""CASE WHEN value IS NULL THEN 'missing'
                 WHEN value = '' THEN 'blank'
                 WHEN value = {root_label_sql} THEN 'root_label'
                 ELSE 'unknown' END AS reason""",
        "nvl(value, '') AS value_text",
        "row_count",
        "sole_fault_rows",
    )
