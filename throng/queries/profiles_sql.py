"""DuckDB reference SQL for the exact profiling queries."""

from throng.datasets.census import LAYOUT
from throng.queries.office_sql import (
    NODES_CTES,
    QID_LIST,
    expand_template,
    build_query,
    trim,
)

# Row IDs are omitted from the frequency table because their values are arbitrary.
UNTAGGED_FREQUENCIES = (
    f"SELECT {QID_LIST}, income, count(*) AS row_count FROM census GROUP BY ALL"
)

MEASURE_K_RAW = build_query(
    f"""groups AS (
        SELECT count(*) AS n FROM census
        WHERE income IS NOT NULL AND {expand_template("# IS NOT NULL", separator=" AND ")}
        GROUP BY {QID_LIST})""",
    """SELECT min(n) AS k, max(n) AS largest_group, count(*) AS group_count,
           count(*) FILTER (WHERE n = 1) AS unique_rows, coalesce(sum(n), 0)::BIGINT AS row_count,
           (SELECT count(*) FROM census) - row_count AS dropped_rows
    FROM groups""",
)


def _column_profile(column: str, is_numeric: bool) -> str:
    numeric_expr = column if is_numeric else "NULL::INT"
    return f"""
    SELECT '{column}' AS column_name, *
    FROM (SELECT count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
                 min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value FROM census)
    LEFT JOIN (SELECT {column}::VARCHAR AS top_value, count(*) AS top_count FROM census WHERE {column} IS NOT NULL
               GROUP BY {column} ORDER BY top_count DESC, {column} LIMIT 1) ON true"""


CENSUS_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile(field.name, field.type == "int") for field in LAYOUT.fields
)

CENSUS_RULE_CHECK = build_query(
    f"""verdicts AS (
        SELECT record_id,
               c.age NOT BETWEEN 17 AND 90 AS age,
               c.fnlwgt NOT BETWEEN 12285 AND 1484705 AS fnlwgt,
               c.education_num NOT BETWEEN 1 AND 16 AS education_num,
               c.capital_gain NOT BETWEEN 0 AND 99999 AS capital_gain,
               c.capital_loss NOT BETWEEN 0 AND 4356 AS capital_loss,
               c.hours_per_week NOT BETWEEN 1 AND 99 AS hours_per_week,
               c.age < 27 AND c.education_num > 12 AS education_for_age,
               code != c.education_num AS education_code,
               {trim("relationship")} || '/' || {trim("sex")} IN ('Wife/Male', 'Husband/Female') AS spouse_sex
        FROM census c LEFT JOIN codebook ON attribute = 'education' AND label = {trim("education")})""",
    """SELECT DISTINCT record_id, rule_name
    FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (record_id)) INTO NAME rule_name VALUE is_broken)
    WHERE is_broken""",
)

UNMATCHED_VALUES = build_query(
    NODES_CTES,
    f"""numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM census),
    answers AS ({expand_template("SELECT row_no, '#' AS attribute, # AS value, income FROM numbered", separator=" UNION ALL ")}),
    faults AS (
        SELECT a.attribute, coalesce({trim("value")}, '') AS value_text,
               CASE WHEN value IS NULL THEN 'missing' WHEN value_text = '' THEN 'blank'
                    WHEN depth = 0 THEN 'root_label' ELSE 'unknown' END AS reason,
               count(*) OVER (PARTITION BY row_no) = 1 AND income IS NOT NULL AS is_sole
        FROM answers a LEFT JOIN nodes n ON n.attribute = a.attribute AND node = {trim("value")}
        WHERE coalesce(depth, 0) = 0)""",
    """SELECT attribute, reason, value_text, count(*) AS row_count, count(*) FILTER (WHERE is_sole) AS sole_fault_rows
    FROM faults GROUP BY ALL""",
)
