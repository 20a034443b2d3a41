"""DuckDB reference SQL for the CSV queries."""

from throng.datasets.census import LAYOUT
from throng.queries.office_sql import build_query

_FIELDS_CTES = """
    lines AS (
        SELECT *, list_transform(regexp_extract_all(',' || line_text, ',((?:"[^"]*"|[^,"])*)', 1),
                                 lambda field: trim(field, '"')) AS fields
        FROM census_lines)"""

_INTEGER_POSITIONS = [
    position
    for position, field in enumerate(LAYOUT.fields, start=1)
    if field.type == "int"
]


def _is_valid_integer(expr: str, data_type: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS {data_type}) IS NOT NULL)"


VALIDATED_LINES_CTES = f"""{_FIELDS_CTES},
    judged AS (
        SELECT *,
               list_filter({_INTEGER_POSITIONS}, lambda i: fields[i] != '' AND NOT {_is_valid_integer("fields[i]", "INT")})[1]
                   AS bad_position,
               CASE WHEN line_no = 1 THEN if(line_text = '{LAYOUT.header}', NULL, 'bad_header')
                    WHEN line_text = '' THEN NULL
                    WHEN len(fields) < 15 THEN 'too_few_fields'
                    WHEN len(fields) > 15 THEN 'too_many_fields'
                    WHEN bad_position IS NOT NULL THEN 'bad_integer' END AS reason
        FROM lines)"""

CSV_QUARANTINE = build_query(
    VALIDATED_LINES_CTES,
    f"""SELECT file_name, line_no, reason,
           CASE WHEN reason = 'bad_integer' THEN split('{LAYOUT.header}', ',')[bad_position] END AS bad_column,
           len(fields)::INT AS field_count, line_text
    FROM judged WHERE reason IS NOT NULL""",
)

CSV_SCHEMA_INFERENCE = build_query(
    _FIELDS_CTES,
    """cells AS (
        SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
               unnest(fields) AS text
        FROM lines WHERE line_no = 1 OR line_text != ''),
    records AS (SELECT *, nullif(text, '') AS value FROM cells WHERE line_no > 1)""",
    rf"""SELECT file_name, column_no, h.text AS column_name,
           CASE WHEN count(value) = 0 THEN 'string'
                WHEN bool_and(value IS NULL OR {_is_valid_integer("value", "INT")}) THEN 'int'
                WHEN bool_and(value IS NULL OR {_is_valid_integer("value", "BIGINT")}) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(value) AS value_count, count(r.text) - count(value) AS null_count
    FROM (FROM cells WHERE line_no = 1) h LEFT JOIN records r USING (file_name, width, column_no)
    GROUP BY ALL""",
)

CSV_EXPORT = "SELECT {} FROM census".format(
    ", ".join(
        f.name if f.type == "int" else f"nullif({f.name}, '') AS {f.name}"
        for f in LAYOUT.fields
    )
)
