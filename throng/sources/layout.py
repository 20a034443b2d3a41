"""The expected layout of an input CSV file."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from throng.functions.literals import literal, quoted
from throng.functions.text import (
    split_csv_fields,
    parse_csv_value,
    is_integer,
    unquote_field,
)

# Fast-path patterns for valid fields: integers too short to overflow, and strings without stray quotes.
_PLAIN_FIELD_PATTERNS = {"int": "[0-9]{0,9}+", "string": '(?:[^,"]*|"[^"]*")'}


class Field(NamedTuple):
    header: str
    type: Literal["int", "string"]

    @property
    def name(self) -> str:
        """The table column name: the header with hyphens replaced by underscores."""
        return self.header.replace("-", "_")


@dataclass(frozen=True)
class CsvLayout:
    """The schema of a CSV file with a header line followed by one record per line."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def header(self) -> str:
        return ",".join(field.header for field in self.fields)

    @property
    def file_schema(self) -> str:
        return ", ".join(
            f"{quoted(field.header)} {field.type}" for field in self.fields
        )

    def to_file_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"{quoted(field.name)} AS {quoted(field.header)}"
                for field in self.fields
            )
        )

    def from_file_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"{quoted(field.header)} AS {quoted(field.name)}"
                for field in self.fields
            )
        )

    def with_header(self, header: str) -> CsvLayout:
        """Return a layout with the same field types and order, using the names in `header`."""
        names = header.split(",")
        if len(names) != len(self.fields):
            raise ValueError(
                f"the header must name {len(self.fields)} fields, not {len(names)}"
            )
        return CsvLayout(
            tuple(
                field._replace(header=name) for field, name in zip(self.fields, names)
            )
        )

    def values(self, fields_sql: str) -> list[str]:
        """Return SQL expressions that parse a valid record's field array into typed columns."""
        return [
            f"try_cast({parse_csv_value(f'get({fields_sql}, {position})')} AS {field.type}) AS {quoted(field.name)}"
            for position, field in enumerate(self.fields)
        ]

    def fault(self, line: str) -> str:
        """Return SQL for a record's validation error: a struct of `reason` and `bad_column`, or null if valid.

        A single regex accepts nearly all lines, so only those that fail it are split into fields.
        """
        fast_path_pattern = ",".join(
            _PLAIN_FIELD_PATTERNS[field.type] for field in self.fields
        )
        int_headers = literal(
            [field.header if field.type == "int" else None for field in self.fields],
            "array<string>",
        )
        unquoted_fields = (
            f"transform({split_csv_fields(line)}, field -> {unquote_field('field')})"
        )
        int_errors = f"""zip_with({int_headers}, {unquoted_fields}, (header, text) ->
            IF(header IS NULL OR text = '' OR {is_integer("text")}, NULL, {_error_struct_sql("bad_integer", "header")}))"""
        return rf"""CASE
            WHEN {line} = '' OR {line} RLIKE r'\A{fast_path_pattern}\z' THEN NULL
            WHEN size({split_csv_fields(line)}) < {len(self.fields)} THEN {_error_struct_sql("too_few_fields")}
            WHEN size({split_csv_fields(line)}) > {len(self.fields)} THEN {_error_struct_sql("too_many_fields")}
            ELSE get(array_compact({int_errors}), 0) END"""

    def header_fault(self, line: str) -> str:
        """Return SQL for a header line's validation error, in the same format as `fault`."""
        return f"IF({line} = {literal(self.header)}, NULL, {_error_struct_sql('bad_header')})"


def _error_struct_sql(reason: str, column: str = "string(NULL)") -> str:
    return f"named_struct('reason', '{reason}', 'bad_column', {column})"
