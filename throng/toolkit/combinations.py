"""Composite keys that pack several columns into one, for shuffles that only pass them through or group by all of them.

Spark stores an offset, a length and padding for each string in a row. For short strings, this overhead exceeds the
data and compresses poorly. Concatenating them into one string roughly halves their size in shuffles and sorts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from throng.functions.literals import quoted

COMPOSITE_KEY_COLUMN = "_combination"

# Using the lowest code points as separator and escape preserves the columns' sort order. Nulls encode as empty parts.
_SEPARATOR = r"'\u0000'"
_ESCAPED_SEPARATOR = r"'\u0001\u0001'"
_ESCAPE = r"'\u0001'"
_ESCAPED_ESCAPE = r"'\u0001\u0002'"
_EMPTY_STRING_MARKER = _ESCAPE


@dataclass(frozen=True)
class CompositeKey:
    """A non-null key with the same equality and sort order as a struct of `columns`.

    The key is an encoded string if all columns are plain strings, and the struct itself otherwise.
    """

    columns: tuple[str, ...]
    is_text: bool

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> CompositeKey:
        key_schema = df.selectExpr(*map(quoted, columns)).schema
        return cls(
            tuple(columns), all(field.dataType == StringType() for field in key_schema)
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Replace the key columns with a single `COMPOSITE_KEY_COLUMN`."""
        columns_sql = ", ".join(map(quoted, self.columns))
        encoded_parts = ", ".join(
            _encode_key_part(quoted(name)) for name in self.columns
        )
        key_expr = (
            f"concat_ws({_SEPARATOR}, {encoded_parts})"
            if self.is_text
            else f"struct({columns_sql})"
        )
        return df.selectExpr(
            f"* EXCEPT ({columns_sql})", f"{key_expr} AS {COMPOSITE_KEY_COLUMN}"
        )

    def separate(self, df: DataFrame) -> DataFrame:
        """Reverse `combine`, restoring the key columns byte for byte at the end of the schema."""
        other_columns = f"* EXCEPT ({COMPOSITE_KEY_COLUMN})"
        if not self.is_text:
            return df.selectExpr(other_columns, f"{COMPOSITE_KEY_COLUMN}.*")
        split_df = df.selectExpr(
            other_columns, f"{_split_key_sql(len(self.columns))} AS _parts"
        )
        decoded_columns = (
            f"{_decode_key_part(f'_parts[{i}]')} AS {quoted(name)}"
            for i, name in enumerate(self.columns)
        )
        return split_df.selectExpr("* EXCEPT (_parts)", *decoded_columns)


def _encode_key_part(expr: str) -> str:
    escaped = f"replace(replace({expr}, {_ESCAPE}, {_ESCAPED_ESCAPE}), {_SEPARATOR}, {_ESCAPED_SEPARATOR})"
    return f"CASE WHEN {expr} IS NULL THEN '' WHEN octet_length({expr}) = 0 THEN {_EMPTY_STRING_MARKER} ELSE {escaped} END"


def _decode_key_part(part: str) -> str:
    unescaped = f"replace(replace({part}, {_ESCAPED_SEPARATOR}, {_SEPARATOR}), {_ESCAPED_ESCAPE}, {_ESCAPE})"
    return f"""CASE WHEN NOT contains({part}, {_ESCAPE}) THEN nullif({part}, '')
                    WHEN {part} = {_EMPTY_STRING_MARKER} THEN ''
                    ELSE {unescaped} END"""


def _split_key_sql(num_parts: int) -> str:
    """Build SQL that splits the composite key into an array of encoded parts.

    `split` is much faster but replaces invalid UTF-8 bytes, so such keys fall back to `substring_index`.
    """
    prefixes = (
        f"substring_index({COMPOSITE_KEY_COLUMN}, {_SEPARATOR}, {i + 1})"
        for i in range(num_parts)
    )
    fallback_parts = ", ".join(
        f"substring_index({prefix}, {_SEPARATOR}, -1)" for prefix in prefixes
    )
    return f"IF(is_valid_utf8({COMPOSITE_KEY_COLUMN}), split({COMPOSITE_KEY_COLUMN}, {_SEPARATOR}), array({fallback_parts}))"
