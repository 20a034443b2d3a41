"""Helpers for safely embedding identifiers and literals in SQL strings."""

import json
from collections.abc import Iterable
from typing import Any

_ESCAPES = {ord(char): f"\\u{ord(char):04x}" for char in "'$"}


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, hyphens or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any, data_type: str = "string") -> str:
    """Build a literal of any type, which Catalyst constant-folds at planning time.

    Labels must not be interpreted as SQL. Values are serialized as JSON, escaping the two characters that
    the SQL parser interprets inside a raw string: the closing quote and the `$` used for variable substitution.
    """
    escaped_json = json.dumps([value], separators=(",", ":"), default=str).translate(
        _ESCAPES
    )
    return f"from_json(r'{escaped_json}', 'array<{data_type}>')[0]"


def array_lookup(values: Iterable[Any], index: str, element_type: str = "int") -> str:
    """Build a constant-time, zero-based lookup of `values[index]`. A null index yields null."""
    return f"{literal(list(values), f'array<{element_type}>')}[{index}]"
