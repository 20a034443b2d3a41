"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from throng.functions.literals import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, which may contain dots."""
    return F.col(quoted(name))


def text_col(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def utf8_col(name: str) -> Column:
    return text_col(name).cast("binary")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]
