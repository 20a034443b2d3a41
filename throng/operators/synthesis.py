"""Generate synthetic tables of any size for scale testing. Each row depends only on the seed and row number."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from throng.functions.draws import random_bits, uniform
from throng.functions.literals import literal, array_lookup, quoted
from throng.toolkit.frames import estimate_task_count

ROW_NO = "row_no"


@dataclass(frozen=True)
class Integer:
    """A uniform random integer with inclusive bounds. Either bound may be a SQL expression over earlier columns."""

    low: int | str
    high: int | str

    def sql(self, bits_sql: str) -> str:
        return f"int({uniform(bits_sql, self.low, self.high)})"


@dataclass(frozen=True)
class Choice:
    """A value chosen uniformly at random from `values`."""

    values: Sequence[str]

    def sql(self, bits_sql: str) -> str:
        return array_lookup(
            self.values, uniform(bits_sql, 0, len(self.values) - 1), "string"
        )


@dataclass(frozen=True)
class Lookup:
    """A string looked up by an earlier column's value. Falls back to the `otherwise` rule, or null if unset."""

    column: str
    values: Mapping[Any, str]
    otherwise: Rule | None = None

    def sql(self, bits_sql: str) -> str:
        lookup_sql = f"{literal(dict(self.values), 'map<string, string>')}[string({quoted(self.column)})]"
        return (
            f"coalesce({lookup_sql}, {self.otherwise.sql(bits_sql)})"
            if self.otherwise
            else lookup_sql
        )


Rule = Integer | Choice | Lookup


def generate(
    spark: SparkSession, num_rows: int, rules: Mapping[str, Rule], seed: int
) -> DataFrame:
    """Generate `num_rows` rows with a zero-based `row_no` and one column per rule, without a shuffle."""
    exprs = (
        f"{rule.sql(random_bits(seed, name, ROW_NO))} AS {quoted(name)}"
        for name, rule in rules.items()
    )
    return (
        spark.range(num_rows, numPartitions=estimate_task_count(spark, num_rows))
        .toDF(ROW_NO)
        .selectExpr(ROW_NO, *exprs)
    )


def expand(
    df: DataFrame,
    target_rows: int,
    rules: Mapping[str, Rule],
    seed: int,
    input_rows: int | None = None,
) -> DataFrame:
    """Pad `df` with synthetic rows up to `target_rows`. `origin` marks each row as original or generated.

    All input rows are kept. Pass `input_rows` if it is already known to avoid counting `df`.
    """
    num_missing = max(
        0, target_rows - (df.count() if input_rows is None else input_rows)
    )
    generated = generate(df.sparkSession, num_missing, rules, seed).drop(ROW_NO)
    return df.selectExpr("'original' AS origin", "*").unionByName(
        generated.selectExpr("'generated' AS origin", "*")
    )
