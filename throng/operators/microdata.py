"""Weighted rows of node codes: the table representation used by every metric and search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from throng.errors import InvalidCut
from throng.functions.literals import literal, array_lookup, quoted
from throng.operators.matching import code_columns, encode, label_sql
from throng.taxonomy import Cut, Taxonomy
from throng.toolkit.execution import checkpoint
from throng.toolkit.frames import aggregate
from throng.toolkit.spread import SkewPartitioner

CLASS = "_class"
ROWS = "_rows"
NODE = "_node"
VARIANT = "_variant"


@dataclass(frozen=True)
class Microdata:
    """A DataFrame with one code column per quasi-identifier and the weight column `ROWS`.

    `CLASS` holds the sensitive value. The source columns stay available until rows are
    grouped. `keys` are extra columns included in every grouping, such as a period.
    """

    df: DataFrame
    taxonomy: Taxonomy
    keys: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        taxonomy: Taxonomy,
        sensitive: str | None = None,
        weight: str | None = None,
    ) -> Microdata:
        """Encode a batch or streaming DataFrame. `weight` optionally names a column of frequency weights."""
        columns = [f"bigint({quoted(weight) if weight else 1}) AS {ROWS}"]
        if sensitive:
            columns.append(f"{quoted(sensitive)} AS {CLASS}")
        return cls(
            encode(df.selectExpr("*", *columns).where(f"{ROWS} > 0"), taxonomy),
            taxonomy,
        )

    @property
    def spark(self) -> SparkSession:
        return self.df.sparkSession

    @property
    def codes(self) -> list[str]:
        return list(code_columns(self.taxonomy).values())

    @property
    def group_keys(self) -> list[str]:
        return [*self.keys, *self.codes]

    @property
    def is_complete(self) -> str:
        """SQL predicate that is true if every quasi-identifier matches and the sensitive value is not null."""
        return (
            "("
            + " AND ".join(f"{column} IS NOT NULL" for column in (*self.codes, CLASS))
            + ")"
        )

    def with_df(self, df: DataFrame) -> Microdata:
        return replace(self, df=df)

    def keyed(self, **key_exprs: str) -> Microdata:
        """Add grouping keys, each computed by an SQL expression."""
        df = self.df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in key_exprs.items())
        )
        return Microdata(df, self.taxonomy, (*self.keys, *key_exprs))

    def where(self, condition: str) -> Microdata:
        return self.with_df(self.df.where(condition))

    def checkpoint(self) -> Microdata:
        return self.with_df(checkpoint(self.df))

    def complete(self) -> Microdata:
        """Keep only complete rows, which are eligible for release."""
        return self.where(self.is_complete)

    def incomplete(self) -> Microdata:
        return self.where(f"NOT {self.is_complete}")

    def distinct(
        self, key: str, spread: SkewPartitioner = SkewPartitioner()
    ) -> Microdata:
        """Deduplicate unweighted records. Comparing codes keeps the raw strings out of the shuffle."""
        records = self.df.selectExpr(quoted(key), *self.group_keys, CLASS, ROWS)
        return self.with_df(spread.apply(records, lambda df: df.distinct()))

    def under(self, cut: Cut) -> Microdata:
        """Replace each code with its generalized node under `cut`."""
        if cut.taxonomy != self.taxonomy:
            raise InvalidCut("the cut belongs to another taxonomy than the rows")
        return self.recoded(literal(cut.image, "array<int>"))

    def under_each(self, cuts: Sequence[Cut]) -> Microdata:
        """Return one generalized copy of the rows per cut, with the cut's index as the key `VARIANT`."""
        mappings_sql = literal([cut.image for cut in cuts], "array<array<int>>")
        return self.under_images(mappings_sql)

    def under_images(self, mappings_sql: str) -> Microdata:
        """Generalize like `under_each`, using an SQL array of `Cut.image` mappings that may vary by row."""
        exploded = self.df.selectExpr(
            "*", f"posexplode({mappings_sql}) AS ({VARIANT}, _image)"
        )
        return Microdata(exploded, self.taxonomy, (*self.keys, VARIANT)).recoded(
            "_image"
        )

    def recoded(self, mapping_sql: str) -> Microdata:
        """Replace each code with the element at that index in the SQL array `mapping_sql`."""
        passthrough_sql = f"* EXCEPT ({', '.join(self.codes)})"
        return self.with_df(
            self.df.selectExpr(
                passthrough_sql,
                *(f"{mapping_sql}[{code}] AS {code}" for code in self.codes),
            )
        )

    def grouped(
        self,
        *by: str,
        measures: Sequence[str] = (),
        spread: SkewPartitioner = SkewPartitioner(),
    ) -> Microdata:
        """Group by keys, codes and `by`, summing the weights and computing any additional `measures`."""
        return self.with_df(
            spread.aggregate(
                self.df, [*self.group_keys, *by], f"sum({ROWS}) AS {ROWS}", *measures
            )
        )

    def grouped_under_each(self, cuts: Sequence[Cut], *by: str) -> Microdata:
        """Group the rows under several cuts in a single pass.

        Rows are pre-aggregated at the cuts' common refinement, so only groups are replicated per cut.
        """
        return (
            self.under(Cut(self.taxonomy).refine(*cuts))
            .grouped(*by)
            .under_each(cuts)
            .grouped(*by)
        )

    def in_groups_of(self, k: int) -> Microdata:
        """Keep groups of size at least `k`. Rows must already be grouped, at no finer grain than class."""
        group_size_sql = f"sum({ROWS}) OVER (PARTITION BY {', '.join(self.group_keys)})"
        return self.with_df(
            self.df.selectExpr("*", f"{group_size_sql} AS _size")
            .where(f"_size >= {k:d}")
            .drop("_size")
        )

    def value_counts(self, *by: str) -> DataFrame:
        """Sum the weights per matched `NODE`, keys and `by`, for all quasi-identifiers in one pass."""
        values = self.df.selectExpr(
            "*", f"explode(array({', '.join(self.codes)})) AS {NODE}"
        )
        return aggregate(
            values.where(f"{NODE} IS NOT NULL"),
            [*self.keys, NODE, *by],
            f"sum({ROWS}) AS {ROWS}",
        )

    def labelled(self, *columns: str, leading: Sequence[str] = ()) -> DataFrame:
        """Select the SQL expressions `leading`, then the decoded labels aliased by attribute, then `columns`."""
        label_exprs = (
            f"{label_sql(self.taxonomy, code)} AS {quoted(attribute)}"
            for attribute, code in code_columns(self.taxonomy).items()
        )
        return self.df.selectExpr(*leading, *label_exprs, *columns)


def aggregate_by_variant(
    groups: DataFrame, num_variants: int, *agg_exprs: str
) -> DataFrame:
    """Aggregate by `VARIANT`, returning a row for every variant even if it has no groups.

    Each variant is padded with one row of nulls, so `agg_exprs` must count a column, not `*`.
    """
    variants = groups.sparkSession.range(num_variants, numPartitions=1).selectExpr(
        f"int(id) AS {VARIANT}"
    )
    return aggregate(
        groups.unionByName(variants, allowMissingColumns=True), [VARIANT], *agg_exprs
    )


def with_baseline_rows(groups: DataFrame, baseline_index: int) -> DataFrame:
    """Replicate the rows of variant `baseline_index` into each preceding variant, flagged as `_baseline`."""
    variants_sql = f"IF({VARIANT} = {baseline_index}, {literal(list(range(baseline_index)), 'array<int>')}, array({VARIANT}))"
    return groups.selectExpr(
        f"* EXCEPT ({VARIANT})",
        f"{VARIANT} = {baseline_index} AS _baseline",
        f"explode({variants_sql}) AS _compared",
    ).withColumnRenamed("_compared", VARIANT)


def variant_name_sql(names: Sequence[str]) -> str:
    """Return SQL that looks up the name of a row's variant."""
    return array_lookup(names, VARIANT, "string")
