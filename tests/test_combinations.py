"""Composite keys round-trip losslessly and preserve the equality and sort order of their source columns."""

from itertools import product

import pytest

from tests.support.tables import collect_row_counts
from throng.toolkit.combinations import COMPOSITE_KEY_COLUMN, CompositeKey

# Synthetic values covering the delimiter and escape characters, and invalid UTF-8 bytes.
TEXTS = [
    None,
    b"",
    b" ",
    b"null",
    b"a",
    b"a\0",
    b"\0",
    b"\1",
    b"\2",
    b"\1\1",
    b"\1\2",
    b"\1\0\1",
    b"\xff",
    b"a\xe2",
]
TEXTS += ["é😀".encode()]


def test_strings_round_trip_byte_for_byte_and_preserve_sort_order(spark):
    rows = list(product(TEXTS, repeat=3))
    columns = ["a", "`b.c`", "d"]
    binary_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "n int, a binary, `b.c` binary, d binary",
    )
    string_df = binary_df.selectExpr(
        "n", *(f"string({name}) AS {name}" for name in columns)
    )
    composite_key = CompositeKey.of(string_df, ["a", "b.c", "d"])
    combined_df = composite_key.combine(string_df)

    assert combined_df.dtypes == [("n", "int"), (COMPOSITE_KEY_COLUMN, "string")]
    assert combined_df.select(COMPOSITE_KEY_COLUMN).dropna().distinct().count() == len(
        rows
    )
    assert (
        combined_df.orderBy(COMPOSITE_KEY_COLUMN).select("n").collect()
        == string_df.orderBy(*columns).select("n").collect()
    )
    restored_df = composite_key.separate(combined_df.repartition(2))
    assert restored_df.dtypes == string_df.dtypes
    assert collect_row_counts(
        restored_df.selectExpr("n", *(f"binary({name})" for name in columns))
    ) == collect_row_counts(binary_df)


@pytest.mark.parametrize(
    "value",
    ["nullif(id, 1)", "array(id)", "collate(IF(id = 0, 'a', 'A'), 'UTF8_LCASE')"],
)
def test_non_string_and_collated_columns_preserve_type_and_equality(spark, value):
    df = spark.range(3).selectExpr("id", "'x' AS label", f"{value} AS other")
    composite_key = CompositeKey.of(df, ["label", "other"])
    combined_df = composite_key.combine(df)
    restored_df = composite_key.separate(combined_df)
    assert restored_df.dtypes == df.dtypes and restored_df.collect() == df.collect()
    assert combined_df.drop("id").distinct().count() == df.drop("id").distinct().count()
