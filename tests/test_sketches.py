"""Check that approximate results stay within their error bounds of the exact values."""

import math
import shutil
from collections import defaultdict

import pytest

from tests.support.examples import table
from tests.support.tables import records, sample_folder
from throng.operators.sketches import (
    distinct_combinations,
    numeric_quantiles,
    sample_table,
)
from throng.queries import profiles, risks, scores
from throng.queries.office_sql import (
    CUT_GROUPS_CTES,
    MATCHED_CTES,
    QID_LIST,
    build_query,
)
from throng.queries.scores_sql import SPLIT_SCORES


@pytest.fixture
def folder():
    return sample_folder("sf0.01")


def assert_near_percentile(estimate, values, percentile):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (percentile + 0.5) / 100 * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (percentile - 0.5) / 100 * len(
        values
    )


def test_approx_distinct_combinations_are_within_tolerance(spark, folder):
    estimates = profiles.approx_distinct_combinations(spark, folder).collect()
    assert sorted(row.column_count for row in estimates) == [2] * 45 + [9] * 10 + [10]
    for row in estimates:
        (exact,) = records(
            folder,
            f"SELECT count(*) AS n FROM (SELECT DISTINCT {row.column_set} FROM census)",
        )
        assert row.distinct_estimate == pytest.approx(exact["n"], rel=0.05, abs=2)


def test_distinct_combinations_distinguish_values_and_nulls_by_column(spark):
    pairs = [("x", None), (None, "x"), (None, None), ("", "x"), ("x", ""), ("x", None)]
    df = table(spark, [{"a": a, "b": b} for a, b in pairs])
    assert distinct_combinations(df, [["a", "b"]]).first().distinct_estimate == 5
    assert (
        distinct_combinations(df.limit(0), [["a", "b"]]).first().distinct_estimate == 0
    )


def test_approx_frequent_profiles_are_within_tolerance(spark, folder):
    sql = build_query(
        MATCHED_CTES,
        f"SELECT ({QID_LIST}) AS profile, count(*) AS n FROM complete GROUP BY ALL",
    )
    counts = records(folder, sql)
    exact = {row["profile"]: row["n"] for row in counts}
    total = sum(exact.values())
    estimates = {
        row[:-1]: row.row_estimate
        for row in profiles.approx_frequent_profiles(spark, folder).collect()
    }

    assert estimates
    assert estimates.keys() >= {
        profile for profile, n in exact.items() if n >= 0.002 * total
    }
    for profile, estimate in estimates.items():
        assert exact[profile] >= 0.001 * total >= abs(estimate - exact[profile])


def test_approx_numeric_bands_are_within_tolerance(spark, folder):
    census = records(folder, "FROM census")
    bands = profiles.approx_numeric_bands(spark, folder).collect()
    assert len(bands) == 45
    for row in bands:
        values = [
            record[row.column_name]
            for record in census
            if record[row.column_name] is not None
        ]
        assert row.value_count == len(values)
        assert_near_percentile(row.boundary, values, row.percentile)


def test_all_null_column_has_null_quantile_boundary(spark):
    assert numeric_quantiles(
        table(spark, [{"n": None}], n="int"), ["n"], [50]
    ).collect() == [("n", 50, None, 0)]


def test_approx_group_size_quantiles_are_within_tolerance(spark, folder):
    sizes_by_cut = defaultdict(list)
    for group in records(folder, build_query(CUT_GROUPS_CTES, "FROM cut_groups")):
        sizes_by_cut[group["cut_name"]].append(group["row_count"])
    quantiles = risks.approx_group_size_quantiles(spark, folder).collect()
    assert len(quantiles) == 28
    for row in quantiles:
        assert_near_percentile(
            row.group_size, sizes_by_cut[row.cut_name], row.percentile
        )


def test_approx_split_gains_are_deterministic_and_within_tolerance(
    spark, session_settings, folder
):
    exact = {
        (row["attribute"], row["node"]): row for row in records(folder, SPLIT_SCORES)
    }
    internal_nodes = records(
        folder,
        build_query(
            MATCHED_CTES, "SELECT attribute, node FROM nodes WHERE NOT is_leaf"
        ),
    )
    gains = sorted(scores.approx_split_gains(spark, folder).collect())
    with session_settings({"spark.sql.files.maxPartitionBytes": "100000"}):
        assert gains == sorted(scores.approx_split_gains(spark, folder).collect())
    assert [row[:2] for row in gains] == sorted(
        tuple(node.values()) for node in internal_nodes
    )
    for row in gains:
        exact_row = exact[row[:2]]
        assert (
            abs(row.sample_rows - exact_row["row_count"] / 10)
            <= 2 * math.sqrt(exact_row["row_count"]) + 2
        )
        if row.sample_rows:
            assert abs(row.gain_estimate - exact_row["info_gain"]) <= 5 / math.sqrt(
                row.sample_rows
            )
        else:
            assert row.gain_estimate is None


def test_same_named_partition_files_are_sampled_independently_regardless_of_table_path(
    spark, tmp_path
):
    spark.range(2_000, numPartitions=1).selectExpr(
        "id DIV 2 AS n", "id % 2 AS part"
    ).write.parquet(f"{tmp_path}/here", partitionBy="part")
    shutil.copytree(tmp_path / "here", tmp_path / "moved" / "there")
    paths = f"{tmp_path}/here", f"{tmp_path}/moved/there"
    original_sample, relocated_sample = (
        set(sample_table(spark.read.parquet(path), path, 0.1, 1).collect())
        for path in paths
    )
    assert original_sample == relocated_sample
    assert (
        len({n for n, part in original_sample if (n, 1 - part) in original_sample})
        < 30
        < len(original_sample)
    )
