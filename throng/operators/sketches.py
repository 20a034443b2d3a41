"""Approximate statistics that need a single scan and shuffle only fixed-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.functions.draws import chance, random_bits
from throng.functions.literals import literal, array_lookup, quoted
from throng.operators.microdata import Microdata
from throng.operators.scoring import split_scores
from throng.taxonomy import Taxonomy
from throng.toolkit.folders import path_depth
from throng.toolkit.frames import aggregate, compute_partial_sketches

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4_096

# Counters for each profile that could reach the threshold. Keeps the count error below 20% of the threshold.
COUNTERS_PER_PROFILE = 32


def distinct_combinations(
    df: DataFrame, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Estimate the number of distinct value combinations in each column set, treating null as a value."""
    columns = dict.fromkeys(name for column_set in column_sets for name in column_set)
    hash_cols = {name: f"hash{i}" for i, name in enumerate(columns)}
    # Hash each column separately so that long strings are read once and null positions are preserved.
    hashed_df = df.selectExpr(
        *(f"xxhash64({quoted(name)}) AS {alias}" for name, alias in hash_cols.items())
    )
    key_exprs = {
        f"set{i}": f"xxhash64({', '.join(map(hash_cols.get, names))})"
        for i, names in enumerate(column_sets)
    }
    keyed_df = hashed_df.selectExpr(
        *(f"{expr} AS {alias}" for alias, expr in key_exprs.items())
    )
    sketch_exprs = (
        f"hll_sketch_agg({alias}, {HLL_REGISTER_BITS}) AS {alias}"
        for alias in key_exprs
    )
    estimates_sql = ", ".join(
        f"hll_sketch_estimate(hll_union_agg({alias}))" for alias in key_exprs
    )
    return (
        compute_partial_sketches(keyed_df, *sketch_exprs)
        .selectExpr(f"array({estimates_sql}) AS estimates")
        .selectExpr("posexplode(estimates) AS (position, distinct_estimate)")
        .selectExpr(
            f"{array_lookup(map(','.join, column_sets), 'position', 'string')} AS column_set",
            f"{array_lookup(map(len, column_sets), 'position')} AS column_count",
            "distinct_estimate",
        )
    )


def numeric_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return each column's approximate percentiles and `value_count`. Each `boundary` is an observed value."""
    quantiles_sql = literal(
        [percentile / 100 for percentile in percentiles], "array<double>"
    )
    value_type = df.selectExpr(f"array({', '.join(map(quoted, columns))})[0]").dtypes[
        0
    ][1]
    sketch_exprs = (
        f"struct(count({name}) AS n, kll_sketch_agg_double(double({name}), {QUANTILE_SKETCH_SIZE}) AS kll) AS part{i}"
        for i, name in enumerate(map(quoted, columns))
    )
    estimates_sql = ", ".join(
        f"""struct({literal(name)} AS column_name, nvl(sum(part{i}.n), 0) AS value_count,
                   IF(sum(part{i}.n) > 0,
                      CAST(kll_sketch_get_quantile_double(kll_merge_agg_double(part{i}.kll), {quantiles_sql})
                           AS array<{value_type}>),
                      NULL) AS boundaries)"""
        for i, name in enumerate(columns)
    )
    return (
        compute_partial_sketches(df, *sketch_exprs)
        .selectExpr(f"array({estimates_sql}) AS sketches")
        .selectExpr("inline(sketches)")
        .selectExpr(
            "*",
            f"posexplode({literal(list(percentiles), 'array<int>')}) AS (position, percentile)",
        )
        .selectExpr(
            "column_name",
            "percentile",
            "boundaries[position] AS boundary",
            "value_count",
        )
    )


def frequent_profiles(
    df: DataFrame, taxonomy: Taxonomy, sensitive_col: str, min_share: float
) -> DataFrame:
    """Return the value combinations whose `row_estimate` is at least `min_share` of the complete rows."""
    data = Microdata.of(df, taxonomy, sensitive_col).complete()
    num_counters = ceil(COUNTERS_PER_PROFILE / min_share)
    profiles = data.df.selectExpr(f"concat_ws(',', {', '.join(data.codes)}) AS profile")
    # Store the total row count in a sentinel entry with a null profile.
    total_sql = "named_struct('item', string(NULL), 'count', count(*))"
    top_k_df = compute_partial_sketches(
        profiles,
        f"array_append(approx_top_k(profile, {num_counters}, {num_counters}), {total_sql}) AS top",
    )
    frequent_df = (
        aggregate(
            top_k_df.selectExpr("inline(top) AS (profile, n)"),
            ["profile"],
            "sum(n) AS row_estimate",
        )
        .orderBy(F.desc("row_estimate"), "profile")
        .limit(num_counters)
        .selectExpr("*", "max(IF(profile IS NULL, row_estimate, 0)) OVER () AS n")
        .where(f"profile IS NOT NULL AND row_estimate >= {min_share!r}D * n")
    )
    code_exprs = (
        f"int(split_part(profile, ',', {i})) AS {code}"
        for i, code in enumerate(data.codes, start=1)
    )
    return data.with_df(frequent_df.selectExpr(*code_exprs, "row_estimate")).labelled(
        "row_estimate"
    )


def sample_table(df: DataFrame, path: str, fraction: float, seed: int) -> DataFrame:
    """Sample each row of the Parquet table `df`, read from `path`, with probability `fraction`.

    Sampling hashes the relative file path and the row's index in that file, so the result does not
    depend on file splits or the table's location.
    """
    prefix_pattern = (
        rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{path_depth(df.sparkSession, path)}}}"
    )
    row_hash_sql = f"xxhash64(regexp_replace(_metadata.file_path, r'{prefix_pattern}', ''), _metadata.row_index)"
    return df.where(chance(random_bits(seed, "sample", row_hash_sql), fraction))


def sampled_gains(
    sample_df: DataFrame, taxonomy: Taxonomy, sensitive_col: str
) -> DataFrame:
    """Estimate each internal node's information gain from a sample. Nodes with no sampled rows get null."""
    return split_scores(
        Microdata.of(sample_df, taxonomy, sensitive_col), with_leaves=False
    ).selectExpr(
        "attribute",
        "node",
        "row_count AS sample_rows",
        "IF(row_count > 0, info_gain, NULL) AS gain_estimate",
    )
