"""Rule-based URL allowlisting and blocklisting, using only built-in expressions and no joins.

Each URL is expanded into the keys of all rules that could match it: a host suffix followed by a path prefix.
The candidate keys of all URLs form the universe of a Bloom filter cascade that identifies exactly which are rules.
A second cascade, whose universe is the rules, identifies the block rules.
"""

from collections.abc import Sequence
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from throng.llm.bloom_cascade import build_cascade
from throng.llm.columns import bind, text_col
from throng.toolkit.execution import checkpoint
from throng.toolkit.frames import unique_column_name

ALLOW = "allow"
BLOCK = "block"

# A cascade with this many rules stays within its byte limit, even for trillions of URLs.
RULES_PER_PASS = 2_500_000

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url: str = "url",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add each URL's `host`, `path`, longest matching `rule` and `verdict`.

    `rules` has `host`, `path` (empty, or starting with '/') and `verdict`. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. Ties in length go to the rule with the longer host,
    and a rule listed with both verdicts blocks. Rules without a host or a valid verdict are ignored, and a
    null path is treated as empty. If no rule matches, `rule` is null and the verdict is `default`.

    The host is parsed after the first '://' and ASCII-lowercased. A null URL, or one without '://', has an
    empty host and path. URLs of any length are classified independently, so duplicate rows are preserved, empty
    input gives empty output, and hot hosts cause no skew. The four output columns are replaced if they exist.
    `pages` is read three times, and the result is exact as long as each read returns the same URLs.

    Rule lists longer than `rules_per_pass` are hash-partitioned over multiple passes, with the same result. `pages`
    is checkpointed between passes, so select only the required columns first.
    """
    rules = rules.where((text_col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    num_rules, host_depths, path_lengths = rules.agg(
        F.count("*"),
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length(text_col("path"))),
    ).first()
    keyed_rules = rules.select(
        F.concat(_ascii_lower(F.col("host")), text_col("path")).alias("key"), "verdict"
    )

    host, path = (
        F.regexp_extract(text_col(url), _HOST_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    keys = _candidate_rule_keys(
        F.col("host"), F.col("path"), sorted(host_depths), sorted(path_lengths)
    )
    universe = parsed.select(F.explode(keys).alias("key"))

    classified = parsed.withColumns(
        {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}
    )
    num_passes = ceil(num_rules / rules_per_pass)
    for pass_index in range(num_passes):
        pass_rules = keyed_rules.where(
            F.pmod(F.xxhash64("key"), num_passes) == pass_index
        )
        classified = _apply_rules(
            checkpoint(classified) if pass_index else classified,
            keys,
            pass_rules,
            universe,
        )
    return classified


def _apply_rules(
    df: DataFrame, keys: Column, rules: DataFrame, universe: DataFrame
) -> DataFrame:
    """Update `rule` and `verdict` where one of the row's `keys` matches a rule that outranks its current one."""
    rule_cascade = build_cascade(rules.select("key"), universe)
    block_cascade = build_cascade(
        rules.where(F.col("verdict") == BLOCK).select("key"), rules.select("key")
    )
    longest = F.aggregate(
        F.filter(
            keys, lambda key: key.eqNullSafe(F.col("rule")) | rule_cascade.contains(key)
        ),
        F.lit(None).cast("string"),
        lambda best, key: F.when(F.length(best) > F.length(key), best).otherwise(key),
    )
    tmp_col = unique_column_name("longest", df)
    rule = F.col(tmp_col)
    verdict = F.when(rule.eqNullSafe(F.col("rule")), F.col("verdict")).when(
        block_cascade.contains(rule), BLOCK
    )
    return (
        df.withColumn(tmp_col, longest)
        .withColumns({"rule": rule, "verdict": verdict.otherwise(ALLOW)})
        .drop(tmp_col)
    )


def _candidate_rule_keys(
    host: Column, path: Column, depths: Sequence[int], lengths: Sequence[int]
) -> Column:
    """Build candidate keys for each host depth and path length used by the rules, shorter hosts first."""

    def append_path_prefixes(suffix: Column) -> Column:
        return F.transform(
            F.lit(lengths).cast("array<int>"),
            lambda length: F.concat(suffix, F.left(path, length)),
        )

    def keys_at_depth(depth: Column) -> Column:
        return bind(
            F.call_function("substring_index", host, F.lit("."), -depth),
            append_path_prefixes,
        )

    return F.array_distinct(
        F.flatten(F.transform(F.lit(depths).cast("array<int>"), keys_at_depth))
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
