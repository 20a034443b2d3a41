"""Test the Bloom filter cascade against exact membership and URL rules against brute force. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import get_query_plan, with_conflicting_columns
from throng import TooLarge
from throng.llm.bloom_cascade import build_cascade
from throng.llm.queries import URL_RULES
from throng.llm.url_filter import RULES_PER_PASS, classify_urls


def run_url_filter(spark, urls, rules, **options):
    pages = with_conflicting_columns(
        spark.createDataFrame(
            [(url, 1, 2) for url in urls], "url string, host int, rule int"
        )
    )
    return classify_urls(
        pages,
        spark.createDataFrame(list(rules), "verdict string, host string, path string"),
        **options,
    )


def test_cascade_adds_levels_until_membership_is_exact(spark):
    universe_df = spark.range(50_000).selectExpr("string(id) AS key")
    members_df = spark.range(0, 60_000, 20).selectExpr("string(id) AS key")
    cascade = build_cascade(members_df, universe_df.union(universe_df))
    is_member = F.col("key").cast("int") % 20 == 0
    assert (
        universe_df.where(
            cascade.levels[0].lets_through(F.col("key")) != is_member
        ).count()
        > 0
    )
    assert universe_df.where(cascade.contains(F.col("key")) != is_member).count() == 0
    assert len(cascade.levels) > 3 and cascade.size < 3 * 3_000
    with pytest.raises(TooLarge):
        build_cascade(members_df, universe_df, max_bytes=100)


def test_handles_edge_case_urls_and_rules_without_udf_or_join(spark, capsys):
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "HTTP://WWW.Example.ORG/en/12#/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "://É.com/de/?u=http://a.org/": ("É.com", "/de/", "com/de/", "block"),
        "x://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "x://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x://a.both": ("a.both", "", "both", "block"),
        f"x://{'a.' * 50_000}com/de/{'b' * 50_000}": (
            f"{'a.' * 50_000}com",
            f"/de/{'b' * 50_000}",
            "com/de/",
            "block",
        ),
    }
    rules = [
        *URL_RULES * 2,
        ("allow", "both", None),
        ("block", "BOTH", ""),
        ("block", None, ""),
        (None, "org", ""),
    ]
    result = run_url_filter(spark, [*expected, *expected], rules)
    assert (
        result.select("host", "path", "rule", "verdict").collect()
        == [*expected.values()] * 2
    )
    assert not re.search("Python|Arrow|Join|Exchange", get_query_plan(result, capsys))


@pytest.mark.parametrize("rules_per_pass", [RULES_PER_PASS, 120])
def test_large_rule_set_matches_brute_force(spark, rules_per_pass):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cc", "d", "e"], k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, 4)))

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)}
    rule_rows = ((verdict, *rule) for rule, verdict in rules.items())
    urls = ("x://" + "".join(random_host_and_path()) for _ in range(2_000))
    for row in run_url_filter(
        spark, urls, rule_rows, default="unknown", rules_per_pass=rules_per_pass
    ).collect():
        matches = [
            rule
            for rule in rules
            if f".{row.host}".endswith(f".{rule[0]}") and row.path.startswith(rule[1])
        ]
        best_rule = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        assert (row.rule, row.verdict) == (
            ("".join(best_rule), rules[best_rule]) if best_rule else (None, "unknown")
        )


def test_empty_tables(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
    assert run_url_filter(spark, ["x://com/de/"], []).select(
        "rule", "verdict"
    ).collect() == [(None, "allow")]
