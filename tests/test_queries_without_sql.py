"""Run queries with no SQL equivalent on skewed and empty tables. Feature-specific tests check their values."""

import pytest

from tests.support import odd
from throng import UnreachableAnonymity
from throng.queries import (
    learned,
    profiles,
    releases,
    risks,
    scores,
    searches,
    streams,
    synthetic,
    updates,
    usefulness,
)


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return odd.write_tables(tmp_path_factory.mktemp("empty"), odd.EMPTY_TABLES)


@pytest.fixture(scope="module")
def skewed_tables(tmp_path_factory):
    return odd.write_tables(tmp_path_factory.mktemp("skewed"), odd.SKEWED)


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (learned.learn_numeric_intervals, 0),
        (learned.learn_taxonomy, 0),
        (profiles.approx_distinct_combinations, 56),
        (profiles.approx_frequent_profiles, 0),
        (profiles.approx_numeric_bands, 45),
        (profiles.frequency_table, 0),
        (releases.anonymize_requests, 20),
        (risks.approx_group_size_quantiles, 28),
        (scores.approx_split_gains, 63),
        (streams.stream_adaptive_release, 0),
        (synthetic.expand_fitted, 0),
        (synthetic.synthetic_census, 0),
        (usefulness.income_classifier, 0),
    ],
)
def test_empty_input_returns_only_fixed_rows(spark, empty_tables, query, row_count):
    assert len(query(spark, empty_tables).collect()) == row_count


@pytest.mark.parametrize(
    "query",
    [
        searches.anonymize_skip_unsafe_splits,
        searches.anonymize_numeric_intervals,
        updates.republish_after_changes,
    ],
)
class TestReleases:
    def test_empty_input_raises_unreachable_anonymity(self, spark, empty_tables, query):
        with pytest.raises(UnreachableAnonymity):
            query(spark, empty_tables)

    def test_k_anonymity_holds_with_heavily_duplicated_record(
        self, spark, skewed_tables, query
    ):
        assert (
            min(row.row_count for row in query(spark, skewed_tables).collect()) >= 100
        )
