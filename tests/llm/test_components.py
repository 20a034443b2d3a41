"""Tests for the query planning cost of connected components iterations."""

from throng.llm import components
from throng.llm.tables import materialize


def test_size_estimates_stay_bounded_across_iterations_on_long_path(spark, monkeypatch):
    bit_lengths = []

    def materialize_spy(df, *metrics):
        table = materialize(df, *metrics)
        bit_lengths.append(
            table.df._jdf.queryExecution()
            .optimizedPlan()
            .stats()
            .sizeInBytes()
            .bit_length()
        )
        # Each iteration joins three tables, and an actual table size fits in 64 bits.
        assert bit_lengths[-1] <= 3 * 64
        return table

    monkeypatch.setattr(components, "materialize", materialize_spy)
    labels = components.connected_components(
        spark.range(300).selectExpr("id AS low", "id + 1 AS high")
    )
    assert sorted(labels.df.collect()) == [(node, 0) for node in range(1, 301)]
    assert len(bit_lengths) > 16
