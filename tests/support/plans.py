"""Measure shuffle size using the metrics of Spark's executed plan."""

from pyspark.sql import DataFrame


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute `df` and return the total shuffle bytes written."""
    return _total(_get_executed_plan(df), "shuffleBytesWritten")


def _get_executed_plan(df: DataFrame):
    fresh_df = df.select("*")
    fresh_df.collect()
    return fresh_df._jdf.queryExecution().executedPlan()


def _total(plan, metric: str) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _total(plan.executedPlan(), metric)
    if plan.nodeName().endswith("QueryStage"):
        return _total(plan.plan(), metric)
    node_value = (
        plan.metrics().apply(metric).value() if plan.metrics().contains(metric) else 0
    )
    return node_value + sum(
        _total(plan.children().apply(i), metric) for i in range(plan.children().size())
    )
