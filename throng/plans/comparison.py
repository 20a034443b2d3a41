"""Compare anonymization approaches on the same table."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from throng.operators.utility import class_information
from throng.plans.anonymize import Anonymization, ProfileCounts, Strategy, specialize
from throng.plans.criteria import KAnonymity
from throng.toolkit.execution import run_concurrently


def compare(results: Mapping[str, Anonymization]) -> DataFrame:
    """Return one row per `approach` with its summary and the `info_gain` it retains about the sensitive value."""

    def build_summary_df(name: str, result: Anonymization) -> DataFrame:
        result = result.collapsed()
        summary_exprs = (
            f"{value}L AS {field}" for field, value in result.summary._asdict().items()
        )
        info_gain_df = class_information(result.generalized, {name: result.cut})
        return info_gain_df.selectExpr(
            "cut_name AS approach", *summary_exprs, "info_gain"
        )

    spark = next(iter(results.values())).profiles.data.spark
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(build_summary_df, *item) for item in results.items()]
        ),
    )


def compare_strategies(profiles: ProfileCounts, criterion: KAnonymity) -> DataFrame:
    """Compare all strategies, reusing the same profile counts and scores."""
    return compare(
        {strategy: specialize(profiles, criterion, strategy) for strategy in Strategy}
    )
