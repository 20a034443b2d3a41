"""Helpers that execute a plan eagerly: checkpoints, bounded collects and concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from throng.errors import TooLarge
from throng.toolkit.folders import get_shared_folder

MAX_CONCURRENT_ACTIONS = 8

# Checkpointing an AQE plan loses its output partitioning, so every downstream join or aggregation shuffles it again.
PRESERVE_PARTITIONING_CONF = {"spark.sql.adaptive.enabled": "false"}


@contextmanager
def using_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration for plans executed within the context."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_with_metrics[T](
    df: DataFrame, action: Callable[[DataFrame], T], *metrics: str
) -> tuple[T, dict[str, Any]]:
    """Run `action` on `df` and collect `metrics`, given as aliased SQL aggregates, in the same pass."""
    observation = Observation()
    result = action(df.observe(observation, *map(F.expr, metrics)))
    return result, observation.get


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows of `df`, raising `TooLarge` instead of truncating if there are more than `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLarge(f"more than {max_rows} {description}")
    return rows


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> Sequence[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
