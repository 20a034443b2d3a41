"""Writers for job results and reports. Every write fails if its output path already exists."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from throng.sources.csv_files import read_csv, write_csv
from throng.toolkit.folders import require_path_absent
from throng.toolkit.frames import create_small_df

FILE_FORMATS = ("parquet", "csv")

log = logging.getLogger(__name__)


class JobResult(NamedTuple):
    rows: DataFrame
    report: dict[str, int | None]


def require_no_existing_output(spark: SparkSession, folder: str) -> None:
    """Fail if `folder` contains any output of an earlier release, so that tables from two runs are never mixed."""
    for name in ("release", "cut", "trace", "report"):
        require_path_absent(spark, f"{folder}/{name}")


def write_table(df: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Write `df` to `folder` and return a DataFrame that reads the written files."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    if file_format == "csv":
        write_csv(df, folder)
        return read_csv(df.sparkSession, folder, df.schema, multiline=True)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_report(
    spark: SparkSession, folder: str, metrics: Mapping[str, int | None]
) -> None:
    """Log a job's metrics and write them as JSON. Jobs do this last, so the report acts as a completion marker."""
    log.info("%s: %s", folder, dict(metrics))
    create_small_df(
        spark, [metrics.values()], **dict.fromkeys(metrics, "bigint")
    ).write.json(f"{folder}/report")
