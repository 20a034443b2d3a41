"""Publish one release per period, each with its own scores and cut."""

from pyspark.sql import DataFrame

from throng.jobs.outputs import require_no_existing_output
from throng.operators.microdata import CLASS, ROWS, Microdata
from throng.operators.releases import expand_release_rows
from throng.plans.partitioned import (
    collect_partition_sizes,
    count_partition_rows,
    specialize_partitions,
)
from throng.taxonomy import Taxonomy
from throng.toolkit.execution import run_concurrently


def publish_per_period(
    df: DataFrame,
    period_column: str,
    taxonomy: Taxonomy,
    sensitive: str,
    k: int,
    folder: str,
) -> DataFrame:
    """Anonymize each period in `period_column` independently, dropping rows with a null period.

    `release` and `cut` under `folder` are partitioned by period, and `report` marks each period as
    'released' or 'too_small'. Returns the released groups with their period's `splits`.
    """
    require_no_existing_output(df.sparkSession, folder)
    source = Microdata.of(df.dropna(subset=period_column), taxonomy, sensitive)
    profiles = (
        Microdata(source.df, taxonomy, (period_column,)).grouped(CLASS).checkpoint()
    )
    partition_sizes = collect_partition_sizes(profiles)
    cuts = specialize_partitions(
        profiles,
        [partition for partition, size in partition_sizes.items() if size >= k],
        k,
    )

    cells = cuts.generalized().grouped(CLASS, "splits").checkpoint()
    release_df = expand_release_rows(cells, sensitive, sum(partition_sizes.values()))
    report_df = count_partition_rows(profiles).selectExpr(
        "*", f"IF(complete_rows < {k:d}, 'too_small', 'released') AS status"
    )
    run_concurrently(
        df.sparkSession,
        [
            lambda: release_df.write.partitionBy(period_column).parquet(
                f"{folder}/release"
            ),
            lambda: cuts.cut_table()
            .write.partitionBy(period_column)
            .parquet(f"{folder}/cut"),
        ],
    )
    report_df.write.json(f"{folder}/report")
    return cells.grouped("splits").labelled(
        f"{ROWS} AS row_count", "splits", leading=[period_column]
    )
