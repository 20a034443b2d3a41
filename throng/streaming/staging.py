"""Generalize incoming rows under a fixed cut. The job is stateless and needs no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from throng.functions.literals import quoted
from throng.operators.microdata import Microdata
from throng.streaming.folder import StreamFolder
from throng.taxonomy import Cut


def stage_rows(
    stream: DataFrame,
    cut: Cut,
    sensitive: str,
    folder: StreamFolder,
    keep: Sequence[str] = (),
) -> list[StreamingQuery]:
    """Generalize complete rows into the `staged` table, and append incomplete rows unchanged to `quarantine`.

    The output is not safe to publish: group sizes are not checked, and the `keep` columns may identify people.
    """
    microdata = Microdata.of(stream, cut.taxonomy, sensitive)
    staged_df = (
        microdata.complete()
        .under(cut)
        .labelled(quoted(sensitive), leading=[quoted(name) for name in keep])
    )
    quarantine_df = microdata.incomplete().df.selectExpr(*map(quoted, stream.columns))
    return [
        folder.append(staged_df, "staged"),
        folder.append(quarantine_df, "quarantine"),
    ]
