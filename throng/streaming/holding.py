"""Publish a stream under a fixed cut, buffering rows until their group is large enough."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from throng.functions.literals import quoted
from throng.operators.microdata import CLASS, ROWS, Microdata
from throng.operators.releases import expand_release_rows
from throng.streaming.folder import StreamFolder
from throng.taxonomy import Cut
from throng.toolkit.execution import checkpoint, run_with_metrics
from throng.toolkit.frames import aggregate
from throng.toolkit.joins import SizedTable, join_lookup

RELEASE = "release"

# With 2 * k hash buckets, a group needs about 1.4 * k persons to fill k buckets and be confirmed open.
BUCKETS_PER_PERSON = 2


def hold_until_k(
    stream: DataFrame,
    cut: Cut,
    sensitive: str,
    k: int,
    person_key: str,
    folder: StreamFolder,
) -> StreamingQuery:
    """Publish a group's buffered and future rows once it has `k` distinct values of `person_key`.

    Each batch commits its part of the `release` together with the state: the `open` groups, which have
    reached `k` persons, and the `held` rows of those that have not. The state is stored in tables to avoid
    skew: a stateful operator would send all rows of a group to one task, and one group may be most of the stream.
    """
    microdata = Microdata.of(stream, cut.taxonomy, sensitive).complete().under(cut)
    group_keys = microdata.codes

    def find_open_groups(df: DataFrame, distinct_sql: str) -> DataFrame:
        return aggregate(
            df, group_keys, f"count(DISTINCT {distinct_sql}) >= {k:d} AS is_open"
        ).where("is_open")

    def process_batch(batch_df: DataFrame, _: int) -> dict[str, DataFrame]:
        # Counting hash buckets gives a lower bound on distinct persons and benefits from map-side aggregation.
        bucket_sql = f"pmod(hash(person), {BUCKETS_PER_PERSON * k:d})"
        confirmed_open = find_open_groups(batch_df.dropna(subset="person"), bucket_sql)
        buffered_df = batch_df.limit(0)
        if folder.versions.latest() is not None:
            confirmed_open = confirmed_open.unionByName(
                folder.versions.read("open")
            ).distinct()
            buffered_df = folder.versions.read("held")
        confirmed_open = SizedTable.of(confirmed_open)

        # Person IDs are only needed for the small groups that are not yet confirmed open.
        incoming_df = join_lookup(batch_df, confirmed_open, group_keys).selectExpr(
            *group_keys, CLASS, "IF(is_open, NULL, person) AS person", ROWS
        )
        pending_df, metrics = run_with_metrics(
            microdata.with_df(incoming_df.unionByName(buffered_df))
            .grouped(CLASS, "person")
            .df,
            checkpoint,
            f"coalesce(sum({ROWS}), 0) AS all_rows",
        )
        open_groups = SizedTable.of(
            confirmed_open.df.unionByName(
                find_open_groups(pending_df, "person")
            ).distinct()
        )
        flagged_df = join_lookup(pending_df, open_groups, group_keys)
        release_counts = microdata.with_df(flagged_df.where("is_open")).grouped(CLASS)
        return {
            RELEASE: expand_release_rows(
                release_counts, sensitive, metrics["all_rows"]
            ),
            "held": flagged_df.where("is_open IS NULL").drop("is_open"),
            "open": open_groups.df,
        }

    input_df = microdata.df.selectExpr(
        *group_keys, CLASS, f"{quoted(person_key)} AS person", ROWS
    )
    return folder.commit_batches(
        input_df, "append", process_batch, state=["held", "open"]
    )
