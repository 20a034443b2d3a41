"""Incremental maintenance of stored tables. Jobs are idempotent, so an interrupted run can be retried."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from throng.functions.literals import quoted
from throng.operators.changes import (
    RECORD_ID,
    get_changed_states,
    get_initial_states,
    classify_transitions,
    build_history,
    get_invalid_changes,
    get_latest_states,
    merge_changes,
    compute_transitions,
)
from throng.sources.versions import VersionedStore
from throng.toolkit.buckets import BucketSpec
from throng.toolkit.combinations import COMPOSITE_KEY_COLUMN, CompositeKey
from throng.toolkit.execution import (
    PRESERVE_PARTITIONING_CONF,
    checkpoint,
    using_settings,
)
from throng.toolkit.frames import aggregate, get_shuffle_partitions, create_small_df
from throng.toolkit.spread import SkewPartitioner


def write_merged(
    records: DataFrame,
    changes: DataFrame,
    columns: Sequence[str],
    folder: str,
    version: int = 0,
) -> DataFrame:
    """Commit the `merged` table and a `quarantine` table of invalid changes as the given `version`.

    A version that is already committed is skipped. Returns the merged table from the latest version.
    """
    store = VersionedStore(records.sparkSession, folder)
    store.commit(
        version,
        merged=merge_changes(records, changes, columns),
        quarantine=get_invalid_changes(changes),
    )
    return store.read("merged")


class FrequencyStore:
    """Incrementally maintained counts of distinct records, grouped by `columns`.

    The store also keeps the original records and the last applied change for each changed record. A change that
    is not newer is ignored, so duplicate and late-arriving changes are safe. Both tables are bucketed by
    record ID, so an update shuffles only the counts, the changes and the affected records.
    The grouping columns are stored separately and packed into a single `CompositeKey` during processing.
    """

    def __init__(self, records: DataFrame, columns: Sequence[str], folder: str):
        """Open the store in `folder`. The `records` are read, stored and counted only if the store is new."""
        spark = records.sparkSession
        self.columns = columns
        self._versions = store = VersionedStore(spark, folder)
        if store.has(0):
            partitioner = SkewPartitioner()
            num_buckets = store.read("layout", 0).first().buckets
        else:
            partitioner = SkewPartitioner.of(records, [RECORD_ID])
            num_buckets = max(partitioner.tasks, get_shuffle_partitions(spark))
        self._buckets = BucketSpec(RECORD_ID, num_buckets)
        store.bucketed = dict.fromkeys(("originals", "applied"), self._buckets)

        key = CompositeKey.of(records, columns)
        states = key.combine(get_initial_states(records, columns))
        bucket_partitioner = (
            replace(partitioner, tasks=num_buckets)
            if partitioner.tasks
            else partitioner
        )
        originals = key.separate(
            bucket_partitioner.apply(states, lambda df: df.dropDuplicates([RECORD_ID]))
        )
        store.commit(
            0,
            originals=originals,
            layout=create_small_df(spark, [(num_buckets,)], buckets="int"),
        )
        self._originals = store.read_bucketed("originals", originals.schema, 0)
        keyed_originals = key.combine(self._originals)
        counts = aggregate(
            keyed_originals,
            [COMPOSITE_KEY_COLUMN],
            "count(*) AS record_count",
            "0L AS count_change",
        )
        store.commit(1, counts=key.separate(counts))

    def counts(self) -> DataFrame:
        """Return each group's `record_count` and its `count_change` from the last update."""
        return self._versions.read("counts").selectExpr(
            *map(quoted, self.columns), "record_count", "count_change"
        )

    def apply(self, changes: DataFrame) -> None:
        """Commit a new version that moves each changed record from its old group's count to its new one."""
        key = CompositeKey.of(
            build_history(self._originals, changes, self.columns), self.columns
        )
        updates = get_changed_states(changes, self.columns)
        with using_settings(changes.sparkSession, PRESERVE_PARTITIONING_CONF):
            incoming = checkpoint(
                self._buckets.align(
                    get_latest_states(key.combine(updates), [COMPOSITE_KEY_COLUMN])
                )
            )
        changed_ids = incoming.select(RECORD_ID).hint("shuffle_hash")
        is_first_update = self._versions.latest() == 1
        applied = (
            updates.limit(0)
            if is_first_update
            else self._versions.read_bucketed("applied", updates.schema)
        )

        prior_updates, originals = (
            key.combine(df.join(changed_ids, RECORD_ID, "left_semi"))
            for df in (applied, self._originals)
        )
        existing = prior_updates.unionByName(originals, allowMissingColumns=True)
        states = existing.selectExpr("*", "true AS is_known").unionByName(
            incoming, allowMissingColumns=True
        )
        transitions = classify_transitions(
            compute_transitions(
                states, f"struct({COMPOSITE_KEY_COLUMN})", is_old="is_known"
            )
        )

        deltas = transitions.where("flow != 'stayed'").selectExpr(
            COMPOSITE_KEY_COLUMN, "0L AS stored", "IF(flow = 'left', -1, 1) AS delta"
        )
        stored = key.combine(self.counts()).selectExpr(
            COMPOSITE_KEY_COLUMN, "record_count AS stored", "0 AS delta"
        )
        agg_exprs = "sum(stored + delta) AS record_count", "sum(delta) AS count_change"
        counts = aggregate(
            stored.unionByName(deltas), [COMPOSITE_KEY_COLUMN], *agg_exprs
        )
        upserts = self._buckets.align(
            get_latest_states(
                prior_updates.unionByName(incoming), [COMPOSITE_KEY_COLUMN]
            )
        )
        self._versions.append(
            counts=key.separate(counts.where("record_count > 0")),
            applied=applied.join(changed_ids, RECORD_ID, "left_anti").unionByName(
                key.separate(upserts)
            ),
        )
