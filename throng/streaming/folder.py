"""Storage for a streaming job's offsets, state and output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from throng.sources.versions import VersionedStore


class StreamFolder:
    """The working folder of one streaming job. Restarting from it neither loses nor duplicates rows.

    With a trigger `interval` such as '1 minute' the job keeps running; otherwise it processes the available
    data and stops. Each run retains the last `state_versions` versions of the state it writes, or all of
    them if that is None. Output is never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interval: str | None = None,
        state_versions: int | None = 10,
    ):
        if state_versions is not None and state_versions < 1:
            raise ValueError("the latest state must be kept")
        self.spark = spark
        self.path = path
        self.versions = VersionedStore(spark, f"{path}/batches")
        self.keeps_running = bool(interval)
        self._state_versions = state_versions
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def append(self, stream: DataFrame, name: str) -> StreamingQuery:
        """Append the stream to the table `name` through Spark's exactly-once file sink."""
        return self._writer(stream, name).format("parquet").start(f"{self.path}/{name}")

    def read_appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def commit_batches(
        self,
        stream: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], dict[str, DataFrame]],
        state: Sequence[str],
    ) -> StreamingQuery:
        """Process each micro-batch into named tables and commit them atomically to `versions` under the batch ID.

        The tables named in `state` supersede their earlier versions. A batch that returns no tables commits nothing.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.versions.has(batch_id):
                # A replayed batch must still be evaluated so that upstream stateful operators save their state.
                batch_df.write.format("noop").mode("append").save()
            elif tables := process_batch(batch_df, batch_id):
                self.versions.commit(batch_id, **tables)
                if self._state_versions:
                    self.versions.retire(state, self._state_versions)

        return (
            self._writer(stream, "batches")
            .outputMode(output_mode)
            .foreachBatch(commit_batch)
            .start()
        )

    def _writer(self, stream: DataFrame, name: str) -> DataStreamWriter:
        return stream.writeStream.trigger(**self._trigger).option(
            "checkpointLocation", f"{self.path}/offsets/{name}"
        )


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch at every trigger without adding rows, so time-based logic runs while the stream is idle."""
    heartbeat_df = stream.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return stream.unionByName(
        heartbeat_df.where("value < 0").select(), allowMissingColumns=True
    )
