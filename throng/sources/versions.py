"""Versioned storage for job state, with idempotent commits."""

import uuid
from collections import defaultdict, deque
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from throng.toolkit.buckets import BucketSpec
from throng.toolkit.execution import run_concurrently
from throng.toolkit.folders import create_marker, matching_paths, remove_own_folder

_COMMIT_MARKER = "_COMMITTED"


class VersionedStore:
    """A folder of numbered versions, each a set of Parquet tables committed atomically.

    Each attempt writes to its own folder and creates a commit marker last. Readers ignore attempts
    without a marker, so an interrupted run needs no cleanup and no atomic rename is required.
    The store assumes a single writer, which caches the folder listing after its first commit.
    Tables listed in `bucketed` are written with their bucket spec.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.bucketed: dict[str, BucketSpec] = {}
        self._schemas = {}
        self._known: dict[int, str] | None = None
        self._written = defaultdict(deque)

    def latest(self) -> int | None:
        return max(self._committed(), default=None)

    def has(self, version_no: int) -> bool:
        return version_no in self._committed()

    def commit(self, version_no: int, **tables: DataFrame) -> None:
        """Write the tables as version `version_no`, unless that version is already committed."""
        self._schemas |= {name: df.schema for name, df in tables.items()}
        committed = self._committed()
        if version_no in committed:
            return
        attempt_path = f"{self.folder}/{version_no:010d}-{uuid.uuid4().hex}"
        run_concurrently(
            self.spark,
            [
                partial(self._write, name, df, attempt_path)
                for name, df in tables.items()
            ],
        )
        # Invalidate the cache first: if marker creation fails, only a listing can show whether it exists.
        self._known = None
        create_marker(self.spark, f"{attempt_path}/{_COMMIT_MARKER}")
        committed[version_no] = attempt_path
        self._known = committed
        for name in tables:
            self._written[name].append(f"{attempt_path}/{name}")

    def append(self, **tables: DataFrame) -> None:
        """Commit the tables as the next version."""
        self.commit(max(self._committed(), default=-1) + 1, **tables)

    def retire(self, names: Iterable[str], keep: int) -> None:
        """Delete all but the last `keep` versions of the named tables. Only affects versions this instance wrote."""
        for name in names:
            while len(self._written[name]) > keep:
                remove_own_folder(self.spark, self._written[name].popleft())

    def read(self, name: str, version_no: int | None = None) -> DataFrame:
        """Read a table at the given version, defaulting to the latest."""
        return self._reader(name).parquet(self._table(name, version_no))

    def read_bucketed(
        self, name: str, schema: StructType, version_no: int | None = None
    ) -> DataFrame:
        """Read a table like `read`, but let Spark take advantage of its bucketing."""
        return self.bucketed[name].read(
            self.spark, self._table(name, version_no), schema
        )

    def read_all(self, name: str) -> DataFrame:
        """Read the union of all committed versions of a table."""
        return self._reader(name).parquet(*self._tables(name))

    def _write(self, name: str, df: DataFrame, attempt_path: str) -> None:
        if name in self.bucketed:
            self.bucketed[name].write(df, f"{attempt_path}/{name}")
        else:
            df.write.parquet(f"{attempt_path}/{name}")

    def _reader(self, name: str) -> DataFrameReader:
        """Return a reader that uses the cached schema, if any, to avoid a schema inference job."""
        return (
            self.spark.read.schema(self._schemas[name])
            if name in self._schemas
            else self.spark.read
        )

    def _table(self, name: str, version_no: int | None) -> str:
        return (
            self._tables(name)[-1]
            if version_no is None
            else f"{self._committed()[version_no]}/{name}"
        )

    def _tables(self, name: str) -> list[str]:
        committed = self._committed()
        if not committed:
            raise FileNotFoundError(f"{self.folder} holds no committed version")
        return [f"{committed[version_no]}/{name}" for version_no in sorted(committed)]

    def _committed(self) -> dict[int, str]:
        if self._known is not None:
            return self._known
        markers = matching_paths(self.spark, f"{self.folder}/*/{_COMMIT_MARKER}")
        attempt_paths = [marker.rpartition("/")[0] for marker in markers]
        return {
            int(path.rpartition("/")[2].partition("-")[0]): path
            for path in attempt_paths
        }
