"""Parquet tables bucketed by a key, so that joins on that key do not shuffle them."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BucketSpec:
    key: str
    count: int

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the bucket layout."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write a bucketed table. Partition `df` by the key first, as each task writes one file per bucket it holds."""
        with _temporary_table_name(df.sparkSession) as table_name:
            df.write.bucketBy(self.count, self.key).saveAsTable(
                table_name, "parquet", path=path
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed table. The schema is required because an empty table has no files to infer it from."""
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table_name:
            bucket_clause = f"CLUSTERED BY ({self.key}) INTO {self.count:d} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. The table is external, so dropping it preserves the data files.
    """
    table_name = f"throng_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
