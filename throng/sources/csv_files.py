"""Read and write CSV folders. Values round-trip exactly, except that empty strings become null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from throng.toolkit.frames import add_pushdown_barrier

# Quotes are escaped by doubling (RFC 4180), so backslashes are literal. Surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers. A malformed record or a header that does not match `schema` fails the job.

    Without a schema, `infer_types` infers column types with an extra scan; otherwise all columns are strings.
    Values with line breaks require `multiline`, which forces each file to be read by a single task.
    """
    reader = spark.read.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    if multiline:
        reader = reader.options(multiLine=True, lineSep="\n")
    df = reader.csv(path, schema=schema, inferSchema=infer_types)
    # Prevent column pruning, which would hide malformed values in columns that a query does not use.
    return add_pushdown_barrier(df, df.columns)


def write_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write CSV files, each with a header, to a new folder. Fails if the folder already exists.

    `single_file` sends all rows through one task, and is meant for small results.
    """
    (df.repartition(1) if single_file else df).write.options(
        **CSV_OPTIONS, lineSep="\n"
    ).csv(folder)
