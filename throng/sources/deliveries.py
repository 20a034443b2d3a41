"""Ingest CSV deliveries, rejecting each invalid delivery in full and loading the rest.

A delivery is an entry in the input folder: a file, or a folder of part files that each have a header.
The first pass shuffles one validation result per file, and the second reads the records. Both split large files
across tasks and parse lines with the same expression, so the loaded data is exactly what was validated.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from throng.errors import RefusedDelivery
from throng.functions.literals import literal, quoted
from throng.functions.text import split_csv_fields, parse_csv_value, unquote_field
from throng.sources.entries import entry_name_sql
from throng.sources.layout import CsvLayout
from throng.toolkit.frames import aggregate
from throng.toolkit.joins import SizedTable, join_lookup

log = logging.getLogger(__name__)

# A task reads its block in order, so a file's first line has the lowest id in the first block.
_POSITION = "IF(is_first_block, monotonically_increasing_id(), NULL) AS position"

# Spark silently strips a byte-order mark (BOM), so the line sizes add up to three bytes less
# than the file size, or two if the last line has no trailing newline.
_HAS_BOM = "max(file_bytes) - sum(line_bytes) IN (2, 3)"

_IS_VALID_FILE = "has_header AND malformed = 0"


@dataclass(frozen=True)
class IngestResult:
    """`records` holds the accepted records with their `file_name`; `refused` lists rejected deliveries and why."""

    records: DataFrame
    refused: DataFrame
    record_count: int
    refused_files: int

    def require_some(self) -> None:
        """Raise `RefusedDelivery` if files were rejected and no records remain."""
        if self.refused_files and not self.record_count:
            raise RefusedDelivery(
                f"no sound record was delivered: {self.refused.first().asDict()}"
            )


def read_deliveries(
    spark: SparkSession, path: str, layout: CsvLayout, all_or_nothing: bool = False
) -> IngestResult:
    """Validate every file against `layout`, then read the valid deliveries.

    Empty files and files that start with a BOM are treated as having no header. The second pass joins against
    only the rejected files, a lookup that stays small regardless of input size. With `all_or_nothing`,
    any rejected delivery raises `RefusedDelivery`.
    """
    lines_df = _read_lines(spark, path)
    is_header = f"line = {literal(layout.header)}"
    checked_df = lines_df.selectExpr(
        "*", _POSITION, f"{is_header} AS is_header", f"{layout.fault('line')} AS fault"
    )
    file_stats_df = aggregate(
        checked_df,
        ["_file"],
        f"min(position) <=> min(position) FILTER (WHERE is_header) AND NOT {_HAS_BOM} AS has_header",
        "count_if(line != '') AS filled_lines",
        "count_if(is_header OR fault IS NOT NULL) AS other_lines",
    ).selectExpr(
        "_file",
        "has_header",
        "filled_lines - other_lines AS records",
        "other_lines - int(has_header) AS malformed",
    )
    validation = _build_validation_results(lines_df, file_stats_df, path)

    records_df = lines_df.where(f"line != '' AND NOT {is_header}")
    if validation.figures["refused_files"]:
        rejected_files = validation.df.where("NOT is_accepted").select(
            "_file", "is_accepted"
        )
        rejected_files = (
            SizedTable(rejected_files, validation.size)
            if validation.is_small
            else rejected_files
        )
        records_df = join_lookup(records_df, rejected_files, ["_file"]).where(
            "is_accepted IS NULL"
        )
    fields_df = records_df.selectExpr(
        f"{entry_name_sql(spark, path, '_file')} AS file_name",
        f"{split_csv_fields('line')} AS _fields",
    )
    return _build_ingest_result(
        fields_df.selectExpr("file_name", *layout.values("_fields")),
        validation,
        path,
        all_or_nothing,
    )


def read_by_column_name(
    spark: SparkSession, path: str, columns: Sequence[str], all_or_nothing: bool = False
) -> IngestResult:
    """Read `columns` as strings from files of any layout, resolving them by name from each file's header.

    The header must contain each column exactly once, ignoring ASCII case, and every record must have as many fields
    as the header. Other columns are not validated, and a later line that repeats the header is treated as a record.
    """
    lines_df = _read_lines(spark, path)
    required_names = f"transform({literal(list(columns), 'array<string>')}, name -> {_ascii_lower_sql('name')})"
    # Only a line containing every column name can be the header, so shuffle the text of just those few lines.
    is_header_candidate = " AND ".join(
        f"contains(lower(line), lower({literal(name)}))" for name in columns
    )
    line_stats_df = aggregate(
        lines_df.selectExpr("*", _POSITION),
        [
            "_file",
            f"IF({is_header_candidate}, line, NULL) AS line",
            f"IF(line = '', NULL, size({split_csv_fields('line')})) AS width",
        ],
        "min(position) AS position",
        "count(*) AS n",
        "max(file_bytes) AS file_bytes",
        "sum(line_bytes) AS line_bytes",
    ).selectExpr(
        "*",
        "min_by(struct(line, width, n), position) OVER (PARTITION BY _file) AS header",
    )
    header_fields = split_csv_fields(r"IF(has_mark, '\uFEFF', '') || header")
    file_stats_df = aggregate(
        line_stats_df,
        ["_file", "header.line AS header", "header.n - 1 AS repeats"],
        f"{_HAS_BOM} AS has_mark",
        "sum(IF(width = header.width, n, 0)) - 1 AS records",
        "sum(IF(width != header.width, n, 0)) AS malformed",
    ).selectExpr(
        "*",
        f"transform({header_fields}, field -> {_ascii_lower_sql(unquote_field('field'))}) AS names",
        f"transform({required_names}, name -> int(array_position(names, name)) - 1) AS places",
        f"forall({required_names}, name -> array_size(filter(names, other -> other = name)) <=> 1) AS has_header",
    )
    validation = _build_validation_results(lines_df, file_stats_df.drop("names"), path)

    accepted_files = SizedTable(validation.df.where("is_accepted"), validation.size)
    records_df = join_lookup(
        lines_df.where("line != ''"), accepted_files, ["_file"], "inner"
    ).where("line != header")
    repeated_headers_df = accepted_files.df.selectExpr(
        "file_name", "places", "explode(array_repeat(header, int(repeats))) AS line"
    )
    fields_df = (
        records_df.select(repeated_headers_df.columns)
        .union(repeated_headers_df)
        .selectExpr("*", f"{split_csv_fields('line')} AS _fields")
    )
    value_exprs = (
        f"{parse_csv_value(f'get(_fields, places[{i}])')} AS {quoted(name)}"
        for i, name in enumerate(columns)
    )
    return _build_ingest_result(
        fields_df.selectExpr("file_name", *value_exprs),
        validation,
        path,
        all_or_nothing,
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines with file metadata.

    Files are listed only once, so a file that arrives between the two passes cannot bypass validation.
    """
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start = 0 AS is_first_block",
        "_metadata.file_size AS file_bytes",
        "octet_length(value) + 1 AS line_bytes",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def _build_validation_results(
    lines_df: DataFrame, file_stats_df: DataFrame, path: str
) -> SizedTable:
    """Return per-file stats with each delivery's `file_name` and `is_accepted` flag, adding rows for empty files."""
    spark = lines_df.sparkSession
    input_files = lines_df.inputFiles()

    def validate_deliveries(stats_df: DataFrame) -> SizedTable:
        named_df = stats_df.selectExpr(
            "*", f"{entry_name_sql(spark, path, '_file')} AS file_name"
        )
        return SizedTable.of(
            named_df.selectExpr(
                "*",
                f"bool_and({_IS_VALID_FILE}) OVER (PARTITION BY file_name) AS is_accepted",
            ),
            "coalesce(sum(IF(is_accepted, records, 0)), 0) AS record_count",
            "count_if(NOT is_accepted) AS refused_files",
            "count(*) AS files",
        )

    validation = validate_deliveries(file_stats_df)
    if validation.figures["files"] == len(input_files):
        return validation
    nonempty_df = validation.df.select(file_stats_df.columns)
    all_files_df = spark.createDataFrame(pa.table({"uri": input_files})).selectExpr(
        "replace(uri, ':///', ':/') AS _file", "false AS has_header", "0L AS malformed"
    )
    return validate_deliveries(
        nonempty_df.unionByName(
            all_files_df.join(nonempty_df, "_file", "left_anti"),
            allowMissingColumns=True,
        )
    )


def _build_ingest_result(
    records_df: DataFrame, validation: SizedTable, path: str, all_or_nothing: bool
) -> IngestResult:
    rejected_df = aggregate(
        validation.df.where("NOT is_accepted"),
        ["file_name"],
        "bool_and(has_header) AS has_header",
        "sum(malformed) AS malformed_records",
    )
    if rejected_count := validation.figures["refused_files"]:
        if all_or_nothing:
            raise RefusedDelivery(
                f"{rejected_count} files in {path} are refused, such as {rejected_df.first().file_name}"
            )
        log.warning("refused files in %s: %d", path, rejected_count)
    return IngestResult(
        records_df, rejected_df, validation.figures["record_count"], rejected_count
    )


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
