"""WARC I/O: a writer that deduplicates payloads and a reader that recovers records from corrupt files.

Tasks stream the files directly, one record at a time, on any file system that Arrow supports.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, quote_from_bytes

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throng.llm.columns import quoted_col, utf8_col
from throng.llm.tables import materialize
from throng.llm.tasks import map_rows
from throng.llm.warc_records import (
    BLANK_LINE,
    Gap,
    Record,
    content_length,
    gzip_member,
    format_sha1_digest,
    parse_digest,
    parse_fields,
    serialize_record,
    recover_records,
)
from throng.toolkit.folders import create_folder, create_marker
from throng.toolkit.joins import join_lookup

MIN_REVISIT_BYTES = 1000

# Splitting a file across tasks needs an extra pass, which this threshold avoids for typical 1 GB archives.
SPLIT_BYTES = 2 * 1024**3

_LOCATION_COLUMNS = ("file string", "offset bigint", "length bigint", "fault string")
_RECORD_COLUMNS = (
    "record_type string",
    "record_id string",
    "refers_to string",
    "url string",
    "captured_at string",
    "payload_bytes bigint",
    "payload_digest string",
    "payload binary",
)
_COPIED_FIELDS = (
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-target-uri",
    "warc-date",
)
_PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + BLANK_LINE
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per row to a new `folder`, and return the `file`, `records` and `bytes` written.

    Among pages sharing a payload of at least `min_revisit_bytes`, every row with the largest id is stored as a
    response record and the rest as revisit records that refer to it. A null `html` becomes an empty payload,
    a null URL is omitted, and a page with a null id is never the target of a revisit. Each record is a separate
    gzip member, or uncompressed if `gzip_level` is None. Empty input produces a folder with no archives.
    Pages may be of any length, and other columns are not read.

    Each partition is written to a temporary file and renamed on completion, so a retried task overwrites its
    own output and never duplicates records. `_SUCCESS` marks the folder as complete.
    """
    spark = pages.sparkSession
    folder = create_folder(spark, folder)
    rows = pages.select(
        quoted_col(page_id).alias("id"),
        quoted_col(url).cast("binary").alias("url"),
        utf8_col(html).alias("body"),
    )
    # SHA-1 collisions can be crafted, so deduplicate by SHA-256 even though the records store SHA-1 digests.
    rows = rows.withColumn("content", F.unhex(F.sha2("body", 256)))
    responses = (
        rows.where(F.length("body") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("id").alias("response_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    records = join_lookup(
        rows, materialize(responses.drop("copies")), ["content"]
    ).select("id", "url", "body", F.nullif("response_id", "id"))
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archive, folder=folder, date=date, gzip_level=gzip_level
    )
    files = materialize(
        map_rows(records, write_partition, "file string, records bigint, bytes bigint")
    )
    create_marker(spark, f"{folder}/_SUCCESS")
    return files.df


def read_warc(
    spark: SparkSession,
    path: str,
    with_payloads: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the files at `path` into one row per valid record and one per gap (corrupt byte range).

    All rows have `file`, `offset` and `length`. Gap rows have the `fault` detected at their start, and nulls
    elsewhere. Record rows have a null fault, plus `record_type`, `record_id`, `refers_to`, `url`, `captured_at`,
    `payload_bytes`, `payload_digest` (hex SHA-1) and, if requested, `payload`. Revisit records have no payload
    and report their declared size and digest. Empty files produce no rows. Files larger than `split_bytes`
    are split across tasks, yielding the same records and gaps as a sequential read.

    If a corrupt record contains an uncompressed archive, the nested records are recovered like any others.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    is_large = F.col("length") > split_bytes
    splits = files.where(~is_large).selectExpr("path", "0L AS start", "length AS stop")
    if not files.where(is_large).isEmpty():
        splits = splits.union(
            _split_at_record_boundaries(files.where(is_large), split_bytes)
        )
    schema = ", ".join(_LOCATION_COLUMNS + _RECORD_COLUMNS)
    return map_rows(
        splits, partial(_read_archives, with_payloads=with_payloads), schema
    )


def recover_archives(
    spark: SparkSession, path: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the archives once into a Parquet table in `folder`; return the recovered records and quarantined gaps."""
    status = F.when(F.col("fault").isNull(), "recovered").otherwise("quarantined")
    rows = read_warc(spark, path).withColumn("status", status)
    rows.write.partitionBy("status").parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder)
    return (
        stored.where("status = 'recovered'").drop("status", "fault"),
        stored.where("status = 'quarantined'").select(
            "file", "offset", "length", "fault"
        ),
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the integer page id from a record id generated by `write_warc`; return null for other ids."""
    return F.regexp_extract(record_id, f"^{_PAGE_URN}(.*)", 1).try_cast("long")


def _write_archive(
    pages: Iterator[tuple], folder: str, date: str, gzip_level: int | None
) -> Iterator[tuple]:
    first_page = next(pages, None)
    if first_page is None:
        return
    file_system, location = _resolve_filesystem(folder)
    name = f"part-{TaskContext.get().partitionId():06d}.warc{'' if gzip_level is None else '.gz'}"
    tmp_path = f"{location}/_{name}.{uuid.uuid4().hex}"
    num_records = num_bytes = 0
    with file_system.open_output_stream(
        tmp_path, compression=None, buffer_size=2**20
    ) as archive:
        for page in chain([first_page], pages):
            record = _build_page_record(*page, date)
            num_bytes += archive.write(
                record if gzip_level is None else gzip_member(record, gzip_level)
            )
            num_records += 1
    file_system.move(tmp_path, f"{location}/{name}")
    yield f"{folder}/{name}", num_records, num_bytes


def _build_page_record(
    page_id: int | None,
    url: bytes | None,
    body: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    is_revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else f"<{_PAGE_URN}{quote(str(page_id))}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": (
            None if url is None else quote_from_bytes(url, _URI_PUNCTUATION)
        ),
        "WARC-Payload-Digest": format_sha1_digest(hashlib.sha1(body).digest()),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_PAGE_URN}{quote(str(refers_to))}>",
        }
    return serialize_record(
        fields, _HTTP_HEADER % len(body) + (b"" if is_revisit else body)
    )


def _split_at_record_boundaries(files: DataFrame, split_bytes: int) -> DataFrame:
    """Divide files into splits (`path`, `start`, `stop`) aligned with the record boundaries of a sequential read.

    Each byte range is first scanned speculatively, assuming its first valid record starts at such a boundary. This
    fails if the previous range's last record extends past that point, e.g. when a payload contains an archive. Those
    ranges are rescanned from the end of that record until every range is consistent with its predecessor.
    """
    starts = f"explode(sequence(0L, length - 1, {split_bytes:d}L)) AS start"
    ranges = files.selectExpr("*", starts).selectExpr(
        "path",
        "start",
        f"least(start + {split_bytes:d}L, length) AS stop",
        "true AS is_stale",
    )
    while num_stale := (
        table := materialize(ranges, "count_if(is_stale) AS stale")
    ).figures["stale"]:
        stale = (
            table.df.where("is_stale")
            .select("path", "start", "stop")
            .repartitionByRange(num_stale, "path", "stop")
        )
        ranges = (
            map_rows(
                stale,
                _find_record_boundaries,
                "path string, start bigint, stop bigint, first bigint, resume bigint",
            )
            .unionByName(table.df.where("NOT is_stale"), allowMissingColumns=True)
            .withColumn(
                "arrival",
                F.expr("lag(resume, 1, 0) OVER (PARTITION BY path ORDER BY stop)"),
            )
            .withColumn(
                "is_stale", F.expr("arrival NOT BETWEEN start AND nvl(first, resume)")
            )
            .selectExpr(
                "path", "arrival AS start", "stop", "first", "resume", "is_stale"
            )
        )
    boundaries = table.df.selectExpr(
        "path", "IF(start = 0, 0, first) AS start"
    ).dropna()
    splits = boundaries.withColumn(
        "stop", F.expr("lead(start) OVER (PARTITION BY path ORDER BY start)")
    )
    return splits.repartitionByRange(table.figures["rows"], "path", "start")


def _find_record_boundaries(ranges: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each range with the offset of its first record, if any, and the offset where reading resumes after it."""
    for path, start, stop in ranges:
        file_system, location = _resolve_filesystem(path)
        first_offset = None
        resume_offset = max(start, stop)
        with file_system.open_input_file(location) as archive:
            for segment in recover_records(archive, start, stop):
                resume_offset = max(resume_offset, segment.end)
                if first_offset is None and isinstance(segment, Record):
                    first_offset = segment.start
        yield path, start, stop, first_offset, resume_offset


def _read_archives(stretches: Iterator[tuple], with_payloads: bool) -> Iterator[tuple]:
    for path, start, stop in stretches:
        file_system, location = _resolve_filesystem(path)
        with file_system.open_input_file(location) as archive:
            for segment in recover_records(archive, start, stop):
                file_range = path, segment.start, segment.end - segment.start
                if isinstance(segment, Gap):
                    yield *file_range, segment.fault, *[None] * len(_RECORD_COLUMNS)
                else:
                    raw_values = (segment.fields.get(name) for name in _COPIED_FIELDS)
                    size, digest, payload = _extract_payload(segment)
                    header_values = (
                        value and value.strip("<>") for value in raw_values
                    )
                    yield *file_range, None, *header_values, size, digest, (
                        payload if with_payloads else None
                    )


def _extract_payload(record: Record) -> tuple[int | None, str | None, bytes | None]:
    """Return the payload's size, SHA-1 digest and bytes, with None for any the record does not provide."""
    http_header, payload = b"", record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(BLANK_LINE)
    if record.fields["warc-type"] != "revisit":
        return len(payload), hashlib.sha1(payload).hexdigest(), payload
    algorithm, digest = parse_digest(record.fields.get("warc-payload-digest", ""))
    return (
        content_length(parse_fields(http_header)),
        digest.hex() if algorithm == "sha1" and digest else None,
        None,
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )
