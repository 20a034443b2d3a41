"""Serialize WARC records (ISO 28500) and recover all valid records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
READ_AHEAD = 4 * 1024 * 1024

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_LINE_BYTES = 10
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
# A header ends at a blank line. It is malformed if a control character or the next record comes first.
_HEADER_STOP = re.compile(BLANK_LINE + rb"|[\x00-\x08]|\n" + _VERSION_LINE.pattern)
_MAX_MATCH_BYTES = 16
_REQUIRED_NAMES = [b"content-length", b"warc-date", b"warc-record-id", b"warc-type"]
_REQUIRED_FIELD = re.compile(rb"\n(%b):" % b"|".join(_REQUIRED_NAMES), re.IGNORECASE)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 16 * 1024


@dataclass(frozen=True)
class Record:
    """A validated record. If it is compressed, `start` and `end` are the offsets of its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class Gap:
    """A byte range outside any valid record, with the first validation error found in it."""

    start: int
    end: int
    fault: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The argument names the failed check."""


class _BufferedReader:
    """Random-access reader with a read-ahead buffer, since every read of a remote file is a request."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self._start, self._buffer = 0, b""

    def read(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        if count <= 0:
            return b""
        if not self._start <= offset <= self._start + len(self._buffer) - count:
            fetch_size = min(max(count, READ_AHEAD), self.size - offset)
            self._start, self._buffer = offset, self.file.read_at(fetch_size, offset)
        return self._buffer[offset - self._start : offset - self._start + count]

    def find(self, pattern: re.Pattern, offset: int, stop: int) -> int:
        """Return the offset of the next match, or `stop` if no match starts before it."""
        for start in range(offset, stop, _CHUNK_BYTES):
            match = pattern.search(self.read(start, _CHUNK_BYTES + _MAX_MATCH_BYTES))
            if match and match.start() < _CHUNK_BYTES:
                return min(start + match.start(), stop)
        return stop


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(data: bytes, level: int) -> bytes:
    return zlib.compress(data, level, _GZIP_WBITS)


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_digest(labelled_digest: str) -> tuple[str, bytes | None]:
    """Return the algorithm and the digest decoded from hex or base32. The digest is None if it cannot be decoded."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return algorithm, None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        return algorithm, None


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header into a dict keyed by lowercase name."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def content_length(fields: Mapping[str, str]) -> int | None:
    length = fields.get("content-length", "")
    return int(length) if re.fullmatch(r"[0-9]{1,18}", length) else None


def recover_records(
    file: pa.NativeFile, start: int = 0, stop: int | None = None
) -> Iterator[Record | Gap]:
    """Yield the valid records and gaps that together cover an uncompressed or multi-member gzip file.

    After a validation error, reading resumes at the next gzip magic number or version line that starts a valid record.
    Only records that begin in [`start`, `stop`) are read, each in full even if it extends past `stop`.
    """
    reader, offset = _BufferedReader(file), start
    stop = reader.size if stop is None else stop
    gap_start, fault = start, None
    while offset < stop:
        try:
            is_gzip = reader.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            records = (
                _read_gzip_member(reader, offset)
                if is_gzip
                else [_read_record(reader, offset)]
            )
        except _CorruptRecordError as error:
            fault = fault or str(error)
            offset = reader.find(_RECORD_START, offset + 1, stop)
            continue
        if fault:
            yield Gap(gap_start, offset, fault)
        yield from records
        offset = records[-1].end
        gap_start, fault = offset, None
    if fault:
        yield Gap(gap_start, stop, fault)


def _read_gzip_member(reader: _BufferedReader, start: int) -> list[Record]:
    decompressor, chunks, end = zlib.decompressobj(_GZIP_WBITS), [], start
    while not decompressor.eof:
        compressed = reader.read(end, _CHUNK_BYTES)
        if not compressed:
            raise _CorruptRecordError("truncated")
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error:
            raise _CorruptRecordError("bad_member") from None
        end += len(compressed) - len(decompressor.unused_data)
    member_reader = _BufferedReader(pa.BufferReader(b"".join(chunks)))
    records = [_read_record(member_reader, 0)]
    while records[-1].end < member_reader.size:
        records.append(_read_record(member_reader, records[-1].end))
    return [Record(start, end, record.fields, record.block) for record in records]


def _read_record(reader: _BufferedReader, start: int) -> Record:
    if not _VERSION_LINE.match(reader.read(start, _VERSION_LINE_BYTES)):
        raise _CorruptRecordError("no_version_line")
    header_end = reader.find(_HEADER_STOP, start, reader.size)
    if reader.read(header_end, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError(
            "truncated" if header_end == reader.size else "bad_header"
        )
    header = reader.read(start, header_end - start)
    fields = parse_fields(header)
    length = content_length(fields)
    # A truncated header runs into the next one, which shows up as a duplicate field or a line with no field name.
    required = sorted(name.lower() for name in _REQUIRED_FIELD.findall(header))
    if (
        length is None
        or required != _REQUIRED_NAMES
        or any("/" in name for name in fields)
    ):
        raise _CorruptRecordError("bad_header")
    block_start = header_end + len(BLANK_LINE)
    end = block_start + length + len(BLANK_LINE)
    if end > reader.size:
        raise _CorruptRecordError("truncated")
    # Check the record terminator first, so a corrupt length never loads a large part of the file into memory.
    if reader.read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    block = reader.read(block_start, length)
    algorithm, digest = parse_digest(fields.get("warc-block-digest", ""))
    if (
        algorithm in _DIGEST_ALGORITHMS
        and hashlib.new(algorithm, block).digest() != digest
    ):
        raise _CorruptRecordError("bad_digest")
    return Record(start, end, fields, block)
