"""Round-trip tests for WARC archives. All pages and corruption are synthetic."""

import gzip
import hashlib
import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import with_task_failures, random_text, with_conflicting_columns
from tests.support.tables import collect_row_counts
from throng.llm import warc_records
from throng.llm.warc import extract_page_id, read_warc, recover_archives, write_warc
from throng.llm.warc_records import (
    Gap,
    Record,
    gzip_member,
    serialize_record,
    recover_records,
)

BLOCKS = [random_text(random.Random(seed), 20 * seed).encode() for seed in range(6)]
JUNK = st.binary(max_size=40) | st.just(b"\x1f\x8b\x08WARC/1.0\r\n")


def make_warc_record(block, record_id=0):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return serialize_record(headers, block)


def parse_parts(data):
    parts = list(recover_records(pa.BufferReader(data)))
    assert [0, *(part.end for part in parts)] == [
        *(part.start for part in parts),
        len(data),
    ]
    return parts


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 300), JUNK)
def test_recovers_all_intact_records(is_gzipped, relative_offset, deleted_bytes, junk):
    records = [
        (
            gzip_member(make_warc_record(block), 6)
            if is_gzipped
            else make_warc_record(block)
        )
        for block in BLOCKS
    ]
    data = b"".join(records)
    offset = int(relative_offset * len(data))
    recovered = [
        part.block
        for part in parse_parts(data[:offset] + junk + data[offset + deleted_bytes :])
        if isinstance(part, Record)
    ]
    spans = pairwise(accumulate(map(len, records), initial=0))
    intact = [
        block
        for block, (start, end) in zip(BLOCKS, spans)
        if end <= offset or start >= offset + deleted_bytes
    ]
    assert set(intact) <= set(recovered) <= set(BLOCKS)


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (b"junk" * 10_000, "no_version_line"),
        (make_warc_record(b"abc").replace(b"WARC-Type", b"WARC-Typo"), "bad_header"),
        (make_warc_record(b"abc")[:40], "bad_header"),
        (make_warc_record(b"abc").replace(b"Length: 3", b"Length: 2"), "bad_length"),
        (
            make_warc_record(b"abc").replace(b"Length: 3", b"Length: 999999999999"),
            "truncated",
        ),
        (make_warc_record(b"abc").replace(b"abc", b"abd"), "bad_digest"),
        (gzip_member(make_warc_record(b"abc"), 6)[:-8] + bytes(8), "bad_member"),
    ],
    ids=range(7),
)
def test_gap_reports_failed_validation_check(monkeypatch, damaged, fault):
    monkeypatch.setattr(warc_records, "READ_AHEAD", 64)
    before = make_warc_record(b"before")
    after = make_warc_record(b"after")
    first, gap, last = parse_parts(before + damaged + after)
    assert (first.block, gap, last.block) == (
        b"before",
        Gap(len(before), len(before + damaged), fault),
        b"after",
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_edge_case_pages_round_trip_with_task_retries(
    spark, session_settings, tmp_path, gzip_level
):
    large = "é" * 500
    small = "x" * 999
    nested = make_warc_record(b"inner").decode()
    rows = [(n, "http://a/", large) for n in [1, 2, 2, 9, 9, None]] + [
        (3, None, small),
        (4, "", small),
        (5, "", None),
    ]
    rows += [
        (6, "http://a/\r\n\r\nWARC-Type: é>", nested),
        (-7, "u" * 100_000, "long " * 1_000_000),
    ]
    rows += [(8, "x://WARC/1.1", "")]
    folder = f"{tmp_path}/archives 100%"
    with session_settings({"spark.throng.broadcastBytes": "0"} if gzip_level else {}):
        pages = create_pages_df(spark, rows)
        files = write_warc(
            pages if gzip_level else with_task_failures(pages),
            folder,
            gzip_level=gzip_level,
        ).collect()
    assert sum(file.records for file in files) == len(rows)

    actual_df = read_warc(spark, folder).withColumns(
        {name: extract_page_id(F.col(name)) for name in ("record_id", "refers_to")}
    )
    expected = []
    for page_id, _, html in rows:
        body = (html or "").encode()
        stored_fields = (
            ("revisit", 9, None)
            if html == large and page_id != 9
            else ("response", None, body)
        )
        expected.append(
            (page_id, None, len(body), hashlib.sha1(body).hexdigest(), *stored_fields)
        )
    columns = (
        "record_id",
        "fault",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sorted(map(tuple, actual_df.select(*columns).collect()), key=str) == sorted(
        expected, key=str
    )
    for archive in tmp_path.glob("*/part-*.gz"):
        assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_warc(pages, folder)


def test_recovery_outputs_records_and_gaps(spark, tmp_path):
    members = [
        gzip_member(make_warc_record(block, record_id), 6)
        for record_id, block in enumerate(BLOCKS)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(
        members[0] + members[1][:50] + members[2] + members[3][:-1]
    )
    (tmp_path / "in" / "empty.warc").touch()
    records, gaps = recover_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_row_counts(records.select("record_id", "payload")) == {
        ("urn:x:0", BLOCKS[0]): 1,
        ("urn:x:2", BLOCKS[2]): 1,
    }
    last_offset = len(members[0]) + 50 + len(members[2])
    assert sorted(gaps.select("offset", "length").collect()) == [
        (len(members[0]), 50),
        (last_offset, len(members[3]) - 1),
    ]


@pytest.mark.parametrize("split_bytes", [700, 5_000])
def test_split_read_matches_whole_file_read(spark, tmp_path, split_bytes):
    rng = random.Random(1)
    records = [make_warc_record(block) for block in BLOCKS]
    nested = make_warc_record(make_warc_record(b"inner") * 10)
    junk = b"junk" * 600
    parts = [
        *records,
        *(gzip_member(record, 6) for record in records),
        nested,
        gzip_member(nested, 0),
        junk,
        records[3][:300],
    ]
    for name in "ab":
        (tmp_path / f"{name}.warc").write_bytes(
            b"".join([junk, *rng.sample(parts * 3, 3 * len(parts)), junk])
        )
    (tmp_path / "small.warc").write_bytes(records[0])
    unsplit_df = read_warc(spark, str(tmp_path))
    split_df = read_warc(spark, str(tmp_path), split_bytes=split_bytes)
    assert collect_row_counts(split_df) == collect_row_counts(unsplit_df)
    assert (
        split_df.where("file LIKE '%/a.warc'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 3
    )


def test_empty_input(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), f"{tmp_path}/none").collect() == []
    assert [
        df.collect()
        for df in recover_archives(spark, f"{tmp_path}/none", f"{tmp_path}/out")
    ] == [[], []]
