"""Tests for WARC reading and writing. All archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from coppice.llm.warc_reader import (
    assemble_captures,
    metadata_field,
    read_captures,
    read_records,
    with_original,
)
from coppice.llm.warc_writer import PAGE_ID_FIELD, write_pages
from tests.llm.corpus import PAGES, collect_row_counts, table, with_clashing_columns


def build_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    lines = ["WARC/1.0", f"warc-type: {record_type}", f"WARC-Record-ID: <{record_id}>"]
    lines += [
        f"WARC-Concurrent-To:\r\n <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    lines += [
        f"WARC-Target-URI: <http://{record_id}.test/>",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_assembles_captures_across_files_regardless_of_link_direction(spark, tmp_path):
    input_dir = tmp_path / "a b%20"
    input_dir.mkdir()
    plain_records = [
        build_warc_record("warcinfo", "info"),
        build_warc_record("metadata", "m3", "m2"),
        build_warc_record("request", "q1", "r1"),
        build_warc_record("response", "r2", "q2", "m4", block=b"two"),
        build_warc_record("request", "lost", "missing"),
        build_warc_record("metadata", "loop", "loop"),
    ]
    gzip_records = [
        build_warc_record("response", "r1", "q1", block=b"one\r\n\r\nWARC/1.0\r\n"),
        build_warc_record("metadata", "m1", "r1"),
        build_warc_record("metadata", "m1", "r1"),
        build_warc_record("metadata", "m2", "q1"),
        build_warc_record("request", "q2"),
        build_warc_record("metadata", "m4"),
        build_warc_record("resource", "r3", "r1"),
    ]
    (input_dir / "plain.warc").write_bytes(b"".join(plain_records))
    (input_dir / "zipped.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )

    records_df = with_clashing_columns(read_records(spark, str(input_dir)))
    captures_df = assemble_captures(records_df).select(
        "target_uri", "response.payload", "requests.record_id", "metadata.record_id"
    )
    assert sorted(captures_df.collect()) == [
        ("http://loop.test/", None, [], ["<loop>"]),
        ("http://lost.test/", None, ["<lost>"], []),
        (
            "http://r1.test/",
            b"one\r\n\r\nWARC/1.0\r\n",
            ["<q1>"],
            ["<m1>", "<m2>", "<m3>"],
        ),
        ("http://r2.test/", b"two", ["<q2>"], ["<m4>"]),
        ("http://r3.test/", b"", [], []),
    ]


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_pages_round_trip_through_revisit_records(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr("coppice.llm.warc_writer.MAX_BROADCAST_BYTES", max_broadcast)
    large_html = "<p>é</p>\r\n\r\n" * 9
    output_dir = str(tmp_path / "out")
    pages = [
        (None, "http://a.test/", large_html),
        (2, "http://c.test/", large_html),
        (2, "http://b.test/é \r\nWARC-Type: x", large_html),
        (3, None, "tiny"),
        (3, None, "tiny"),
        (4, "", "tiny"),
    ]
    captured_at = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    pages_df = with_clashing_columns(table(spark, pages, PAGES))
    write_pages(pages_df, output_dir, min_revisit_bytes=5, captured_at=captured_at)

    captures_df = with_original(read_captures(spark, output_dir), "response.payload")
    html = F.coalesce("original.payload", "response.payload").cast("string")
    complete_df = captures_df.filter(
        (F.col("captured_at") == captured_at) & (F.size("requests") == 1)
    )
    result_df = complete_df.select(
        metadata_field(PAGE_ID_FIELD), "target_uri", "response.record_type", html
    )
    assert collect_row_counts(result_df) == Counter(
        [
            (None, "http://a.test/", "revisit", large_html),
            ("2", "http://c.test/", "revisit", large_html),
            (
                "2",
                "http://b.test/%C3%A9%20%0D%0AWARC-Type:%20x",
                "response",
                large_html,
            ),
            ("3", "about:blank", "response", "tiny"),
            ("4", "about:blank", "response", "tiny"),
        ]
    )


def test_writes_one_gzip_member_per_record_and_rejects_existing_output(spark, tmp_path):
    pages_df, output_dir = (
        table(spark, [(1, "http://a.test/b?c#d", "x")], PAGES),
        tmp_path / "out",
    )
    write_pages(pages_df, str(output_dir))
    (archive,) = output_dir.iterdir()
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [member.split(b"\r\n")[:2] for member in members] == [
        [b"WARC/1.1", b"WARC-Type: " + record_type]
        for record_type in (b"request", b"response", b"metadata")
    ]
    assert members[0].endswith(b"GET /b?c HTTP/1.1\r\nHost: a.test\r\n\r\n\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_pages(pages_df, str(output_dir))


@pytest.mark.parametrize(
    "content", [b"<html>", build_warc_record("response", "r", block=b"0123456789")[:-9]]
)
def test_corrupt_archive_raises_error(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(PythonException, match="broken.warc.* whole WARC records"):
        read_records(spark, str(tmp_path)).collect()
