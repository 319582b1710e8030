"""Tests for writing, normalising and reading WARC archives. All pages and URLs are synthetic."""

import gzip
import json
import os
import shutil
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from ledgerflow.llm import queries, queries_sql
from ledgerflow.llm.warc.normalising import (
    INDEX_SUFFIX,
    normalise_archives,
    normalise_file,
)
from ledgerflow.llm.warc.reading import read_index, read_records
from ledgerflow.llm.warc.records import format_record
from ledgerflow.llm.warc.writing import write_archives
from tests.llm.support import LONG_TEXT, write_rows
from tests.support.rows import values
from tests.support.sql import assert_same_rows, run_sql

PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "digest": pa.string(),
    }
)
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
EDGE_CASE_PAGES = [
    *((page_id, "https://a.example/", "é" * 50) for page_id in (5, 3, 9, 3, None)),
    *((page_id, "https://a.example/short", "x" * 99) for page_id in (10, 11)),
    (12, None, None, "a column of the caller's"),
    (13, "https://a.example/é \r\nWARC-Type: revisit", ""),
    (14, "", RECORD_LIKE_PAYLOAD),
    (0, "https://a.example/long", LONG_TEXT),
    (-1, "https://a.example/long", LONG_TEXT),
]
RECORDS = [
    format_record({"WARC-Type": "warcinfo"}, b""),
    format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "https://a.example/"},
        RECORD_LIKE_PAYLOAD.encode(),
    ),
    b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Target-URI: folded\r\n\tline\r\ncontent-length: 2\r\n\r\n\xff\0\r\n\r\n",
]


def normalise_and_read(
    directory: Path, content: bytes
) -> tuple[list[bytes], list[dict], str | None]:
    """Normalise `content` and return the individually decompressed gzip members, the index and any corruption error."""
    (directory / "in").write_bytes(content)
    count, error = normalise_file(
        str(directory / "in"), str(directory / "out"), level=1
    )
    index = list(
        map(json.loads, (directory / f"out{INDEX_SUFFIX}").read_text().splitlines())
    )
    archive = (directory / "out").read_bytes()
    members = [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in index
    ]
    assert count == len(index) and gzip.decompress(archive).startswith(
        b"".join(members)
    )
    return members, index, error


@pytest.mark.parametrize(
    "pack",
    [
        gzip.compress,
        bytes,
        lambda data: gzip.compress(data[:70]) + gzip.compress(data[70:]),
    ],
    ids=["one stream", "plain", "streams cut anywhere"],
)
def test_writes_each_record_unchanged_as_separate_gzip_member(tmp_path, pack):
    members, index, error = normalise_and_read(tmp_path, pack(b"".join(RECORDS)))
    assert (members, error) == (RECORDS, None)
    metadata = [(entry["record_type"], entry["url"]) for entry in index]
    assert metadata == [
        ("warcinfo", None),
        ("resource", "https://a.example/"),
        ("metadata", "folded line"),
    ]


# These archives are deliberately corrupted.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            gzip.compress(RECORDS[0] + format_record({}, os.urandom(50_000)))[:-9000],
            "ended before",
        ),
        (RECORDS[0] + RECORDS[1][:-9], "lacks its last 5 bytes"),
        (RECORDS[0] + RECORDS[1][:20], "does not end"),
        (RECORDS[0] + b"WARC/1.1\r\n\r\n", "does not state its length"),
        (RECORDS[0] + b"<html>", "starts with"),
    ],
    ids=["stream", "block", "header", "length", "junk"],
)
def test_keeps_records_before_corruption_and_reports_error(
    tmp_path, content, complaint
):
    members, _, error = normalise_and_read(tmp_path, content)
    assert members == RECORDS[:1] and complaint in error


def test_streams_large_record_with_bounded_memory(tmp_path):
    (tmp_path / "in").write_bytes(gzip.compress(format_record({}, bytes(100 << 20)), 1))
    tracemalloc.start()
    try:
        assert normalise_file(str(tmp_path / "in"), str(tmp_path / "out"), level=1) == (
            1,
            None,
        )
        assert tracemalloc.get_traced_memory()[1] < 10 << 20
    finally:
        tracemalloc.stop()


def test_index_fetches_single_record_and_ignores_orphaned_files(spark, tmp_path):
    pages_df = spark.range(30, numPartitions=2).selectExpr(
        "id AS page_id", "'/' || id AS url", "repeat(id, 99) AS html"
    )
    archives_df = write_archives(
        pages_df, str(tmp_path / "whole files"), archive_bytes=3000
    )
    output_dir = tmp_path / "seekable files"
    normalised_df = normalise_archives(archives_df, str(output_dir))
    assert (
        values(normalised_df, "source", "records")
        == values(archives_df, "archive", "records")
        and archives_df.count() > 4
    )

    sidecar = next(output_dir.glob(f"*{INDEX_SUFFIX}"))
    archive = sidecar.name.removesuffix(INDEX_SUFFIX)
    shutil.copy(output_dir / archive, output_dir / "stray.warc.gz")
    (output_dir / f"stray.warc.gz{INDEX_SUFFIX}").write_text(
        sidecar.read_text().replace(archive, "stray.warc.gz")
    )
    index_df = read_index(spark, str(output_dir))
    assert index_df.count() == 30
    assert values(
        read_records(index_df.filter("url = '/17'")), "fields.page-id", "payload"
    ) == [("17", b"17" * 99)]


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_PAGES, []], ids=["realistic", "odd", "empty"]
)
def test_round_trip_matches_reference_sql(scattered, data_root, tmp_path, rows):
    data_dir = (
        str(data_root / "sf0.01")
        if rows is None
        else write_rows(tmp_path, "pages", rows, PAGE_SCHEMA)
    )
    result_df = queries.archived_pages(scattered, data_dir)
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, queries_sql.ARCHIVED_PAGES))
