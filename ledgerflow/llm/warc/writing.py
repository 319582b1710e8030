"""Write web pages as WARC records, deduplicating identical payloads."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    when,
)

from ledgerflow.llm.documents import broadcast_if_small
from ledgerflow.llm.warc.files import create_file
from ledgerflow.llm.warc.records import format_record
from ledgerflow.llm.workers import prepare_workers
from ledgerflow.sources.data_folder import write_table
from ledgerflow.sources.folders import Folder

PAGE_ID_FIELD = "Page-ID"
MANIFEST = "manifest.parquet"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROWS_PER_BATCH = 256


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row, and return each file's `archive` path and `records` count.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest id is written
    as a response and the rest as revisits of it. Null ids sort last, null html is treated as empty, a null url
    becomes `about:blank`, and duplicate rows produce duplicate records. Each file is a single gzip stream of about
    `archive_bytes` before compression, which is compact but not splittable: see `normalise_archives`.

    The result is also saved in `folder` as its manifest. Use the manifest as the source of truth, since
    retried or speculative tasks may leave orphan files.
    """
    spark = pages_df.sparkSession
    prepare_workers(spark)
    folder = Folder(spark, folder).full_path()
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        records = (
            _record(page, warc_date) for chunk in chunks for page in chunk.to_pylist()
        )
        for first_record in records:
            archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            record_count = _write_archive_records(
                archive, chain([first_record], records), archive_bytes
            )
            yield pa.record_batch({"archive": [archive], "records": [record_count]})

    df = _deduplicate_payloads(pages_df, min_revisit_bytes).mapInArrow(
        write_partition, "archive string, records long"
    )
    return write_table(df, f"{folder}/{MANIFEST}")


def _deduplicate_payloads(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark duplicates as revisits and null out their payloads. Only duplicated digests are joined to the pages."""
    page_id = col("page_id")
    original_id = col("original")
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        page_id.cast("long"), "url", payload.alias("payload")
    ).withColumns({"digest": sha2("payload", 256), "payload_bytes": length("payload")})
    duplicates_df = (
        hashed_df.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("pages"))
        .filter("pages > 1")
    )
    is_revisit = original_id.isNotNull() & ~page_id.eqNullSafe(original_id)
    return hashed_df.join(
        broadcast_if_small(duplicates_df.drop("pages")), "digest", "left"
    ).withColumns(
        {
            "record_id": _record_id(page_id),
            "refers_to": when(is_revisit, _record_id(original_id)),
            "payload": when(~is_revisit, col("payload")),
        }
    )


def _record_id(page_id: Column) -> Column:
    """Build a deterministic, name-based UUID, so a revisit can reference its response without looking it up."""
    name_hash = md5(concat_ws(":", "digest", page_id))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _record(page: dict, warc_date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": page["refers_to"] and _REVISIT_PROFILE,
        "WARC-Refers-To": page["refers_to"],
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, _HTTP_HEAD % page["payload_bytes"] + (page["payload"] or b"")
    )


def _write_archive_records(
    archive: str, records: Iterator[bytes], archive_bytes: int
) -> int:
    record_count = uncompressed_bytes = 0
    with create_file(archive) as file, gzip.GzipFile(
        "", "wb", 1, file, mtime=0
    ) as stream:
        while uncompressed_bytes < archive_bytes and (record := next(records, None)):
            record_count, uncompressed_bytes = (
                record_count + 1,
                uncompressed_bytes + stream.write(record),
            )
    return record_count
