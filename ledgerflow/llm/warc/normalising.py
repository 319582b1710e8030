"""Recompress single-stream gzip archives as one gzip member per record, with an offset index.

A single gzip stream is not splittable, so one task must read it sequentially. This module does that
once, decompressing in chunks and compressing each record separately, so memory use is independent of
both file size and record size. Any record can then be fetched with a single range read.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from posixpath import basename
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.warc.files import create_file, open_file
from ledgerflow.llm.warc.records import (
    RECORD_END,
    DamagedArchiveError,
    Header,
    iter_block_chunks,
    read_header,
)
from ledgerflow.llm.warc.writing import MANIFEST
from ledgerflow.llm.workers import prepare_workers
from ledgerflow.operators.ordered import numbered
from ledgerflow.sources.data_folder import write_table
from ledgerflow.sources.folders import Folder

# Appended to an archive's filename to name its sidecar index, which has one JSON line per record.
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "filename string, offset long, length long, record_type string, record_id string, url string"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_CORRUPTION_ERRORS = (DamagedArchiveError, EOFError, gzip.BadGzipFile, zlib.error)
_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)


def normalise_archives(
    archives_df: DataFrame, folder: str, level: int = 4
) -> DataFrame:
    """Rewrite each file in the `archive` column into `folder`, one task per file, leaving the originals unchanged.

    Inputs may be single-member gzip, multi-member gzip or uncompressed. Returns `source`, the new `archive`,
    its `records` count and `damage`, and saves the result as the folder's manifest. For a corrupt file, records
    before the corruption are indexed and `damage` holds the error message. Storage errors fail the task instead.
    """
    spark = archives_df.sparkSession
    prepare_workers(spark)
    folder = Folder(spark, folder).full_path()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            # Use a unique name per task attempt, or one attempt's index could be paired with another's archive.
            target = f"{folder}/from-{basename(source).partition('.')[0]}-{uuid.uuid4().hex}.warc.gz"
            record_count, error = normalise_file(source, target, level)
            yield pa.record_batch(
                [[source], [target], [record_count], [error]], schema=_RESULT_SCHEMA
            )

    sources_df, source_count = numbered(
        archives_df.select("archive").dropna(), "number"
    )
    tasks_df = sources_df.repartitionById(
        max(source_count, 1), sources_df.number.cast("int")
    )
    manifest_df = tasks_df.mapInArrow(
        normalise_partition,
        "source string, archive string, records long, damage string",
    )
    return write_table(manifest_df, f"{folder}/{MANIFEST}")


def normalise_file(source: str, target: str, level: int) -> tuple[int, str | None]:
    """Write `target` and its sidecar index. Return the record count and any corruption error that stopped the read."""
    record_count = 0
    with open_file(source) as file, create_file(
        target + INDEX_SUFFIX
    ) as index, create_file(target) as archive:
        stream = io.BufferedReader(file, 1 << 20)
        if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            while header := read_header(stream):
                offset = archive.tell()
                _write_gzip_member(
                    archive,
                    chain(
                        [header.raw], iter_block_chunks(stream, header), [RECORD_END]
                    ),
                    level,
                )
                index.write(
                    _format_index_line(
                        basename(target), offset, archive.tell() - offset, header
                    )
                )
                record_count += 1
        except _CORRUPTION_ERRORS as error:
            return record_count, str(error)
    return record_count, None


def _write_gzip_member(archive: BinaryIO, chunks: Iterator[bytes], level: int) -> None:
    """Write one gzip member, closing it even if the record is truncated so that the archive remains valid gzip."""
    compressor = zlib.compressobj(level, wbits=GZIP_FORMAT)
    try:
        archive.writelines(map(compressor.compress, chunks))
    finally:
        archive.write(compressor.flush())


def _format_index_line(
    filename: str, offset: int, length: int, header: Header
) -> bytes:
    entry = {
        "filename": filename,
        "offset": offset,
        "length": length,
        "record_type": header.fields.get("warc-type"),
        "record_id": header.fields.get("warc-record-id"),
        "url": header.fields.get("warc-target-uri"),
    }
    return f"{json.dumps(entry)}\n".encode()
