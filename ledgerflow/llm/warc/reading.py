"""Read normalised archives in parallel, using their sidecar indexes to split them by size."""

import io
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    length,
    sha2,
    struct,
    substring_index,
    when,
)

from ledgerflow.llm.warc.files import open_file
from ledgerflow.llm.warc.normalising import GZIP_FORMAT, INDEX_SCHEMA, INDEX_SUFFIX
from ledgerflow.llm.warc.records import extract_payload, read_header
from ledgerflow.llm.warc.writing import MANIFEST, PAGE_ID_FIELD
from ledgerflow.llm.workers import BATCH_BYTES, prepare_workers
from ledgerflow.operators.keyed import lookup
from ledgerflow.sources.scratch import materialize

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record that `normalise_archives` wrote to `folder`. Filter it to read a subset."""
    entries_df = spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
    committed_df = manifest_df.select(
        "archive", substring_index("archive", "/", -1).alias("filename")
    )
    return entries_df.join(committed_df, "filename").drop("filename")


def read_records(index_df: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Return the `archive`, `offset`, `fields` (keyed by lowercase name) and `payload` of each record in `index_df`.

    Archives are distributed across tasks in splits of `split_bytes`, and each split is read sequentially.
    """
    spark = index_df.sparkSession
    prepare_workers(spark)
    # Index rows are much smaller than the records they point to, so AQE must not coalesce these partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index_df.select("archive", "offset", "length")
        .repartition(num_partitions, "archive", floor(col("offset") / split_bytes))
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            _fetch_records,
            "archive string, offset long, fields map<string, string>, payload binary",
        )
    )


def describe_pages(records_df: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url` per archived page.

    Size and SHA-256 are computed from the bytes actually read. A revisit inherits both from the response it
    references, and has that response's page id in `refers_to`; all three are null if the response is missing.
    """
    fields = col("fields")
    pages_df = materialize(
        records_df.filter(fields["warc-type"].isin("response", "revisit")).select(
            fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            fields["warc-target-uri"].alias("url"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response_id"
            ),
        )
    )
    is_revisit = col("record_type") == "revisit"
    response = F.min(struct("page_id", "payload_bytes", "payload_digest")).alias(
        "response"
    )
    return lookup(
        pages_df,
        pages_df.filter(~is_revisit).groupBy("response_id").agg(response),
        "response_id",
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        when(is_revisit, col("response.page_id")).alias("refers_to"),
        "url",
    )


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for archive, members in groupby(entries, itemgetter("archive")):
        with io.BufferedReader(open_file(archive), 1 << 18) as file:
            for member in members:
                file.seek(member["offset"])
                stream = io.BytesIO(
                    zlib.decompress(file.read(member["length"]), GZIP_FORMAT)
                )
                header = read_header(stream)
                payload = extract_payload(header, stream.read(header.block_bytes))
                records.append(member | {"fields": header.fields, "payload": payload})
                buffered_bytes += stream.tell()
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
