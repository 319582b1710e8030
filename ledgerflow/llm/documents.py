"""Helpers for joining keep/drop decisions, computed on narrow rows, back to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, to_json, xxhash64

from ledgerflow.operators.keyed import first_per_key
from ledgerflow.sources.scratch import materialize

# Keys and digests take about 100 bytes per row in a hash table, so this is about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def document_key() -> Column:
    """Build the join key column `key`, which distinguishes documents even if `doc_id` is null or duplicated.

    It is a struct, so joins on it are null-safe, and it sorts by `doc_id` with nulls first.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("key")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows and broadcast them if small enough, to avoid shuffling texts in a join."""
    df = materialize(df)
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def select_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked as kept, deduplicated by key and preserving all columns.

    `keep_flags` must contain `key` and `kept` for each row of `documents`.
    """
    by_key = keep_flags.groupBy("key").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected = materialize(by_key.filter("NOT kept OR rows > 1"))
    keyed = documents.select(document_key(), struct("*").alias("document"))
    retained = keyed.join(
        broadcast_if_small(affected.select("key")), "key", "left_anti"
    )
    duplicate_keys = affected.filter("kept").select("key")
    if not duplicate_keys.isEmpty():
        duplicates = keyed.join(broadcast_if_small(duplicate_keys), "key", "left_semi")
        retained = retained.unionByName(
            first_per_key(duplicates, "key", [to_json("document")])
        )
    return retained.select("document.*")
