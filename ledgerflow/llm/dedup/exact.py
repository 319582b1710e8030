"""Exact deduplication against a minimal perfect hash index of previously seen digests.

Each distinct digest is looked up once, so a text with millions of duplicates costs one lookup. Indexed
digests map to their canonical document; unmatched digests form new groups. No document is dropped
on a digest match alone: its bytes are first compared with those of the canonical document.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    when,
)

from ledgerflow.llm.dedup.digest_index import build_index, with_locators
from ledgerflow.llm.documents import (
    broadcast_if_small,
    document_key,
    select_kept_documents,
)
from ledgerflow.llm.workers import map_texts
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.keyed import semi_join, lookup
from ledgerflow.sources.scratch import materialize

# Hashes the bytes of a text to a 32-byte digest.
type Digest = Callable[[bytes], bytes]


def sha256(data: bytes) -> bytes:
    return hashlib.sha256(data).digest()


@dataclass(frozen=True)
class History:
    """Previously accepted documents and their index, as built by `index_documents`."""

    documents: DataFrame
    index: DataFrame


def index_documents(documents: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Build an index of the distinct texts in `documents`, to be stored and used in the `History` of later runs."""
    return build_index(
        _distinct_digests(_compute_digests(documents, digest)).withColumnRenamed(
            "largest", "locator"
        )
    )


def find_exact_duplicates(
    documents: DataFrame, history: History | None = None, digest: Digest = sha256
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `key` for each input row.

    Texts are equal if they are identical after lower-casing A-Z; null equals empty. A matching document in
    `history` takes precedence. Otherwise the row with the largest `doc_id` is kept (null sorts lowest), and
    duplicate rows are kept only once. `group_size` counts only rows in `documents`. Without a history, the
    upper half of the ID range is indexed instead, since its documents take precedence over all others.
    """
    hashed = materialize(
        _compute_digests(documents, digest).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    distinct = _distinct_digests(hashed)
    index = history.index if history else _index_upper_half(distinct)
    canonical_keys = with_locators(distinct, index).select(
        "digest", coalesce("locator", "largest").alias("winner")
    )
    assignments = materialize(lookup(hashed, canonical_keys, "digest"))
    assignments = _resolve_hash_collisions(
        assignments, [documents, history.documents] if history else [documents]
    )
    groups = assignments.groupBy("winner").agg(
        count("*").alias("group_size"),
        F.min(when(col("key") == col("winner"), col("row"))).alias("stays"),
    )
    return lookup(assignments, groups, "winner").select(
        "key.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        col("row").eqNullSafe(col("stays")).alias("kept"),
        "digest",
        "key",
    )


def drop_exact_duplicates(
    documents: DataFrame, history: History | None = None
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, preserving all columns."""
    return select_kept_documents(documents, find_exact_duplicates(documents, history))


def _compute_digests(documents: DataFrame, digest: Digest) -> DataFrame:
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(digest, pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()),
            pa.binary(),
        )

    return documents.select(
        document_key(),
        map_texts(documents.sparkSession, hash_texts, "binary").alias("digest"),
    )


def _distinct_digests(df: DataFrame) -> DataFrame:
    return materialize(df.groupBy("digest").agg(F.max("key").alias("largest")))


def _index_upper_half(distinct: DataFrame) -> DataFrame:
    doc_id = col("largest.doc_id")
    min_id, max_id = distinct.agg(F.min(doc_id), F.max(doc_id)).first()
    midpoint = ((min_id or 0) + (max_id or 0)) // 2
    return build_index(
        distinct.filter(doc_id >= midpoint).withColumnRenamed("largest", "locator")
    )


def _resolve_hash_collisions(
    assignments: DataFrame, sources: list[DataFrame]
) -> DataFrame:
    """Regroup rows by text if their canonical document has different bytes or is no longer in `sources`.

    Grouping by text performs the byte comparison. Partial aggregation removes duplicates before the shuffle,
    so each partition emits a text once however often it occurs, and no task receives a whole duplicate group.
    """
    duplicates = assignments.filter("key <> winner")
    keys_to_verify = duplicates.select(
        explode(array("key", "winner")).alias("key"), "winner"
    ).distinct()
    keyed = union_all(source.select(document_key(), "text") for source in sources)
    lowercase_text = map_texts(assignments.sparkSession, pc.ascii_lower, "string")
    texts = keyed.join(broadcast_if_small(keys_to_verify), "key").withColumn(
        "text", lowercase_text
    )
    variants = texts.groupBy("winner", "text").agg(
        bool_or(col("key") == col("winner")).alias("confirmed")
    )
    unconfirmed = materialize(variants.filter("NOT confirmed").drop("confirmed"))
    if unconfirmed.isEmpty():
        return assignments
    mismatched = materialize(
        semi_join(texts, unconfirmed, ["winner", "text"])
        .select("key", "text")
        .distinct()
    )
    regrouped = lookup(
        mismatched,
        mismatched.groupBy("text").agg(F.max("key").alias("own_winner")),
        "text",
    ).drop("text")
    return lookup(assignments, regrouped, "key").withColumn(
        "winner", coalesce("own_winner", "winner")
    )
