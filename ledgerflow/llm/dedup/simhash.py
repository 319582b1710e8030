"""Near-duplicate detection using connected components of SimHash fingerprints within a small Hamming distance.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. With the bits split into
`radius + 1` bands, any two fingerprints within the radius match on a whole band and share its bucket
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). A bucket that is too large for one
task is split the same way, on the bits that still vary within it, without losing any matching pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from ledgerflow.llm.arrays import slice_by_size
from ledgerflow.llm.dedup.fingerprints import FINGERPRINT_BITS, compute_fingerprints
from ledgerflow.llm.dedup.hamming import find_pairs_within_radius, label_components
from ledgerflow.llm.documents import document_key, select_kept_documents
from ledgerflow.llm.workers import map_texts, prepare_workers
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.graph import connected_components
from ledgerflow.operators.keyed import lookup
from ledgerflow.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 3
MAX_BUCKET_SIZE = 8192


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `kept` and `key` for each input row.

    Fingerprints within Hamming distance `radius` are connected. `component_id` is the smallest `doc_id` in the
    connected component, and that document is kept. A null `doc_id` sorts last, and duplicate rows get identical
    results. Null, empty and blank texts have fingerprint zero, which is matched like any other value.
    """
    fingerprint = map_texts(
        documents.sparkSession,
        lambda texts: pa.array(
            compute_fingerprints(texts, shingle_words).view(np.int64)
        ),
        "long",
    )
    df = materialize(documents.select(document_key(), fingerprint.alias("fingerprint")))
    components = connected_components(find_fingerprint_edges(df, radius)).toDF(
        "fingerprint", "component"
    )
    df = lookup(df, components, "fingerprint").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    df = materialize(df)
    canonical_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    return lookup(
        df, df.groupBy("component").agg(canonical_key.alias("first")), "component"
    ).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return the row with the smallest `doc_id` in each near-duplicate group, preserving all columns."""
    return select_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, radius)
    )


def find_fingerprint_edges(
    df: DataFrame, radius: int = RADIUS, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges between `fingerprint` values that give the same connected components as all pairs within `radius`.

    Each bucket emits a spanning forest of its matches, so there are fewer edges than bucket members.
    """
    if not 0 <= radius < max_bucket.bit_length():
        raise ValueError(
            "The radius must not be negative, and a bucket must be able to hold 2 ** radius members"
        )
    prepare_workers(df.sparkSession)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in (batch["members"] for batch in batches):
            for buckets in slice_by_size(
                members, members.value_lengths().to_numpy(), MAX_BUCKET_SIZE
            ):
                values = buckets.flatten().to_numpy()
                pairs = find_pairs_within_radius(
                    values.view(np.uint64), buckets.value_lengths().to_numpy(), radius
                )
                roots = values[label_components(len(values), *pairs)]
                yield pa.record_batch({"fingerprint": values, "linked": roots}).filter(
                    values != roots
                )

    entries = _build_bounded_buckets(
        materialize(df.select("fingerprint").distinct()), radius + 1, max_bucket
    )
    buckets = entries.groupBy("mask", "bits").agg(
        sort_array(collect_set("fingerprint")).alias("members")
    )
    return (
        buckets.filter(size("members") > 1)
        .select("members")
        .mapInArrow(emit_edges, "fingerprint long, linked long")
    )


def _build_bounded_buckets(
    fingerprints: DataFrame, num_bands: int, max_bucket: int
) -> DataFrame:
    """Assign distinct fingerprints to buckets keyed by `mask` and the masked `bits`, splitting oversized buckets."""
    masks = np.array(
        [
            sum(1 << bit for bit in range(band, FINGERPRINT_BITS, num_bands))
            for band in range(num_bands)
        ],
        np.uint64,
    )
    entries = _assign_buckets(fingerprints, lit(masks.view(np.int64)))
    bounded_entries = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        buckets = entries.groupBy("mask", "bits").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = materialize(
            buckets.filter(col("size") > max_bucket).withColumn(
                "masks", _refine_masks(num_bands)
            )
        )
        if not oversized.count():
            return union_all([*bounded_entries, entries])
        bounded_entries.append(entries.join(oversized, ["mask", "bits"], "left_anti"))
        entries = materialize(
            _assign_buckets(
                entries.join(oversized, ["mask", "bits"]), col("masks")
            ).distinct()
        )


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    return df.select("fingerprint", explode(masks).alias("mask")).withColumn(
        "bits", expr("fingerprint & mask")
    )


def _refine_masks(num_bands: int) -> Column:
    """Build one mask per band from the bucket's constant bits and that band's subset of the `varying` bits."""
    single_bits = (
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    band_bits = f"filter(filter({single_bits}, bit -> (varying & bit) <> 0), (bit, turn) -> turn % {num_bands} = band)"
    return expr(
        f"transform(sequence(0, {num_bands - 1}), band -> reduce({band_bits}, ~varying, (bits, bit) -> bits | bit))"
    )
