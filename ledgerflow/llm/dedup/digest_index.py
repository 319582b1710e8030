"""An index of distinct digests, as a DataFrame with one minimal perfect hash table per row.

Digests are hash-partitioned into shards, whose number scales with the digest count. Each slot stores the
full digest and the `locator` of the canonical document. The index is a plain DataFrame: store it as Parquet.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from ledgerflow.llm.arrays import flat_bytes
from ledgerflow.llm.dedup.perfect_hash import PerfectHash
from ledgerflow.llm.workers import prepare_workers
from ledgerflow.sources.scratch import materialize

DIGEST_BYTES = 32
DIGESTS_PER_SHARD = 8192
_LOCATOR_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "shards": pa.int64(),
        "level_sizes": pa.list_(pa.int64()),
        "bits": pa.binary(),
        "digests": pa.binary(),
        "locators": pa.list_(_LOCATOR_TYPE),
    }
)


def build_index(
    entries: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Build an index from `entries`, which must have one `locator` per `digest` and is read twice."""
    prepare_workers(entries.sparkSession)
    num_shards = entries.count() // digests_per_shard + 1

    def build_shard(table: pa.Table) -> pa.Table:
        digests = _digests_to_uint64(table["digest"])
        perfect_hash = PerfectHash.build(digests)
        slot_order = np.argsort(perfect_hash.slots(digests))
        locators = table["locator"].take(slot_order).combine_chunks()
        return pa.table(
            {
                "shard": table["shard"][:1],
                "shards": [num_shards],
                "level_sizes": [perfect_hash.level_sizes],
                "bits": [perfect_hash.bits.tobytes()],
                "digests": [digests[slot_order].tobytes()],
                "locators": pa.ListArray.from_arrays([0, len(locators)], locators),
            },
            _SHARD_SCHEMA,
        )

    sharded = entries.select(
        "digest", "locator", _digest_bucket(num_shards).alias("shard")
    )
    return materialize(
        sharded.groupBy("shard").applyInArrow(
            build_shard, from_arrow_schema(_SHARD_SCHEMA)
        )
    )


def with_locators(
    df: DataFrame, index: DataFrame, digests_per_task: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Add the `locator` of each `digest`, or null if not indexed. `df` must have distinct digests and is read twice.

    If `df` is larger than the index, each shard is replicated and its lookups are split across the replicas.
    """
    prepare_workers(df.sparkSession)
    unmatched = df.withColumn("locator", lit(None).cast(from_arrow_type(_LOCATOR_TYPE)))
    first_shard = index.select("shards").first()
    if first_shard is None:
        return unmatched
    num_shards = first_shard.shards
    num_buckets = num_shards * (df.count() // (num_shards * digests_per_task) + 1)
    probes = df.withColumn("portion", _digest_bucket(num_buckets))
    replicas = index.withColumn(
        "portion", explode(sequence("shard", lit(num_buckets - 1), "shards"))
    )
    return (
        probes.groupBy("portion")
        .cogroup(replicas.groupBy("portion"))
        .applyInArrow(_probe_shard, unmatched.schema)
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    locators = shard["locators"].combine_chunks().flatten()
    slots = np.full(len(probes), -1)
    if len(shard) and len(probes):
        digests = _digests_to_uint64(probes["digest"])
        perfect_hash = PerfectHash(
            shard["level_sizes"][0].as_py(),
            np.frombuffer(shard["bits"][0].as_py(), np.uint64),
        )
        slots = perfect_hash.slots(digests)
        slots[(_digests_to_uint64(shard["digests"])[slots] != digests).any(axis=1)] = -1
    return probes.drop_columns("portion").append_column(
        "locator", locators.take(pa.array(slots, mask=slots < 0))
    )


def _digest_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("digest"), lit(num_buckets))


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    data, _ = flat_bytes(digests.combine_chunks())
    return data.view(np.uint64).reshape(-1, DIGEST_BYTES // 8)
