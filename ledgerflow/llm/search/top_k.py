"""Exact top-k search by the inner product of quantised vectors, on a bit-sliced index.

Vectors are partitioned into blocks, each stored as one bitmap per attribute and bit. Each pair of a
query block and an index block (a tile) is processed in one task, which scores and selects candidates
directly on the bitmaps. A tile emits at most k rows per query, which are then ranked for the global top k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    transform,
)

from ledgerflow.llm.arrays import to_bit_planes, pack_bitmap
from ledgerflow.llm.search.bit_slices import (
    top_k_lanes,
    decode_lane_values,
    weighted_sum,
)
from ledgerflow.llm.workers import prepare_workers
from ledgerflow.operators.ordered import numbered
from ledgerflow.sources.scratch import materialize

# Up to this magnitude, the difference between two components fits in a long.
_MAX_COMPONENT = 2.0**60
_INT64_INFO = np.iinfo(np.int64)
# Queries are batched so that one slice of their sums has about this many words and stays in the CPU cache.
_WORDS_PER_BATCH = 2048
_BLOCK_SCHEMA = (
    "block long, ids array<long>, floors array<long>, width long, slices binary"
)


def quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    """Convert rows of `vec_id` and `embedding` to `vec_id` and `vector`, with components `floor(scale * x)`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    Components are clamped to a magnitude of 2 ** 60.
    """

    def quantise_component(x: Column) -> Column:
        return floor(
            greatest(
                least(x.cast("double") * scale, lit(_MAX_COMPONENT)),
                lit(-_MAX_COMPONENT),
            )
        )

    # A null component makes this null, and Spark treats NaN as greater than any number.
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = embeddings.filter(isnotnull("vec_id") & is_finite)
    return valid_df.select(
        col("vec_id").cast("long"),
        transform("embedding", quantise_component).alias("vector"),
    )


def build_index(vectors: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Build a bit-sliced index of quantised vectors, one row per block. Save it as Parquet to reuse it."""
    prepare_workers(vectors.sparkSession)
    return materialize(
        _assign_blocks(vectors, block_rows)[0]
        .groupBy("block")
        .applyInArrow(_bit_slice_block, _BLOCK_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = 512
) -> DataFrame:
    """Return up to `k` highest-scoring matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Ties are broken by ascending `vec_id`. Rows with the query's own id are excluded. Duplicate index rows
    are separate candidates, but queries are deduplicated by id, keeping the greatest vector. Shorter
    vectors are zero-padded, and scores are clamped to the range of a long.
    """
    prepare_workers(index.sparkSession)
    assigned_df, num_query_blocks = _assign_blocks(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector")), block_queries
    )
    query_blocks = assigned_df.groupBy("block").agg(
        collect_list(struct("vec_id", "vector")).alias("queries")
    )
    num_index_blocks = max(index.count(), 1)

    def replicate_to_tiles(
        blocks: DataFrame, tile_expr: str, num_replicas: int
    ) -> DataFrame:
        replicated_df = blocks.withColumn(
            "other", explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return (
            replicated_df.withColumn("tile", expr(tile_expr))
            .drop("block", "other")
            .repartition(num_partitions, "tile")
        )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield from _search_tile(tile, k)

    # Tiles are small but CPU-intensive, so adaptive query execution must not coalesce or broadcast these partitions.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = replicate_to_tiles(
        index, f"block * {num_query_blocks} + other", num_query_blocks
    ).join(
        replicate_to_tiles(
            query_blocks, f"other * {num_query_blocks}L + block", num_index_blocks
        ).hint("merge"),
        "tile",
    )
    candidates = tiles.mapInArrow(
        search_tiles, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_blocks(rows: DataFrame, most: int) -> tuple[DataFrame, int]:
    """Assign rows round-robin to the fewest blocks of up to `most` rows. Return the rows and the block count."""
    numbered_df, num_rows = numbered(rows, "block")
    num_blocks = max(-(-num_rows // most), 1)
    return numbered_df.withColumn("block", col("block") % num_blocks), num_blocks


def _bit_slice_block(rows: pa.Table) -> pa.Table:
    """Bit-slice a block with lanes in id order, storing each attribute as an offset from its block minimum."""
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows["vector"].combine_chunks())
    lower_bounds = vectors.min(axis=0)
    offsets = np.ascontiguousarray((vectors - lower_bounds).T)
    width = max(int(offsets.max(initial=0)).bit_length(), 1)
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "floors": [lower_bounds],
            "width": [width],
            "slices": [to_bit_planes(offsets, width).tobytes()],
        }
    )


def _search_tile(tile: pa.StructScalar, k: int) -> Iterator[pa.RecordBatch]:
    ids = tile["ids"].values.to_numpy()
    lower_bounds = tile["floors"].values.to_numpy()
    width = tile["width"].as_py()
    num_words = len(pack_bitmap(np.ones(len(ids), np.bool_)))
    slices = np.frombuffer(tile["slices"].as_py(), np.uint64).reshape(
        width, len(lower_bounds), num_words
    )
    # For a negative weight, multiply its magnitude by the distance from the upper bound (the inverted slices).
    attributes = np.concatenate([slices, ~slices], axis=1)
    upper_bounds = lower_bounds + (2**width - 1)
    queries = tile["queries"].values
    batch_size = _WORDS_PER_BATCH // num_words + 1
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        query_ids = batch.field("vec_id").to_numpy()
        weights = _to_matrix(batch.field("vector"), len(lower_bounds))
        positive = np.maximum(weights, 0)
        negative = np.minimum(weights, 0)
        sums = weighted_sum(attributes, np.hstack([positive, -negative]))
        query_indices, lanes = top_k_lanes(
            sums, pack_bitmap(ids != query_ids[:, None]), k
        )
        score_bound = np.abs(weights).sum(axis=1, dtype=float).max() * np.abs(
            [lower_bounds, upper_bounds]
        ).max(initial=0)
        score_dtype = np.int64 if score_bound < _MAX_COMPONENT else object
        base_scores = (
            positive.astype(score_dtype) @ lower_bounds
            + negative.astype(score_dtype) @ upper_bounds
        )
        scores = (
            decode_lane_values(sums, query_indices, lanes, score_dtype)
            + base_scores[query_indices]
        )
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        yield pa.record_batch(
            {
                "query_id": query_ids[query_indices],
                "vec_id": ids[lanes],
                "score": scores,
            }
        )


def _to_matrix(vectors: pa.Array, num_columns: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to `num_columns`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=num_columns or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :num_columns]
