"""Tests for top-k search on the bit-sliced index, using plain integer arithmetic as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import queries, queries_sql
from ledgerflow.llm.arrays import to_bit_planes, pack_bitmap
from ledgerflow.llm.search.bit_slices import (
    top_k_lanes,
    decode_lane_values,
    weighted_sum,
)
from ledgerflow.llm.search.top_k import build_index, quantise, search
from tests.llm.support import write_rows
from tests.support.plans import find_antipatterns, physical_plan
from tests.support.sql import assert_same_rows, run_sql

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "block": pa.string()}
)
EDGE_CASE_VECTORS = [
    (0, [0.5, -0.01], "a column of the caller's"),
    (-20, [0.0, 0.0]),
    *((vec_id, [0.25, 0.25]) for vec_id in range(1, 30)),
    (40, None),
    (60, [None, 1.0]),
    (61, [math.nan, 1.0]),
    (80, [-math.inf, 1.0]),
    (100, [-3e6, 2e6]),
]


@pytest.mark.parametrize(
    ("rows", "attributes", "bits"),
    [(1, 1, 1), (64, 2, 1), (99, 7, 3), (500, 64, 7), (70, 5, 25)],
)
def test_weighted_sum_and_top_k_match_integer_arithmetic(rows, attributes, bits):
    rng = np.random.default_rng(rows)
    matrix = rng.integers(0, 2**bits, (attributes, rows))
    weights = rng.integers(0, 2**bits, (6, attributes))
    weights[0], weights[1] = 0, weights[1] << 3
    eligible = rng.random((6, rows)) < 0.9
    scores = weights @ matrix

    sums = weighted_sum(to_bit_planes(matrix, bits), weights)
    query_indices, lanes = top_k_lanes(sums, pack_bitmap(eligible), k=10)
    assert (
        decode_lane_values(sums, query_indices, lanes).tolist()
        == scores[query_indices, lanes].tolist()
    )
    for query_index in range(6):
        ranked = [
            row
            for row in np.argsort(-scores[query_index], kind="stable")
            if eligible[query_index, row]
        ]
        assert sorted(lanes[query_indices == query_index]) == sorted(ranked[:10])


def test_search_handles_multiple_blocks_ragged_vectors_and_duplicate_rows(scattered):
    rng = np.random.default_rng(0)
    rows = [
        (vec_id, rng.integers(-3, 3, vec_id % 6).astype(float).tolist())
        for vec_id in range(150)
    ]
    rows += [rows[5], rows[5]]
    df = scattered.createDataFrame(
        [*rows, (None, [1.0])], "vec_id long, embedding array<double>"
    )
    vectors = quantise(df, scale=1)
    result = search(
        build_index(vectors, block_rows=40),
        vectors.filter("vec_id < 12"),
        k=4,
        block_queries=5,
    )

    expected = []
    for query_id, query in rows[:12]:
        candidates = [
            (-sum(map(float.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:4], 1)
        ]
    assert find_antipatterns(physical_plan(result)) == []
    assert sorted(result.collect()) == expected


def test_scores_for_large_components_are_exact_within_int64_range(spark):
    rows = [(0, [1e12, 1.0]), (1, [1000.0, 7.0]), (2, [-1e300, 0.0]), (3, [0.0, 1e300])]
    vectors = quantise(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scale=1
    )
    result = search(build_index(vectors), vectors.filter("vec_id = 0"), k=3)
    assert sorted(result.collect()) == [
        (0, 1, 3, 2**60),
        (0, 2, 1, 10**15 + 7),
        (0, 3, 2, -(2**63)),
    ]


@pytest.mark.parametrize(
    "rows",
    [None, EDGE_CASE_VECTORS, EDGE_CASE_VECTORS[:3], EDGE_CASE_VECTORS[:1], []],
    ids=["realistic", "odd", "few", "one", "empty"],
)
def test_query_matches_reference_sql(spark, data_root, tmp_path, rows):
    data_dir = (
        str(data_root / "sf0.01")
        if rows is None
        else write_rows(tmp_path, "embeddings", rows, EMBEDDING_SCHEMA)
    )
    result = queries.nearest_embeddings(spark, data_dir)
    assert_same_rows(
        result.toArrow(), run_sql(data_dir, queries_sql.NEAREST_EMBEDDINGS)
    )
