"""Tests for exact deduplication and the underlying perfect hash."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import queries, queries_sql
from ledgerflow.llm.dedup.digest_index import build_index, with_locators
from ledgerflow.llm.dedup.exact import (
    History,
    drop_exact_duplicates,
    find_exact_duplicates,
    index_documents,
)
from ledgerflow.llm.dedup.perfect_hash import PerfectHash
from tests.llm.support import EDGE_CASE_ROWS, documents, edge_case_documents, write_rows
from tests.support.rows import values
from tests.support.sql import assert_same_rows, run_sql

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("count", [0, 1, 2, 64, 20_000])
def test_hash_is_perfect_and_minimal(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    keys[:, :3] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert sum(perfect_hash.level_sizes) <= 4 * count + 256
    assert set(perfect_hash.slots(keys + 1)) <= set(range(-1, count))


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros((2, 4), np.uint64))


def test_sharded_lookup_matches_exactly_the_indexed_digests(scattered):
    digests = scattered.range(600).selectExpr(
        "id", "unhex(sha2(string(id), 256)) AS digest"
    )
    entries = digests.filter("id < 200").selectExpr(
        "digest", "named_struct('doc_id', id, 'text_hash', 0L) AS locator"
    )
    index = build_index(entries, digests_per_shard=30)
    result = with_locators(digests, index, digests_per_task=20)
    assert index.count() == 7
    assert values(result, "id", "locator.doc_id") == [
        (n, n if n < 200 else None) for n in range(600)
    ]


def test_history_takes_precedence_and_new_texts_are_deduplicated_within_batch(
    spark, tmp_path
):
    historical_docs = documents(spark, [(1, "seen"), (2, "SEEN"), (3, "withdrawn")])
    index_documents(historical_docs).write.parquet(str(tmp_path / "index"))
    history = History(
        historical_docs.filter("doc_id < 3"),
        spark.read.parquet(str(tmp_path / "index")),
    )
    new_docs = documents(
        spark,
        [
            (10, "Seen"),
            (11, "new"),
            (12, "NEW"),
            (13, "É"),
            (14, "é"),
            (15, "withdrawn"),
        ],
    )
    assert values(find_exact_duplicates(new_docs, history), *RESULT_COLUMNS) == [
        (10, 2, 1, False),
        (11, 12, 2, False),
        (12, 12, 2, True),
        (13, 13, 1, True),
        (14, 14, 1, True),
        (15, 15, 1, True),
    ]


def test_hash_collisions_are_resolved_by_byte_comparison(spark):
    docs = documents(spark, enumerate(["abc", "xyz", "ABC", "XYZ", "pqr"]))
    result = find_exact_duplicates(
        docs, digest=lambda text: hashlib.sha256(bytes(len(text))).digest()
    )
    assert values(result, *RESULT_COLUMNS) == [
        (0, 2, 2, 0),
        (1, 3, 2, 0),
        (2, 2, 2, 1),
        (3, 3, 2, 1),
        (4, 4, 1, 1),
    ]


def test_hash_collisions_are_detected_in_large_group_across_partitions(scattered):
    text_expr = "CASE WHEN id % 1000 = 0 THEN 'fake' WHEN id % 2 = 0 THEN 'copy' ELSE 'COPY' END AS text"
    docs = scattered.range(3000, numPartitions=7).selectExpr("id AS doc_id", text_expr)
    result = find_exact_duplicates(docs, digest=lambda text: bytes(32))
    assert Counter(row[1:] for row in values(result, *RESULT_COLUMNS)) == {
        (2999, 2997, False): 2996,
        (2999, 2997, True): 1,
        (2000, 3, False): 2,
        (2000, 3, True): 1,
    }


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_ROWS, []], ids=["realistic", "odd", "empty"]
)
def test_query_matches_reference_sql(scattered, data_root, tmp_path, rows):
    data_dir = (
        str(data_root / "sf0.01")
        if rows is None
        else write_rows(tmp_path, "documents", rows)
    )
    result = queries.exact_duplicates(scattered, data_dir)
    assert_same_rows(result.toArrow(), run_sql(data_dir, queries_sql.EXACT_DUPLICATES))


def test_deduplication_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = edge_case_documents(spark)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    dropped = Counter(EDGE_CASE_ROWS) - Counter(
        row[:3] for row in deduplicated.collect()
    )
    assert dropped == Counter(
        [(1, None, "a"), (6, "The same row, twice over.", "é"), (None, "one", "b")]
    )
