"""Test SimHash fingerprints, bit-sliced comparison and clustering against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from ledgerflow.llm import queries
from ledgerflow.llm.dedup.fingerprints import compute_fingerprints
from ledgerflow.llm.dedup.hamming import find_pairs_within_radius
from ledgerflow.llm.dedup.simhash import drop_near_duplicates, find_fingerprint_edges
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    edge_case_documents,
    read_rows,
    write_rows,
)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to its connected component, as a frozenset."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def within(radius: int, fingerprints) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]


def generate_similar_fingerprints(seed: int, count: int) -> list[int]:
    """Generate chains and dense clusters of fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return fingerprints


@settings(deadline=None)
@given(
    st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5),
    st.integers(1, 5),
    st.integers(1, 100),
)
def test_fingerprints_match_reference(texts, shingle_size, batch_bytes):
    expected = [reference_fingerprint(text, shingle_size) for text in texts]
    assert (
        compute_fingerprints(pa.array(texts), shingle_size, batch_bytes).tolist()
        == expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_comparison_matches_brute_force(radius):
    bucket_sizes = np.array([1, 63, 64, 2, 200, 1, 69])
    fingerprints = generate_similar_fingerprints(radius, bucket_sizes.sum())
    buckets = np.repeat(range(len(bucket_sizes)), bucket_sizes)
    expected = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if buckets[a] == buckets[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert (
        sorted(
            zip(
                *find_pairs_within_radius(
                    np.array(fingerprints, np.uint64), bucket_sizes, radius
                ),
                strict=True,
            )
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = sorted(set(generate_similar_fingerprints(1, 500)))
    df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_fingerprint_edges(df, max_bucket=16).collect()
    ]
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, within(3, fingerprints)
    )


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_ROWS, []], ids=["realistic", "odd", "empty"]
)
def test_query_matches_brute_force(scattered, data_root, tmp_path, rows):
    if rows is None:
        rows = read_rows(data_root / "sf0.001", "documents", "doc_id", "text")
        words = max((text for _, text in rows), key=len).split()[:900]
        rows += [(1000 - step, " ".join(words[5 * step :])) for step in range(60)]
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = connected_components(
        distinct_fingerprints, within(3, distinct_fingerprints)
    )

    def get_min_doc_id(fp: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other_fp in doc_fingerprints
                if other_fp in components[fp] and doc_id is not None
            ),
            default=None,
        )

    result_df = queries.near_duplicates(
        scattered, write_rows(tmp_path, "documents", rows)
    )
    assert Counter(result_df.collect()) == Counter(
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    df = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == Counter([-8, 1, 4, 5, 6, 7, 7, None])
