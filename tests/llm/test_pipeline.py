"""End-to-end pipeline tests on a corpus with injected data quality issues. The toxic terms are made-up words."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from ledgerflow.llm import documents as documents_module
from ledgerflow.sources.scratch import materialize
from tests.llm.support import (
    LABEL_SCHEMA,
    documents,
    edge_case_documents,
    random_sentence,
    write_rows,
)
from tests.support.plans import physical_plan


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        captured_plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


def test_each_stage_produces_expected_output_with_broadcast_disabled(
    scattered, tmp_path, monkeypatch, plans
):
    monkeypatch.setattr(documents_module, "MAX_BROADCAST_ROWS", -1)
    rng = random.Random(0)
    clean = [(100 + n, random_sentence(rng, 600), "abc"[n % 3]) for n in range(100)]
    toxic = [
        (200 + n, random_sentence(rng, 600) + " zorgle" * 6, "a") for n in range(20)
    ]
    duplicates = [(300, clean[0][1].upper(), "a"), (301, f"{clean[1][1]} extra", "b")]
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id, _, _ in clean + toxic[:15]]
    data_dir = write_rows(tmp_path, "labels", labels, LABEL_SCHEMA)
    docs = edge_case_documents(scattered).unionByName(
        documents(scattered, clean + toxic + duplicates), allowMissingColumns=True
    )

    input_dtypes = docs.dtypes
    id_counts = [Counter(row.doc_id for row in docs.select("doc_id").collect())]
    stage_plans = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        plans.clear()
        docs = materialize(stage(scattered, docs, data_dir))
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
        stage_plans[name] = "".join(plans)

    raw, non_toxic, exact_deduped, near_deduped, mixed, encoded = id_counts
    assert raw - non_toxic == Counter(range(200, 220))
    assert non_toxic - exact_deduped == Counter([100, 1, 6, None])
    assert exact_deduped - near_deduped == Counter([301, 3])
    assert (
        mixed.keys() <= near_deduped.keys()
        and mixed <= near_deduped + near_deduped
        and mixed[150] == 2
    )
    assert (
        encoded == mixed and docs.where("NOT decodes_to_text OR n_tokens = 0").isEmpty()
    )
    assert not any(
        operator in stage_plans["source_mixing"]
        for operator in ("Python", "InArrow", "Pandas")
    )
    assert not any(
        operator in "".join(stage_plans.values())
        for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write_rows(tmp_path, "labels", [], LABEL_SCHEMA)
    result = corpus_pipeline.run(spark, write_rows(tmp_path, "documents", []))
    assert (
        result.columns
        == ["doc_id", "source", "token_ids", "n_tokens", "decodes_to_text"]
        and result.isEmpty()
    )
