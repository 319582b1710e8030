"""Tests for nearest-neighbour toxicity classification. The insults are synthetic placeholders."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.arrays import sigmoid
from ledgerflow.llm.classifiers.block_max import BlockMaxIndex
from ledgerflow.llm.classifiers.examples import sample_labelled_examples
from ledgerflow.llm.classifiers.neighbours import PlattCalibrator
from ledgerflow.llm.classifiers.terms import (
    SparseMatrix,
    extract_distinct_terms,
    count_terms,
)
from ledgerflow.llm.classifiers.toxicity import drop_toxic, fit_toxicity, with_toxicity
from tests.llm.support import (
    LABEL_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_sentence,
    read_rows,
    write_rows,
)
from tests.support.rows import values

INSULTS = ["zorgle", "Zorgles", "zorgling", "blight!"]


def to_sparse(matrix: np.ndarray) -> SparseMatrix:
    return SparseMatrix(*matrix.nonzero(), matrix[matrix > 0])


def corpus() -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows in which every eighth document contains insults."""
    rng = random.Random(0)
    return [
        (
            n,
            " ".join(
                [random_sentence(rng, 80), *rng.choices(INSULTS, k=3 * (n % 8 == 0))]
            ),
        )
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = spark.range(400).selectExpr("id AS doc_id", "id % 8 = 0 AS toxic")
    return fit_toxicity(documents(spark, corpus()), labels_df)


def test_terms_include_words_and_prefixes():
    assert (
        sorted(extract_distinct_terms(pa.array(["Éclat, à éCL"])).to_pylist())
        == "à. écl écl. écla éclat éclat.".split()
    )
    counts = count_terms(
        pa.array(["Éclat à éclair ou non", ""]),
        pa.array(["écl", "à.", "éclat."], pa.large_string()),
    )
    assert list(zip(*counts, strict=True)) == [
        (0, 0, 2),
        (0, 1, 1),
        (0, 2, 1),
        (0, 3, 2),
        (1, 3, 1),
    ]


@pytest.mark.parametrize("k", [1, 9, 5000])
def test_block_max_search_is_exact_with_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.1) / 4
    index = BlockMaxIndex(to_sparse(matrix), 40)
    for query in matrix[:60]:
        rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        dot_products = matrix @ query
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[row] > 0
        ]
        assert (rows.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    angles = np.linspace(0.01, 1.5, 20_000)
    matrix = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    index = BlockMaxIndex(to_sparse(matrix), 2)
    scored_blocks = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda blocks, *args: scored_blocks.extend(blocks)
        or score_blocks(blocks, *args),
    )
    assert sorted(index.nearest(np.arange(2), matrix[7000], 3)[0]) == [6999, 7000, 7001]
    assert len(scored_blocks) < 20_000 / 32 / 10


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(0.5 * margins - 1)
    assert PlattCalibrator.fit(margins, labels, np.ones(20_000)) == pytest.approx(
        (0.5, -1), abs=0.05
    )


def test_sampling_respects_limit_and_deduplicates_texts(spark):
    df = documents(
        spark,
        [
            (1, "copy"),
            (2, "copy"),
            (3, "copy"),
            (4, None),
            (5, "unlabelled"),
            (None, "no id"),
        ],
    )
    label_rows = [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (5, 7),
        (6, 1),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    assert values(
        sample_labelled_examples(df, labels_df, "toxic", 10), "text", "label"
    ) == [("", 1), ("copy", 0)]
    assert sample_labelled_examples(df, labels_df, "toxic", 1).count() == 1


def test_detects_and_reports_insults_at_end_of_long_text(model):
    long_text = random_sentence(random.Random(1), 1500)
    clean, toxic = model.judge(
        pa.array([long_text, f"{long_text} ZORGLED zorgle blight zorgle"])
    ).to_pylist()
    assert clean["score"] < 0.05 and clean["terms"] == []
    assert toxic["score"] > 0.5 and {"zorgl", "blight."} <= set(toxic["terms"])
    assert all(
        example["toxic"] == (example["doc_id"] % 8 == 0)
        for example in toxic["neighbours"]
    )


def test_vocabulary_retains_insults_despite_many_near_duplicates(spark):
    spam = " ".join(f"{n}spam" for n in range(300))
    df = documents(
        spark,
        [*corpus(), *((8 * n, f"{spam} zorgle copy {n}") for n in range(100, 500))],
    )
    fitted_model = fit_toxicity(
        df, df.selectExpr("doc_id", "doc_id % 8 = 0 AS toxic"), max_terms=40
    )
    assert "blight." in fitted_model.vectoriser.vocabulary.to_pylist()


def test_drop_toxic_preserves_edge_case_rows_and_schema(spark, model):
    df = edge_case_documents(spark)
    toxic_df = df.filter("doc_id = 4").replace("One", "zorgle, blight", "text")
    filtered_df = drop_toxic(df.union(toxic_df), model, threshold=0.3)
    assert filtered_df.dtypes == df.dtypes
    assert Counter(row[:3] for row in filtered_df.collect()) == Counter(EDGE_CASE_ROWS)


def test_model_trained_on_empty_data_returns_low_default_score(spark):
    empty_model = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert with_toxicity(
        documents(spark, [(1, "zorgle")]), empty_model
    ).first().toxicity == (pytest.approx(0.1), [], [])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [n for n in range(400) if zlib.crc32(b"%d" % n) % 4 == 2]
    write_rows(
        tmp_path,
        "labels",
        [(n, 1, int(n % 8 == 0 and n in held_out_ids)) for n in range(400)],
        LABEL_SCHEMA,
    )
    scores = queries.toxicity_scores(
        spark, write_rows(tmp_path, "documents", corpus())
    ).collect()
    assert sorted(row.doc_id for row in scores if row.held_out) == held_out_ids
    assert not any(row.predicted or row.terms for row in scores)


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    true_labels = dict(read_rows(data_root / "sf0.1", "labels", "doc_id", "toxic"))
    scores = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    eval_rows = [
        (row.score, row.predicted, true_labels[row.doc_id])
        for row in scores
        if row.doc_id in true_labels
    ]
    score, predicted, label = np.array(eval_rows).T
    assert predicted[label == 1].mean() > 0.9 and label[predicted == 1].mean() > 0.9
    assert (
        np.mean((score - label) ** 2) < 0.015
        and abs(score.mean() - label.mean()) < 0.015
    )
