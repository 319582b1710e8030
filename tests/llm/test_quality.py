"""Tests for the byte-level CNN and its quality scores."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.arrays import flat_bytes
from ledgerflow.llm.classifiers.byte_cnn import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteCNN,
    compute_chunk_spans,
    extract_chunks,
)
from ledgerflow.llm.classifiers.quality import fit_quality, with_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_sentence,
    read_rows,
)


@pytest.fixture
def network() -> ByteCNN:
    """An untrained double-precision network, perturbed so that every layer affects the output."""
    rng = np.random.default_rng(0)
    initial = ByteCNN.initial(rng, prior=0.5)
    return ByteCNN(*(layer + rng.normal(0, 0.1, layer.shape) for layer in initial))


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 252, 253, 1000])
def test_chunks_cover_every_convolution_window(length):
    starts, stops, counts = compute_chunk_spans(np.array([7, 7 + length]))
    assert counts.tolist() == [len(starts)] and (starts[0], stops[-1]) == (
        7,
        7 + length,
    )
    assert all(stops - starts == min(length, CHUNK_BYTES))
    assert all(stops[:-1] - starts[1:] >= FILTER_BYTES - 1)


def test_gradient_matches_finite_differences(network):
    data, offsets = flat_bytes(
        pa.array([random_sentence(random.Random(0), 90), "é" * 300, ""])
    )
    starts, stops, counts = compute_chunk_spans(offsets)
    labels = np.array([1, 0, 1])
    gradient = network.gradient(extract_chunks(data, starts, stops), counts, labels)

    def loss(model: ByteCNN) -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(data, offsets))).mean()

    for name, layer in network._asdict().items():
        eps = np.random.default_rng(1).normal(0, 1e-7, layer.shape)
        loss_delta = loss(network._replace(**{name: layer + eps})) - loss(
            network._replace(**{name: layer - eps})
        )
        assert loss_delta / 2 == pytest.approx(
            (getattr(gradient, name) * eps).sum(), rel=1e-4
        ), name


def test_score_depends_on_end_of_long_text_but_not_on_other_texts_in_batch(network):
    text = random_sentence(random.Random(0), 20_000)
    batch_scores = network.probabilities(
        *flat_bytes(pa.array([text, "between", f"{text} ###"]))
    )
    assert batch_scores[0] != batch_scores[2]
    assert network.probabilities(*flat_bytes(pa.array(["between"]))) == pytest.approx(
        batch_scores[1]
    )


def test_fit_generalizes_and_is_independent_of_input_order_and_partitioning(
    spark, scattered
):
    rng = random.Random(0)
    rows = [
        (n, random_sentence(rng, 40).replace(" ", " " if n % 3 else "$$ "))
        for n in range(90)
    ]
    model, reordered_model = (
        fit_quality(
            df,
            df.filter("doc_id < 60").selectExpr("doc_id", "doc_id % 3 > 0 AS quality"),
            steps=40,
        )
        for df in (documents(spark, rows), documents(scattered, rows[::-1]))
    )
    assert all(map(np.array_equal, model, reordered_model))
    scores = model.probabilities(*flat_bytes(pa.array([text for _, text in rows[60:]])))
    assert (scores > 0.5).tolist() == [n % 3 > 0 for n in range(60, 90)]


def test_scoring_handles_edge_case_rows_and_preserves_columns(spark, network):
    docs = edge_case_documents(spark).selectExpr("*", "'mine' AS quality")
    scored = with_quality(docs, network).select("doc_id", "quality", "key").collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 < row.quality < 1 and row.key == "mine" for row in scored
    )
    null_text_score, empty_text_score = (
        row.quality for row in scored if row.doc_id in (1, 2)
    )
    assert null_text_score == pytest.approx(empty_text_score)


def test_empty_training_set_predicts_probability_one_half(spark):
    untrained = fit_quality(
        documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert (
        with_quality(documents(spark, [(1, "any text")]), untrained).first().quality
        == 0.5
    )
    assert with_quality(documents(spark, []), untrained).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    labels_by_id = dict(read_rows(data_root / "sf0.1", "labels", "doc_id", "quality"))
    scores = (
        queries.quality_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    assert all(zlib.crc32(b"%d" % row.doc_id) % 5 == 0 for row in scores)
    predicted, label = np.array(
        [
            (row.predicted, labels_by_id[row.doc_id])
            for row in scores
            if row.doc_id in labels_by_id
        ]
    ).T
    assert predicted[label == 1].mean() > 0.99 and predicted[label == 0].mean() < 0.08
