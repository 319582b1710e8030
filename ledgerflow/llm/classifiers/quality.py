"""Score document quality with a byte-level convolutional network."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.arrays import flat_bytes, lengths_to_offsets
from ledgerflow.llm.classifiers.byte_cnn import (
    CHUNK_BYTES,
    ByteCNN,
    compute_chunk_spans,
    extract_chunks,
    train,
)
from ledgerflow.llm.classifiers.examples import sample_labelled_examples
from ledgerflow.llm.workers import map_texts


def fit_quality(
    documents: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 6000,
    chunks_per_example: int = 12,
    steps: int = 500,
) -> ByteCNN:
    """Train a model to predict `labels_df.quality`, using a bounded sample collected to the driver.

    The sample has at most `max_examples` documents, each with at most `chunks_per_example` evenly spaced
    chunks (18 MB by default). Unless both classes are present, the model predicts the smoothed proportion
    of label 1 for every text, which is 0.5 if there are no examples.
    """
    chunks_col = map_texts(
        documents.sparkSession,
        partial(_sample_chunks_evenly, most=chunks_per_example),
        "binary",
    )
    examples_df = sample_labelled_examples(
        documents, labels_df, "quality", max_examples
    ).select(chunks_col.alias("chunks"), "label")
    sample = examples_df.orderBy("chunks", "label").limit(max_examples).collect()
    chunks = [
        np.frombuffer(example.chunks, np.uint16).reshape(-1, CHUNK_BYTES)
        for example in sample
    ]
    return train(chunks, np.array([example.label for example in sample]), steps)


def with_quality(documents: DataFrame, model: ByteCNN) -> DataFrame:
    """Add a `quality` column with the probability of label 1, predicted from the full text alone.

    Null or empty text is scored as a single chunk of padding. Rows are scored independently, with no shuffle.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(*flat_bytes(texts)))

    return documents.withColumn(
        "quality", map_texts(documents.sparkSession, score_batch, "double")
    )


def _sample_chunks_evenly(texts: pa.Array, most: int) -> pa.Array:
    data, offsets = flat_bytes(texts)
    starts, stops, counts = compute_chunk_spans(offsets)
    indices_per_text = (
        np.linspace(low, high - 1, min(most, high - low), dtype=int)
        for low, high in pairwise(lengths_to_offsets(counts))
    )
    return pa.array(
        [
            extract_chunks(data, starts[indices], stops[indices]).tobytes()
            for indices in indices_per_text
        ],
        pa.binary(),
    )
