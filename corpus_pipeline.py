"""Prepare raw documents for training: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last return rows from their input and preserve its schema, regardless of column names. Null text is
treated as empty, a null `doc_id` or `source` is treated as a regular value, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from ledgerflow.llm.classifiers.toxicity import drop_toxic
from ledgerflow.llm.dedup.exact import drop_exact_duplicates
from ledgerflow.llm.dedup.simhash import drop_near_duplicates
from ledgerflow.llm.mixing import mix_documents
from ledgerflow.llm.queries import (
    DEFAULT_MIX_CONFIG,
    THRESHOLD,
    TRAINING_TOKENIZER,
    read_documents,
    train_toxicity_model,
)
from ledgerflow.llm.tokens.bpe import with_round_trip
from ledgerflow.llm.tokens.vocabulary import resolve_tokenizer_path
from ledgerflow.llm.workers import sanitised_text
from ledgerflow.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir), THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times, interleaving sources to match their target weights."""
    return mix_documents(docs, DEFAULT_MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `source`, `token_ids`, `n_tokens` and a round-trip check."""
    return with_round_trip(docs, resolve_tokenizer_path(TRAINING_TOKENIZER)).select(
        "doc_id",
        "source",
        "round_trip.token_ids",
        size("round_trip.token_ids").cast("long").alias("n_tokens"),
        (col("round_trip.decoded") == sanitised_text()).alias("decodes_to_text"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
