"""Corpus operators with their production settings, each taking a Spark session and a data directory.

The directory contains the `documents`, `labels`, `pages` and `embeddings` tables as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ledgerflow.llm.classifiers.examples import in_fold
from ledgerflow.llm.classifiers.quality import fit_quality, with_quality
from ledgerflow.llm.classifiers.toxicity import (
    ToxicityModel,
    fit_toxicity,
    with_toxicity,
)
from ledgerflow.llm.dedup.exact import find_exact_duplicates
from ledgerflow.llm.dedup.simhash import find_near_duplicates
from ledgerflow.llm.mixing import MixConfig, plan_mix
from ledgerflow.llm.search.top_k import build_index, quantise, search
from ledgerflow.llm.secrets.scan import PATTERN_KINDS, with_secrets
from ledgerflow.llm.tokens.bpe import with_round_trip
from ledgerflow.llm.tokens.counting import with_token_counts
from ledgerflow.llm.tokens.vocabulary import resolve_tokenizer_path
from ledgerflow.llm.warc.normalising import normalise_archives
from ledgerflow.llm.warc.reading import describe_pages, read_index, read_records
from ledgerflow.llm.warc.writing import write_archives
from ledgerflow.sources.scratch import new_temp_folder

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
DEFAULT_MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_passes=2)
# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.3
# The number of folds, and the fold held out from training.
TOXICITY_HOLD_OUT = (4, 2)
QUALITY_HOLD_OUT = (5, 0)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for CPU-intensive work, repartitioning if there are fewer partitions than cores."""
    documents = read(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(num_cores)
        if documents.rdd.getNumPartitions() < num_cores
        else documents
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained from its duplicate group, ignoring ASCII case."""
    groups_df = find_exact_duplicates(read(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicates(read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    context_length: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `context_length`."""
    counts_df = with_token_counts(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > context_length).alias("over_limit"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, make the archives seekable, and read the pages back.

    Archives are written to `archive_dir`, or by default to a temporary directory that lasts until the application ends.
    """
    output_dir = archive_dir or new_temp_folder(spark)
    normalise_archives(
        write_archives(read(spark, data_dir, "pages"), f"{output_dir}/whole"),
        f"{output_dir}/seekable",
    )
    return describe_pages(
        read_records(read_index(spark, f"{output_dir}/seekable"))
    ).drop("url")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    round_trip_df = with_round_trip(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
    )
    ids = col("round_trip.token_ids")
    return round_trip_df.select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("round_trip.decoded", 256).alias("decoded_sha256"),
    )


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on `documents` using the labels in `data_dir`, excluding the held-out fold."""
    return fit_toxicity(
        documents, read(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLD_OUT))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the supporting terms and labelled neighbours."""
    documents = read_documents(spark, data_dir)
    scored_df = with_toxicity(
        documents, train_toxicity_model(spark, documents, data_dir)
    )
    return scored_df.select(
        *_prediction_columns("toxicity.score", TOXICITY_HOLD_OUT),
        "toxicity.terms",
        "toxicity.neighbours",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    documents = read_documents(spark, data_dir)
    model = fit_quality(
        documents, read(spark, data_dir, "labels").filter(~in_fold(*QUALITY_HOLD_OUT))
    )
    return with_quality(documents, model).select(
        *_prediction_columns("quality", QUALITY_HOLD_OUT)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those detected by pattern alone."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    return plan_mix(read(spark, data_dir, "documents"), config).shares.drop("key")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top `k` matches by inner product for each vector whose id is divisible by `query_every`."""
    vectors = quantise(read(spark, data_dir, "embeddings"), scale=64)
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % query_every == 0), k
    )


def _prediction_columns(score_col: str, hold_out: tuple[int, int]) -> list[Column]:
    predicted = (col(score_col) >= THRESHOLD).cast("int").alias("predicted")
    return [
        col("doc_id"),
        in_fold(*hold_out).alias("held_out"),
        col(score_col).alias("score"),
        predicted,
    ]
