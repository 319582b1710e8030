"""Select labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, expr, split, xxhash64

from ledgerflow.llm.documents import broadcast_if_small
from ledgerflow.llm.workers import sanitised_text
from ledgerflow.operators.frames import with_column_evaluated_once
from ledgerflow.operators.keyed import first_per_key, semi_join
from ledgerflow.sources.scratch import materialize


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_examples(
    documents: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents by id hash and return their `text`, `doc_id` and binary `label`.

    `labels_df` must contain `doc_id` and the column named by `label_col`. Labels other than 0 and 1, or
    without a matching document, are ignored. Identical texts are deduplicated and given their majority
    label, with ties resolved to 1.
    """
    majority_label = F.round(avg("label")).cast("int").alias("label")
    valid_df = labels_df.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    valid_df = materialize(
        semi_join(valid_df, documents, "doc_id").groupBy("doc_id").agg(majority_label)
    )
    # Pre-filter so the task that merges each partition's top rows does not have to read them all.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_df = (
        valid_df.filter(sample_key * valid_df.count() <= 2 * max_examples + 100)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    texts_df = documents.select("doc_id", sanitised_text().alias("text")).join(
        broadcast_if_small(sampled_df), "doc_id"
    )
    return texts_df.groupBy("text").agg(F.min("doc_id").alias("doc_id"), majority_label)


def downsample_near_duplicates(
    examples_df: DataFrame, max_per_cluster: int = 3
) -> DataFrame:
    """Keep about `max_per_cluster` examples per near-duplicate cluster, so their words do not bias the model.

    Most near-duplicates share the same MinHash over five-word shingles. A second seed catches most of the rest.
    """
    for seed in range(2):
        min_hash = expr(
            f"array_min(transform(words, (word, at) -> xxhash64({seed}, slice(words, at + 1, 5))))"
        )
        hashed_df = with_column_evaluated_once(
            examples_df, "words", split("text", r"\s+")
        ).withColumn("shingle", min_hash)
        examples_df = first_per_key(
            hashed_df, "shingle", ["doc_id", "text"], max_per_cluster
        ).select(examples_df.columns)
    return materialize(examples_df)
