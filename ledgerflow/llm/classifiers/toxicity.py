"""Toxicity scoring with a k-nearest-neighbours (k-NN) classifier over labelled examples.

Toxic content is usually a few words in a text on another subject, so similarity over all words would
match neighbours by topic. The vocabulary is therefore limited to terms that discriminate between the
labels. Within that feature space, the nearest-neighbour search by TF-IDF cosine similarity is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    count_if,
    desc,
    posexplode,
    struct,
    when,
    xxhash64,
)

from ledgerflow.llm.arrays import lengths_to_offsets
from ledgerflow.llm.classifiers.examples import (
    sample_labelled_examples,
    downsample_near_duplicates,
)
from ledgerflow.llm.classifiers.neighbours import PlattCalibrator, KnnClassifier
from ledgerflow.llm.classifiers.terms import (
    SparseMatrix,
    Vectoriser,
    extract_distinct_terms,
    count_terms,
)
from ledgerflow.llm.workers import (
    map_texts,
    prepare_workers,
    iter_text_batches,
    sanitised_text,
)
from ledgerflow.sources.scratch import materialize

_MIN_TOXIC_EXAMPLES = 2
_CANDIDATES_PER_TERM = 25
# Repeated occurrences of a term add evidence, but are capped so that a single example cannot dominate.
_MAX_TERM_COUNT_PER_EXAMPLE = 4
# Minimum G statistic and minimum toxic-to-clean frequency ratio for a term to be selected.
_MIN_SIGNIFICANCE = 20.0
_MIN_RATIO = 10.0
_MAX_EVIDENCE_ITEMS = 3
_PREDICTION_SCHEMA = "score double, terms array<string>, neighbours array<struct<doc_id: long, toxic: int, cosine: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    vectoriser: Vectoriser
    voters: KnnClassifier
    calibration: PlattCalibrator
    # The `doc_id` and label of one representative example for each vector in the k-NN index.
    witnesses: pa.StructArray

    def judge(self, texts: pa.Array) -> pa.Array:
        vectors = self.vectoriser.vectors(texts)
        vocabulary = self.vectoriser.vocabulary
        knn_results = list(self.voters.polls(vectors, len(texts)))
        scores = self.calibration.probabilities(
            np.array([result.margin for result in knn_results])
        )
        in_vocabulary = vectors.columns < len(vocabulary)
        terms = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(vectors.rows[in_vocabulary], minlength=len(texts))
            ),
            vocabulary.take(vectors.columns[in_vocabulary]).cast(pa.string()),
        )
        nearest = [result.neighbours[:_MAX_EVIDENCE_ITEMS] for result in knn_results]
        cosines = np.concatenate(
            [result.cosines[:_MAX_EVIDENCE_ITEMS] for result in knn_results]
        )
        evidence = [*self.witnesses.take(np.concatenate(nearest)).flatten(), cosines]
        neighbours = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, nearest))),
            pa.StructArray.from_arrays(evidence, ["doc_id", "toxic", "cosine"]),
        )
        return pa.StructArray.from_arrays(
            [scores, terms, neighbours], ["score", "terms", "neighbours"]
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2000,
    num_neighbours: int = 9,
) -> ToxicityModel:
    """Fit a model to `labels.toxic`, on at most `max_examples` of the labelled documents.

    The sample is used to select the vocabulary, build the k-NN index and run leave-one-out calibration.
    IDF is computed over all of `documents`. Without toxic examples, every text gets a low score.
    """
    prepare_workers(documents.sparkSession)
    examples = materialize(
        sample_labelled_examples(documents, labels, "toxic", max_examples)
    )
    vocabulary = _select_discriminative_terms(examples, max_terms)
    doc_frequencies, num_documents = _count_term_occurrences(
        documents, vocabulary, at_most=1
    )
    vectoriser = Vectoriser(
        vocabulary, 1 + np.log((1 + num_documents) / (1 + doc_frequencies))
    )
    distinct_vectors = _build_distinct_vectors(examples, vectoriser)
    table = distinct_vectors.toArrow().sort_by(
        [("main_term", "ascending"), ("content", "ascending")]
    )
    terms, weights = (table[name].combine_chunks() for name in ("terms", "weights"))
    vectors = SparseMatrix(
        *map(
            np.asarray,
            (terms.value_parent_indices(), terms.flatten(), weights.flatten()),
        )
    )
    label_counts = np.stack(
        [table[name].to_numpy() for name in ("clean", "toxic")], axis=1
    )
    knn = KnnClassifier(vectors, len(vocabulary) + 1, label_counts, num_neighbours)
    return ToxicityModel(
        vectoriser,
        knn,
        _calibrate(distinct_vectors, knn),
        table["witness"].combine_chunks(),
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` struct: the text's `score`, with its matched `terms` and nearest `neighbours` as evidence.

    The score estimates the probability of label 1 from the text alone. A null or empty text is scored
    like any other text with no vocabulary terms. Rows are scored independently, without a shuffle.
    """
    spark = documents.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    return documents.withColumn(
        "toxicity",
        map_texts(spark, lambda texts: model_bc.value.judge(texts), _PREDICTION_SCHEMA),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    scored = with_toxicity(
        documents.select("text", struct("*").alias("document")), model
    )
    return scored.filter(col("toxicity.score") < threshold).select("document.*")


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select terms that are far more frequent in toxic examples than in clean ones, using a G-test (Dunning, 1993)."""
    toxic = downsample_near_duplicates(examples.filter("label = 1"))
    clean = examples.filter("label = 0")
    candidates = _find_frequent_terms(toxic, _CANDIDATES_PER_TERM * max_terms)
    (toxic_counts, toxic_total), (clean_counts, clean_total) = (
        _count_term_occurrences(df, candidates, _MAX_TERM_COUNT_PER_EXAMPLE)
        for df in (toxic, clean)
    )
    toxic_counts = toxic_counts[:-1]
    clean_counts = clean_counts[:-1]
    alt_log_likelihood = _log_likelihood(toxic_counts, toxic_total) + _log_likelihood(
        clean_counts, clean_total
    )
    g_statistic = 2 * (
        alt_log_likelihood
        - _log_likelihood(toxic_counts + clean_counts, toxic_total + clean_total)
    )
    eligible = (g_statistic >= _MIN_SIGNIFICANCE) & (
        toxic_counts * clean_total >= _MIN_RATIO * clean_counts * toxic_total
    )
    ranked = np.argsort(-g_statistic, kind="stable")
    return candidates.take(ranked[eligible[ranked]][:max_terms])


def _log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, 1) / max(trials, 1))
        for count in (successes, trials - successes)
    )


def _find_frequent_terms(examples: DataFrame, most: int) -> pa.Array:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_batches(batch["text"]):
                terms = extract_distinct_terms(texts)
                doc_frequencies = np.bincount(count_terms(texts, terms).columns)[:-1]
                yield pa.record_batch(
                    {"term": terms.cast(pa.string()), "holders": doc_frequencies}
                )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_frequencies, "term string, holders long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("holders").alias("holders"))
    frequent = (
        totals.filter(col("holders") >= _MIN_TOXIC_EXAMPLES)
        .orderBy(desc("holders"), "term")
        .limit(most)
    )
    return frequent.toArrow()["term"].combine_chunks().cast(pa.large_string())


def _count_term_occurrences(
    documents: DataFrame, vocabulary: pa.Array, at_most: int
) -> tuple[np.ndarray, int]:
    """Return term and out-of-vocabulary counts, capped at `at_most` per document, and the maximum possible count."""
    num_columns = len(vocabulary) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_columns + 1, np.int64)
        for batch in batches:
            totals[-1] += at_most * len(batch)
            for texts in iter_text_batches(batch["text"]):
                _, terms, counts = count_terms(texts, vocabulary)
                np.add.at(totals, terms, np.minimum(counts, at_most).astype(np.int64))
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    partial_counts = documents.select(sanitised_text().alias("text")).mapInArrow(
        count_partition, "place long, total long"
    )
    table = partial_counts.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals = np.bincount(
        table["place"].to_numpy(), table["total"].to_numpy(), num_columns + 1
    )
    return totals[:-1], int(totals[-1])


def _build_distinct_vectors(examples: DataFrame, vectoriser: Vectoriser) -> DataFrame:
    def vectorise(texts: pa.Array) -> pa.Array:
        rows, *fields = vectoriser.vectors(texts)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        list_arrays = [pa.ListArray.from_arrays(offsets, field) for field in fields]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "weights"])

    vector = map_texts(
        examples.sparkSession, vectorise, "terms array<long>, weights array<double>"
    )
    label = col("label")
    majority_label = F.round(avg(label)).cast("int")
    min_doc_ids = array(
        *(F.min(when(label == value, col("doc_id"))) for value in (0, 1))
    )
    by_vector = examples.withColumn("vector", vector).groupBy(
        "vector.terms", "vector.weights"
    )
    grouped = by_vector.agg(
        count_if(label == 0).alias("clean"),
        count_if(label == 1).alias("toxic"),
        struct(
            min_doc_ids[majority_label].alias("doc_id"), majority_label.alias("toxic")
        ).alias("witness"),
    )
    # Sorting by the highest-weighted term clusters similar vectors into the same index blocks.
    main_term = array_max(arrays_zip("weights", "terms"))["terms"]
    return materialize(
        grouped.withColumns(
            {"main_term": main_term, "content": xxhash64("terms", "weights")}
        )
    )


def _calibrate(distinct_vectors: DataFrame, knn: KnnClassifier) -> PlattCalibrator:
    knn_bc = distinct_vectors.sparkSession.sparkContext.broadcast(knn)

    def compute_margins(
        terms: pa.Array, weights: pa.Array, labels: pa.Array
    ) -> pa.Array:
        examples = zip(
            *(
                column.to_numpy(zero_copy_only=False)
                for column in (terms, weights, labels)
            ),
            strict=True,
        )
        return pa.array(
            [knn_bc.value.poll(*example).margin for example in examples], pa.float64()
        )

    by_label = distinct_vectors.select(
        "terms",
        "weights",
        posexplode(array("clean", "toxic")).alias("label", "examples"),
    )
    margin = arrow_udf(compute_margins, "double")("terms", "weights", "label")
    table = (
        by_label.filter("examples > 0")
        .select(margin.alias("margin"), "label", "examples")
        .toArrow()
    )
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return PlattCalibrator.fit(*(column.to_numpy() for column in table.columns))
