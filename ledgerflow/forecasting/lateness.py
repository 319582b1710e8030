"""Predict the probability that a due date is not settled within the overdue limit.

Fits a logistic regression on the customer's payment history, their risk level, and the amount relative
to their average. History counts for training rows are computed out of fold. Otherwise a row's own label
would leak into its features, and the model would overfit to short histories.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from ledgerflow.forecasting.inputs import get_due_dates_with_risk_level
from ledgerflow.functions.settlement import is_late
from ledgerflow.model.entities import RISK_BY_STANDING
from ledgerflow.operators.keyed import lookup
from ledgerflow.sources.scratch import materialize

_NUM_FOLDS = 5


def score_lateness(
    customers: DataFrame,
    due_dates: DataFrame,
    *,
    train_before: date,
    score_from: date,
    score_until: date
) -> DataFrame:
    """Train on due dates before `train_before` and predict `late_probability` for those in the scoring period."""
    if score_from < train_before:
        raise ValueError("The scoring period must not reach into the training period")
    is_training = col("due_date") < train_before
    labelled_df = materialize(
        get_due_dates_with_risk_level(customers, due_dates)
        .filter(is_training | col("due_date").between(score_from, score_until))
        .select(
            "sage_ecriture_id",
            "customer_sage_id",
            "risk_level",
            log1p(F.abs("amount")).alias("size"),
            is_late().alias("is_late"),
            when(
                is_training, pmod(xxhash64("sage_ecriture_id"), _NUM_FOLDS).cast("int")
            ).alias("fold"),
        )
    )
    features_df = lookup(
        labelled_df,
        _aggregate_customer_history(labelled_df.filter("fold IS NOT NULL")),
        "customer_sage_id",
    )
    features_df = features_df.withColumns(
        {"features": _features(), "label": col("is_late").cast("double")}
    )
    training_df = features_df.filter("fold IS NOT NULL")
    scoring_df = features_df.filter("fold IS NULL")

    training_count, late_count = (
        labelled_df.filter("fold IS NOT NULL")
        .agg(count("*"), count_if("is_late"))
        .first()
    )
    if 0 < late_count < training_count:
        scoring_df = (
            LogisticRegression(regParam=1e-3, tol=1e-4)
            .fit(training_df)
            .transform(scoring_df)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((late_count + 1) / (training_count + 2))
    return scoring_df.select(
        "sage_ecriture_id", "is_late", probability.alias("late_probability")
    )


def _aggregate_customer_history(training_df: DataFrame) -> DataFrame:
    """Compute each customer's late and on-time counts per fold, and their mean log amount."""

    def count_per_fold(condition: Column) -> Column:
        return array(
            *(count_if(condition & (col("fold") == fold)) for fold in range(_NUM_FOLDS))
        )

    return training_df.groupBy("customer_sage_id").agg(
        count_per_fold(col("is_late")).alias("late_by_fold"),
        count_per_fold(~col("is_late")).alias("timely_by_fold"),
        avg("size").alias("usual_size"),
    )


def _features() -> Column:
    def count_out_of_fold(col_name: str) -> Column:
        total_count = sum(col(col_name)[fold] for fold in range(_NUM_FOLDS))
        return coalesce(total_count - get(col_name, "fold"), total_count, lit(0))

    late_count = count_out_of_fold("late_by_fold")
    on_time_count = count_out_of_fold("timely_by_fold")
    uncertainty = 1 / sqrt(1 + late_count + on_time_count)
    # Down-weight the risk level as the customer's payment history grows.
    risk_features = [
        when(col("risk_level") == level, uncertainty).otherwise(0.0)
        for level in RISK_BY_STANDING.values()
    ]
    size_deviation = coalesce(col("size") - col("usual_size"), lit(0.0))
    return array_to_vector(
        array(
            log((late_count + 0.5) / (on_time_count + 0.5)),
            uncertainty,
            *risk_features,
            col("size"),
            size_deviation
        )
    )
