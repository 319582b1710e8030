"""Predict the number of days between an instalment's due date and its settlement.

The median minimises absolute error, but most customers have too few payments for a reliable estimate.
Each customer's median is therefore shrunk towards the median for their risk level, which is in turn
shrunk towards the global median. Each group's median is weighted by its payment count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile, struct

from ledgerflow.forecasting.inputs import get_due_dates_with_risk_level
from ledgerflow.functions.settlement import days_late, is_settled
from ledgerflow.operators.keyed import lookup
from ledgerflow.sources.scratch import materialize

# Payments more than this many days from their due date are treated as data entry errors.
MAX_DELAY_DAYS = 365
# Weight of the prior (the parent group's estimate), as a pseudo-count of payments.
_PRIOR_WEIGHT = 1.0


def predict_delays(
    customers: DataFrame, due_dates: DataFrame, *, train_before: date
) -> DataFrame:
    """Train on settlements before `train_before` and return `predicted_days` for those on or after it."""
    settled_df = materialize(
        get_due_dates_with_risk_level(customers, due_dates)
        .filter(is_settled() & (F.abs(days_late()) <= MAX_DELAY_DAYS))
        .select(
            "sage_ecriture_id",
            "customer_sage_id",
            "risk_level",
            "date_regle",
            days_late().alias("days_late"),
        )
    )
    is_training_row = col("date_regle") < train_before
    training_df = settled_df.filter(is_training_row)
    scoring_df = settled_df.filter(~is_training_row)
    estimate = lit(_compute_medians(training_df).first().median or 0.0)
    for group_column in ("risk_level", "customer_sage_id"):
        medians = _compute_medians(training_df, group_column).select(
            group_column, struct("median", "payments").alias(f"{group_column}_record")
        )
        scoring_df = lookup(scoring_df, medians, group_column)
        estimate = _blend_with_prior(col(f"{group_column}_record"), estimate)
    return scoring_df.select(
        "sage_ecriture_id", "days_late", estimate.alias("predicted_days")
    )


def _compute_medians(training_df: DataFrame, *group_columns: str) -> DataFrame:
    """Compute exact medians from a delay histogram, which limits each group to `2 * MAX_DELAY_DAYS + 1` rows."""
    counts = training_df.groupBy(*group_columns, "days_late").agg(
        count("*").alias("payments")
    )
    median = percentile("days_late", 0.5, col("payments"))
    return counts.groupBy(*group_columns).agg(
        median.alias("median"), F.sum("payments").alias("payments")
    )


def _blend_with_prior(stats: Column, prior: Column) -> Column:
    blended = (stats["median"] * stats["payments"] + prior * _PRIOR_WEIGHT) / (
        stats["payments"] + _PRIOR_WEIGHT
    )
    return coalesce(blended, prior)
