"""Prepare training data for the forecasting models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerflow.model.entities import CUSTOMERS, DUE_DATES
from ledgerflow.operators.keyed import lookup
from ledgerflow.staging.overview import latest_rows


def get_due_dates_with_risk_level(
    customers: DataFrame, due_dates: DataFrame
) -> DataFrame:
    """Return the latest row per due date with its customer's `risk_level`, defaulting to 'unknown'."""
    risk_levels = latest_rows(customers, CUSTOMERS).select(
        col("sage_id").alias("customer_sage_id"), "risk_level"
    )
    return lookup(
        latest_rows(due_dates, DUE_DATES), risk_levels, "customer_sage_id"
    ).fillna({"risk_level": "unknown"})
