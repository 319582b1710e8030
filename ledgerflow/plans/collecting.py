"""Accounts receivable plans for credit control: outstanding balances, late payments and collection forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.forecasting.cash import forecast_collections
from ledgerflow.forecasting.delay import predict_delays
from ledgerflow.forecasting.lateness import score_lateness
from ledgerflow.forecasting.segments import segment_customers
from ledgerflow.model.entities import DEFAULT_RULES, Rules
from ledgerflow.model.tables import (
    DOCUMENTS,
    ENTRIES,
    STAGED_CUSTOMERS,
    STAGED_DUE_DATES,
    STAGED_INVOICES,
)
from ledgerflow.plans.common import FIRST_DAY
from ledgerflow.reports import estimates, receivables
from ledgerflow.sources.data_folder import read_table, read_tables


def receivables_ageing(
    spark: SparkSession, data_dir: str, *, as_of: date = FIRST_DAY
) -> DataFrame:
    """Aggregate each customer's open due dates into standard ageing buckets."""
    return receivables.ageing(read_table(spark, data_dir, STAGED_DUE_DATES), as_of)


def credit_alerts(
    spark: SparkSession, data_dir: str, *, as_of: date = FIRST_DAY
) -> DataFrame:
    """Return customers who exceed their credit limit or their maximum days overdue."""
    return receivables.find_customers_over_limits(
        *read_tables(spark, data_dir, STAGED_CUSTOMERS, STAGED_DUE_DATES), as_of
    )


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted mean, median and maximum payment delay per customer."""
    return receivables.summarise_payment_delays(
        read_table(spark, data_dir, STAGED_DUE_DATES)
    )


def customer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's statement: amounts due and payments in date order, with a running balance."""
    return receivables.build_customer_statements(
        read_table(spark, data_dir, STAGED_DUE_DATES)
    )


def month_end_receivables(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2020, 1, 1),
    last_month: date = date(2025, 8, 1),
) -> DataFrame:
    """Compute the overdue balance at each month end, by customer risk level."""
    customers, due_dates = read_tables(
        spark, data_dir, STAGED_CUSTOMERS, STAGED_DUE_DATES
    )
    return receivables.compute_month_end_overdue(
        customers, due_dates, first_month, last_month
    )


def net_billing(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank customers within each year by invoices net of credit notes, with their cumulative share of billing."""
    return receivables.rank_customers_by_net_billing(
        read_table(spark, data_dir, DOCUMENTS), rules
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct counts of customers and invoices with due dates, by month, by year and overall."""
    return estimates.estimate_active_customers(
        read_table(spark, data_dir, ENTRIES), rules
    )


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Return the ledger's heavy-hitter accounts with their approximate row counts."""
    return estimates.find_heavy_hitter_accounts(
        read_table(spark, data_dir, ENTRIES), share
    )


def late_payment_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2025, 1, 1),
    score_from: date = date(2025, 2, 1),
    score_until: date = date(2025, 7, 31),
) -> DataFrame:
    """Predict the probability that each due date in the scoring period exceeds the overdue limit, with its label."""
    customers, due_dates = read_tables(
        spark, data_dir, STAGED_CUSTOMERS, STAGED_DUE_DATES
    )
    return score_lateness(
        customers,
        due_dates,
        train_before=train_before,
        score_from=score_from,
        score_until=score_until,
    )


def payment_delay_model(
    spark: SparkSession, data_dir: str, *, train_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Return predicted and actual days late for each instalment settled after the training period."""
    return predict_delays(
        *read_tables(spark, data_dir, STAGED_CUSTOMERS, STAGED_DUE_DATES),
        train_before=train_before,
    )


def collections_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2025, 6, 2),
    weeks: int = 12,
) -> DataFrame:
    """Forecast weekly cash collections from open due dates, alongside the amounts due and actually paid."""
    staging_tables = read_tables(
        spark, data_dir, STAGED_CUSTOMERS, STAGED_INVOICES, STAGED_DUE_DATES
    )
    return forecast_collections(*staging_tables, start=start, weeks=weeks)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    due_before: date = date(2025, 8, 1),
    segments: int = 5,
) -> DataFrame:
    """Segment customers by volume, value and payment delay to inform collection policy."""
    return segment_customers(
        read_table(spark, data_dir, STAGED_DUE_DATES),
        due_before=due_before,
        segments=segments,
    )
