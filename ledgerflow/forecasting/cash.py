"""Forecast weekly cash collections from open due dates.

Payment is modelled with survival analysis. A life table gives the hazard rate, the fraction of the
outstanding amount paid in a week, by risk level and weeks past due. Unpaid due dates are right-censored
at the forecast date, so bad debts count as exposure and lower the rates instead of being excluded.
Each open amount is then projected forward from its current age using these rates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    product,
    sequence,
    when,
)

from ledgerflow.forecasting.inputs import get_due_dates_with_risk_level
from ledgerflow.functions.money import total
from ledgerflow.functions.settlement import paid_amount
from ledgerflow.operators.frames import create_values_df, union_all
from ledgerflow.operators.keyed import lookup
from ledgerflow.sources.scratch import materialize

# The life table has one bucket per week in this age range. The first and last buckets are open-ended.
_MIN_AGE_WEEKS = -13
_MAX_AGE_WEEKS = 156


def forecast_collections(
    customers: DataFrame,
    invoices: DataFrame,
    due_dates: DataFrame,
    *,
    start: date,
    weeks: int = 12
) -> DataFrame:
    """Return weekly totals from `start`: the amount `scheduled`, the `forecast` as of that date, and `actual` payments."""

    def week_offset(date_column: str) -> Column:
        return floor(datediff(date_column, lit(start)) / 7).cast("int")

    invoices_by_number = invoices.filter(col("invoice_date") < start).groupBy(
        col("sage_id").alias("invoice_sage_id")
    )
    billing_weeks = invoices_by_number.agg(
        F.min(week_offset("invoice_date")).alias("billed_week")
    )
    cohorts = materialize(
        lookup(
            get_due_dates_with_risk_level(customers, due_dates),
            billing_weeks,
            "invoice_sage_id",
            "inner",
        )
        .withColumns(
            {
                "due_week": week_offset("due_date"),
                "paid_week": week_offset("date_regle"),
            }
        )
        .groupBy("risk_level", "billed_week", "due_week", "paid_week")
        .agg(F.sum("amount").alias("amount"), F.sum(paid_amount()).alias("paid"))
    )
    # Mask payments made on or after the forecast date to prevent data leakage.
    is_paid_before_start = col("paid_week") < 0
    training_df = (
        cohorts.groupBy(
            "risk_level",
            "billed_week",
            "due_week",
            when(is_paid_before_start, col("paid_week")).alias("paid_week"),
        )
        .agg(
            F.sum("amount").alias("amount"),
            F.sum(when(is_paid_before_start, col("paid"))).alias("paid"),
        )
        .filter("amount > 0")
    )
    open_cohorts = cohorts.filter("paid_week IS NULL OR paid_week >= 0")
    weekly_dfs = [
        create_values_df(cohorts.sparkSession, "week", list(range(weeks))),
        open_cohorts.select(
            col("due_week").alias("week"), col("amount").alias("scheduled")
        ),
        open_cohorts.select(
            col("paid_week").alias("week"), col("paid").alias("actual")
        ),
        _forecast_payments(
            training_df.filter("paid_week IS NULL"),
            _build_life_table(training_df),
            weeks,
        ),
    ]
    return (
        union_all(weekly_dfs)
        .filter(col("week").between(0, weeks - 1))
        .groupBy(date_add(lit(start), col("week") * 7).alias("week_start"))
        .agg(
            total("scheduled").alias("scheduled"),
            total("actual").alias("actual"),
            coalesce(F.sum("forecast"), lit(0.0)).alias("forecast"),
        )
    )


def _age_bucket(age: Column) -> Column:
    return least(greatest(age, lit(_MIN_AGE_WEEKS)), lit(_MAX_AGE_WEEKS))


def _build_life_table(training_df: DataFrame) -> DataFrame:
    """Compute the weekly `closed` and `collected` rates of outstanding amounts by risk level and age `band`.

    An amount counts as exposure from its billing week through the week it was paid or censored.
    """
    first_age = col("first_age")
    last_age = col("last_age")
    bucket = col("band")
    last_observed_week = coalesce("paid_week", lit(-1))
    week_bounds = {
        "first_age": least("billed_week", last_observed_week),
        "last_age": last_observed_week,
    }
    exposure_intervals = training_df.groupBy(
        "risk_level",
        *((week - col("due_week")).alias(name) for name, week in week_bounds.items())
    ).agg(
        F.sum("amount").cast("double").alias("exposed"),
        F.sum(when(col("paid_week").isNotNull(), col("amount")))
        .cast("double")
        .alias("closed"),
        F.sum(greatest("paid", lit(0))).cast("double").alias("collected"),
    )
    entry_age = when(bucket == _age_bucket(first_age), first_age).otherwise(bucket)
    exit_age = when(bucket == _age_bucket(last_age), last_age).otherwise(bucket)
    exposure = F.sum(col("exposed") * (exit_age - entry_age + 1))

    def compute_rate(name: str) -> Column:
        return (
            F.sum(when(bucket == _age_bucket(last_age), col(name))) / exposure
        ).alias(name)

    exploded_df = exposure_intervals.withColumn(
        "band", explode(sequence(_age_bucket(first_age), _age_bucket(last_age)))
    )
    return exploded_df.groupBy("risk_level", "band").agg(
        compute_rate("closed"), compute_rate("collected")
    )


def _forecast_payments(
    unpaid_df: DataFrame, life_table: DataFrame, weeks: int
) -> DataFrame:
    unpaid_df = unpaid_df.groupBy("risk_level", "due_week").agg(
        F.sum("amount").alias("amount")
    )
    horizon_df = unpaid_df.withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
    rates_df = horizon_df.withColumn(
        "band", _age_bucket(col("week") - col("due_week"))
    ).join(life_table, ["risk_level", "band"])
    prior_weeks_window = (
        Window.partitionBy("risk_level", "due_week")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weekly_survival = greatest(1 - coalesce("closed", lit(0.0)), lit(0.0))
    cumulative_survival = coalesce(
        product(weekly_survival).over(prior_weeks_window), lit(1.0)
    )
    return rates_df.select(
        "week",
        (col("amount").cast("double") * cumulative_survival * col("collected")).alias(
            "forecast"
        ),
    )
