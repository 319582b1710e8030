"""Accounts receivable reports. Staging tables are deduplicated to the latest staged row per key."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    last_day,
    least,
    lit,
    month,
    percentile,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from ledgerflow.functions.money import total, sum_if
from ledgerflow.functions.settlement import (
    days_late,
    is_settled,
    open_amount,
    paid_amount,
    paid_on,
)
from ledgerflow.model.entities import (
    CREDIT_NOTE_TYPE,
    CUSTOMERS,
    DEFAULT_RULES,
    DUE_DATES,
    INVOICE_TYPE,
    MAX_DAYS_OVERDUE,
    NO_DATE,
    Rules,
)
from ledgerflow.model.tables import MONEY, TOTAL
from ledgerflow.operators.ordered import (
    running_count,
    running_sum,
    with_window_measures,
)
from ledgerflow.staging.overview import latest_rows

AGEING_BUCKETS = {
    "not_due": "age <= 0",
    "days_1_30": "age BETWEEN 1 AND 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "days_over_90": "age > 90",
}


def open_items(due_dates_df: DataFrame, as_of: date) -> DataFrame:
    """Return due dates with an outstanding balance, adding `open_amount` and `age` in days."""
    columns = {"open_amount": open_amount(), "age": datediff(lit(as_of), "due_date")}
    return (
        latest_rows(due_dates_df, DUE_DATES)
        .withColumns(columns)
        .filter("open_amount > 0")
    )


def ageing(due_dates_df: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each customer's open amounts into ageing buckets."""
    return (
        open_items(due_dates_df, as_of)
        .groupBy("customer_sage_id")
        .agg(
            count("*").alias("open_items"),
            *(
                sum_if(expr(condition), "open_amount").alias(bucket)
                for bucket, condition in AGEING_BUCKETS.items()
            ),
            total("open_amount").alias("open_total"),
            F.min("due_date").alias("oldest_due_date"),
        )
    )


def find_customers_over_limits(
    customers_df: DataFrame, due_dates_df: DataFrame, as_of: date
) -> DataFrame:
    """Return customers who exceed a positive credit limit or their maximum days overdue."""
    credit_terms_df = latest_rows(customers_df, CUSTOMERS).select(
        "sage_id", "risk_level", "credit_limit", "max_days_overdue"
    )
    open_by_age_df = (
        open_items(due_dates_df, as_of)
        .groupBy(col("customer_sage_id").alias("sage_id"), "age")
        .agg(total("open_amount").alias("open_amount"))
    )
    exceeds_max_age = col("age") > coalesce("max_days_overdue", lit(MAX_DAYS_OVERDUE))
    return (
        open_by_age_df.join(credit_terms_df, "sage_id")
        .groupBy("sage_id", "risk_level", "credit_limit")
        .agg(
            total("open_amount").alias("open_total"),
            sum_if(exceeds_max_age, "open_amount").alias("overdue_total"),
        )
        .withColumn(
            "over_limit",
            expr("(credit_limit > 0 AND open_total > credit_limit) IS TRUE"),
        )
        .filter("over_limit OR overdue_total > 0")
    )


def summarise_payment_delays(due_dates_df: DataFrame) -> DataFrame:
    """Summarise payment delays per customer. The exact median uses a per-day histogram, bounded by the date range."""
    has_payment = is_settled() & (col("amount") > 0) & (col("date_regle") > NO_DATE)
    settled_df = latest_rows(due_dates_df, DUE_DATES).filter(has_payment)
    histogram_df = settled_df.groupBy(
        "customer_sage_id", days_late().alias("days")
    ).agg(count("*").alias("items"), F.sum("amount").alias("amount"))
    weighted_days_late = F.sum(col("amount") * col("days")).cast("double") / F.sum(
        "amount"
    ).cast("double")
    return histogram_df.groupBy("customer_sage_id").agg(
        F.sum("items").alias("settled_items"),
        total("amount").alias("settled_amount"),
        F.sum(when(col("days") > 0, col("items")).otherwise(0)).alias("late_items"),
        weighted_days_late.alias("weighted_days_late"),
        percentile("days", 0.5, col("items")).alias("median_days_late"),
        F.max("days").alias("worst_days_late"),
    )


def build_customer_statements(due_dates_df: DataFrame) -> DataFrame:
    """Return each customer's amounts due and payments, numbered in date order, with a running balance."""

    def build_line(kind: str, line_date: Column, movement: Column) -> Column:
        return struct(
            line_date.alias("line_date"),
            lit(kind).alias("kind"),
            movement.cast(MONEY).alias("movement"),
        )

    line_structs = array(
        build_line("due", col("due_date"), col("amount")),
        build_line("payment", paid_on(), -paid_amount()),
    )
    lines_df = (
        latest_rows(due_dates_df, DUE_DATES)
        .select("customer_sage_id", "sage_ecriture_id", inline(line_structs))
        .filter("kind = 'due' OR movement < 0")
    )
    sort_cols = ["line_date", "kind", "sage_ecriture_id"]
    return with_window_measures(
        lines_df,
        "customer_sage_id",
        sort_cols,
        line_no=running_count(),
        balance=running_sum("movement"),
    ).select(
        "customer_sage_id",
        "line_no",
        *sort_cols,
        "movement",
        col("balance").cast(TOTAL),
    )


def compute_month_end_overdue(
    customers_df: DataFrame,
    due_dates_df: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Compute overdue item counts, customer counts and amounts at each month end, by customer risk level.

    Due dates are aggregated into month intervals before being exploded into month ends. To count each
    customer once per month, an interval counts them only in months not covered by their earlier intervals.
    """
    intervals_df = _compute_overdue_intervals(due_dates_df, first_month, last_month)
    customer_window = Window.partitionBy("customer_sage_id").orderBy("since", "until")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    intervals_df = intervals_df.withColumn(
        "claims_from", greatest("since", F.max("until").over(preceding_window))
    )
    risk_levels_df = latest_rows(customers_df, CUSTOMERS).select(
        col("sage_id").alias("customer_sage_id"), "risk_level"
    )
    by_risk_df = (
        intervals_df.join(risk_levels_df, "customer_sage_id", "left")
        .fillna({"risk_level": "unknown"})
        .groupBy("risk_level", "since", "until", "claims_from")
        .agg(
            F.sum("items").alias("items"),
            count("*").alias("customers"),
            F.sum("owed").alias("owed"),
        )
    )
    return (
        by_risk_df.withColumn("month", explode(sequence("since", col("until") - 1)))
        .groupBy(
            last_day(add_months(lit(first_month), "month")).alias("month_end"),
            "risk_level",
        )
        .agg(
            F.sum("items").alias("overdue_items"),
            F.sum(when(col("month") >= col("claims_from"), col("customers"))).alias(
                "overdue_customers"
            ),
            total("owed").alias("overdue_amount"),
        )
    )


def rank_customers_by_net_billing(
    documents_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank customers per year by invoices net of credit notes, with the cumulative share of the yearly total."""
    document_type = col("do_type")
    sales_df = documents_df.filter(
        document_type.isin(INVOICE_TYPE, CREDIT_NOTE_TYPE)
        & col("do_tiers").startswith(rules.account_prefix)
        & (col("do_date") >= rules.cutoff)
        & col("do_totalttc").isNotNull()
    )
    billing_df = (
        sales_df.distinct()
        .withColumn("unsigned", F.abs("do_totalttc"))
        .groupBy(
            year("do_date").alias("billing_year"),
            col("do_tiers").alias("customer_sage_id"),
        )
        .agg(
            sum_if(document_type == INVOICE_TYPE, "do_totalttc").alias("invoiced"),
            sum_if(document_type == CREDIT_NOTE_TYPE, "unsigned").alias("credited"),
        )
        .withColumn("net_amount", (col("invoiced") - col("credited")).cast(TOTAL))
    )
    sort_cols = [desc("net_amount"), "customer_sage_id"]
    ranked_df = with_window_measures(
        billing_df,
        "billing_year",
        sort_cols,
        place=running_count(),
        so_far=running_sum("net_amount"),
    )
    yearly_totals_df = ranked_df.groupBy("billing_year").agg(
        F.sum("net_amount").alias("whole")
    )
    cumulative_share = try_divide(
        col("so_far").cast("double"), col("whole").cast("double")
    )
    # One row per calendar year is small enough to broadcast at any scale.
    with_totals_df = ranked_df.join(broadcast(yearly_totals_df), "billing_year")
    return with_totals_df.select(
        *billing_df.columns, "place", cumulative_share.alias("cumulative_share")
    )


def _compute_overdue_intervals(
    due_dates_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Aggregate overdue `items` and `owed` per customer and interval `[since, until)`, in months from `first_month`.

    Each due date yields up to two intervals: the full amount before payment, and the remaining balance afterwards.
    """
    num_months = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )

    def to_month_index(date_col: Column) -> Column:
        index = (
            (year(date_col) - first_month.year) * 12
            + month(date_col)
            - first_month.month
        )
        return least(greatest(index, lit(0)), lit(num_months))

    def build_interval(start: Column, end: Column, amount: Column) -> Column:
        return struct(start.alias("since"), end.alias("until"), amount.alias("owed"))

    overdue_month = to_month_index(date_add("due_date", 1))
    payment_month = to_month_index(paid_on())
    before_payment = build_interval(overdue_month, payment_month, col("amount"))
    after_payment = build_interval(
        greatest(overdue_month, payment_month),
        lit(num_months),
        col("amount") - paid_amount(),
    )
    return (
        latest_rows(due_dates_df, DUE_DATES)
        .select("customer_sage_id", inline(array(before_payment, after_payment)))
        .filter("since < until AND owed > 0")
        .groupBy("customer_sage_id", "since", "until")
        .agg(count("*").alias("items"), total("owed").alias("owed"))
    )
