"""Reconcile invoice totals against due date amounts. Due dates are aggregated by invoice before the join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    desc,
    lit,
    when,
)

from ledgerflow.functions.flags import is_pending, is_synced
from ledgerflow.functions.money import (
    exceeds_delivery_tolerance,
    zero_if_null,
    sum_if,
    verdict,
    format_whole_amount,
    append_currency,
)
from ledgerflow.model.entities import DEFAULT_RULES
from ledgerflow.model.tables import TOTAL
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.keyed import semi_join, anti_join, lookup
from ledgerflow.operators.ordered import (
    running_count,
    running_sum,
    with_window_measures,
)
from ledgerflow.sources.scratch import materialize

# Display labels and date format for the reconciliation sample.
SAMPLE_TITLE = "FACTURES AVEC ÉCHÉANCES"
OK_TEXT = "✅ OK"
DIFFERENCE_TEXT = "⚠️ DIFFÉRENCE: "
DAY_FORMAT = "dd/MM/yyyy"


def find_mismatched_totals(
    invoices_df: DataFrame, due_dates_df: DataFrame
) -> DataFrame:
    """Return ready-to-post invoices whose pending due dates do not sum to the total. `synced_total` may explain the gap."""
    due_totals_df = due_dates_df.groupBy(col("invoice_sage_id").alias("sage_id")).agg(
        count_if(is_pending()).alias("due_count"),
        sum_if(is_pending(), "amount").alias("due_total"),
        sum_if(is_synced(), "amount").alias("synced_total"),
    )
    return (
        lookup(
            invoices_df.filter(is_pending()),
            due_totals_df.filter("due_count > 0"),
            "sage_id",
            "inner",
        )
        .withColumn("gap", (col("total_amount") - col("due_total")).cast(TOTAL))
        .filter(exceeds_delivery_tolerance(col("gap")))
        .select(
            "id",
            "sage_id",
            "total_amount",
            "due_count",
            "due_total",
            "gap",
            "synced_total",
        )
    )


def reconcile(invoices_df: DataFrame, due_dates_df: DataFrame) -> DataFrame:
    """Reconcile each invoice against all its due dates, regardless of sync status.

    An invoice with duplicate staged rows counts its due dates once per copy, so it is reported as a mismatch.
    """
    return _join_due_date_totals(_distinct_invoices(invoices_df), due_dates_df)


def build_reconciliation_sample(
    invoices_df: DataFrame,
    due_dates_df: DataFrame,
    currency: str = DEFAULT_RULES.currency,
    sample_size: int = 5,
) -> DataFrame:
    """Return the latest rows of `reconcile`, formatted for display. Only invoices from the latest dates are shuffled."""
    sort_cols = [desc("date_facture"), "facture", "client", "montant_facture"]
    latest_dates_df = (
        invoices_df.select("invoice_date")
        .distinct()
        .orderBy(desc("invoice_date"))
        .limit(sample_size)
    )
    recent_df = invoices_df.join(
        broadcast(latest_dates_df), "invoice_date", "left_semi"
    )
    sample_df = materialize(
        _distinct_invoices(recent_df).orderBy(*sort_cols).limit(sample_size)
    )
    reconciled_df = _join_due_date_totals(
        sample_df, semi_join(due_dates_df, sample_df, "invoice_sage_id", "facture")
    )
    difference_label = concat(lit(DIFFERENCE_TEXT), format_whole_amount(col("ecart")))
    return (
        reconciled_df.orderBy(*sort_cols)
        .limit(sample_size)
        .select(
            lit(SAMPLE_TITLE).alias("type"),
            "facture",
            "client",
            date_format("date_facture", DAY_FORMAT).alias("date_facture"),
            append_currency(
                format_whole_amount(col("montant_facture")), currency
            ).alias("montant_facture"),
            "nb_echeances",
            append_currency(
                format_whole_amount(col("total_echeances")), currency
            ).alias("total_echeances"),
            when(col("validation") == "ok", OK_TEXT)
            .otherwise(difference_label)
            .alias("validation"),
        )
    )


def build_invoice_lines(invoices_df: DataFrame, due_dates_df: DataFrame) -> DataFrame:
    """Join each invoice row to its numbered due dates, with the balance remaining after each; line 0 if it has none."""
    headers_df = invoices_df.selectExpr(
        "id AS invoice_id",
        "sage_id",
        "customer_sage_id",
        "invoice_date",
        "total_amount",
    )
    instalments_df = due_dates_df.select(
        col("invoice_sage_id").alias("sage_id"),
        col("id").alias("due_date_id"),
        "sage_ecriture_id",
        "due_date",
        "amount",
    )
    lines_df = with_window_measures(
        instalments_df,
        "sage_id",
        ["due_date", "sage_ecriture_id", "due_date_id"],
        line_no=running_count(),
        covered=running_sum("amount"),
    )
    # Avoid a left outer join: Spark cannot split its right side when an invoice with many due dates causes skew.
    joined_df = union_all(
        [
            headers_df.join(lines_df, "sage_id"),
            anti_join(headers_df, instalments_df, "sage_id"),
        ]
    )
    return joined_df.select(
        "invoice_id",
        coalesce("line_no", lit(0)).cast("int").alias("line_no"),
        "sage_id",
        "customer_sage_id",
        "invoice_date",
        "total_amount",
        "due_date_id",
        "due_date",
        "amount",
        (col("total_amount") - zero_if_null("covered")).cast(TOTAL).alias("remaining"),
    )


def _distinct_invoices(invoices_df: DataFrame) -> DataFrame:
    return invoices_df.groupBy(
        col("sage_id").alias("facture"),
        col("customer_sage_id").alias("client"),
        col("invoice_date").alias("date_facture"),
        col("total_amount").alias("montant_facture"),
    ).agg(count("*").alias("copies"))


def _join_due_date_totals(invoices_df: DataFrame, due_dates_df: DataFrame) -> DataFrame:
    due_totals_df = due_dates_df.groupBy(col("invoice_sage_id").alias("facture")).agg(
        count("*").alias("due_count"), F.sum("amount").alias("due_total")
    )
    due_total = (col("due_total") * col("copies")).cast(TOTAL)
    gap = (col("montant_facture") - due_total).cast(TOTAL)
    return lookup(invoices_df, due_totals_df, "facture").select(
        "facture",
        "client",
        "date_facture",
        "montant_facture",
        coalesce(col("due_count") * col("copies"), lit(0)).alias("nb_echeances"),
        due_total.alias("total_echeances"),
        gap.alias("ecart"),
        verdict(gap).alias("validation"),
    )
