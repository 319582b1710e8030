"""Detect staging issues left by loads and change capture: duplicate keys, inconsistent sync flags and stale rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    isnotnull,
    isnull,
    lit,
    some,
    struct,
    when,
)

from ledgerflow.functions.flags import is_pending, is_synced
from ledgerflow.functions.money import sum_if
from ledgerflow.model.entities import DEFAULT_RULES, DUE_DATES, Entity, Rules
from ledgerflow.operators.frames import union_all, union_labelled
from ledgerflow.operators.keyed import (
    latest_per_key_with_aggregates,
    lookup,
    with_key_flag,
)
from ledgerflow.staging.admission import is_invalid


def find_duplicate_rows(staged_df: DataFrame, entity: Entity) -> DataFrame:
    """Return all staged rows with a duplicate key, adding the key's highest id as `kept_id`."""
    counts_df = staged_df.groupBy(entity.staged_key).agg(
        F.max("id").alias("kept_id"), count("*").alias("copies")
    )
    return lookup(
        staged_df,
        counts_df.filter("copies > 1").drop("copies"),
        entity.staged_key,
        "inner",
    )


def resolve_duplicates(duplicates_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest row per duplicate key, flagged `conflicting` if its duplicates differ in a business column.

    The row stays synced only if all duplicates were delivered and none conflict, which guarantees
    that the receiver has its values.
    """
    image = struct(*entity.business_columns)
    latest_df = latest_per_key_with_aggregates(
        duplicates_df,
        entity.staged_key,
        "id",
        conflicting=F.min(image) != F.max(image),
        all_synced=every(is_synced()),
    )
    is_delivered = col("all_synced") & ~col("conflicting")
    return latest_df.withColumns(
        {"synced": is_delivered, "sync_date": when(is_delivered, col("sync_date"))}
    )


def find_partially_synced_invoices(
    invoices_df: DataFrame, due_dates_df: DataFrame
) -> DataFrame:
    """Return invoice numbers whose invoice and due date rows are a mix of synced and pending.

    An invoice is posted only while it and at least one due date are pending, and its synced due dates
    are omitted. A partially synced invoice is therefore either never sent or sent incomplete.
    """
    combined_df = union_labelled(
        "member",
        {
            "invoice": invoices_df.select("sage_id", "synced"),
            "due_date": due_dates_df.select(
                col("invoice_sage_id").alias("sage_id"), "synced", "amount"
            ),
        },
    )
    is_invoice = col("member") == "invoice"
    summary_df = combined_df.groupBy("sage_id").agg(
        count_if(is_invoice & is_synced()).alias("invoices_reset"),
        count_if(is_invoice & is_pending()).alias("invoices_pending"),
        count_if(~is_invoice & is_synced()).alias("due_dates_reset"),
        count_if(~is_invoice & is_pending()).alias("due_dates_pending"),
        sum_if(is_pending(), "amount").alias("pending_amount"),
    )
    reason = (
        when(col("due_dates_pending") == 0, "invoice_only")
        .when(col("invoices_pending") == 0, "due_dates_only")
        .otherwise("partial")
    )
    return (
        summary_df.filter(
            "invoices_reset + invoices_pending > 0 AND due_dates_reset + due_dates_pending > 0"
        )
        .filter(
            "invoices_reset + due_dates_reset > 0 AND invoices_pending + due_dates_pending > 0"
        )
        .select(
            "sage_id",
            reason.alias("reason"),
            "invoices_reset",
            "due_dates_reset",
            "pending_amount",
        )
    )


def find_orphaned_due_dates(
    due_dates_df: DataFrame, entries_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return staged due dates with no in-scope ledger entry. They persist because the feeds do not include deletes."""
    in_scope = some(DUE_DATES.in_backfill_scope(rules).eqNullSafe(True))
    ledger_df = entries_df.groupBy(col("ec_no").alias("sage_ecriture_id")).agg(
        in_scope.alias("in_scope")
    )
    orphaned_df = lookup(due_dates_df, ledger_df, "sage_ecriture_id").filter(
        "in_scope IS NOT TRUE"
    )
    return orphaned_df.select(
        "id",
        "sage_ecriture_id",
        "invoice_sage_id",
        "amount",
        when(col("in_scope").isNull(), "deleted")
        .otherwise("out_of_scope")
        .alias("reason"),
        is_synced().alias("delivered"),
    )


def resynced_rows(
    staged_df: DataFrame,
    source_df: DataFrame,
    captured_df: DataFrame,
    entity: Entity,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile staging against an extract and return every staged row with the first `action` that applies.

    'captured': the key is in `captured_df`, so it changed after the extract. 'removed': the key has no
    in-scope source row. 'current': the row matches a valid source row. 'refreshed': the key has exactly one
    distinct valid source image, so the row is overwritten and marked pending. 'unresolved': it has none or several.
    """
    key = entity.staged_key
    columns = entity.business_columns
    in_scope_df = source_df.filter(entity.in_capture_scope(rules)).withColumn(
        "refused", is_invalid(entity)
    )
    images_df = entity.to_staged(in_scope_df, rules, keep=("refused",))
    images_df = images_df.select(
        key, when(~col("refused"), struct(*columns)).alias("image")
    )
    by_key = union_all(
        [images_df, captured_df.select(key, lit(True).alias("captured"))]
    ).groupBy(key)
    summary_df = by_key.agg(
        (count("captured") > 0).alias("captured"),
        when(F.min("image") == F.max("image"), F.min("image")).alias("only_image"),
    )
    flagged_df = with_key_flag(
        staged_df.withColumn("image", struct(*columns)),
        "is_current",
        images_df,
        "image",
    )
    action = (
        when(col("captured"), "captured")
        .when(isnull("captured"), "removed")
        .when(col("is_current"), "current")
        .when(isnotnull("only_image"), "refreshed")
        .otherwise("unresolved")
    )
    updates = {name: f"only_image.{name}" for name in columns} | {
        "synced": "false",
        "sync_date": "NULL",
    }
    select_exprs = (
        f"if(action = 'refreshed', {value}, {name}) AS {name}"
        for name, value in updates.items()
    )
    return (
        lookup(flagged_df, summary_df, key)
        .withColumn("action", action)
        .selectExpr("id", *select_exprs, "action")
    )
