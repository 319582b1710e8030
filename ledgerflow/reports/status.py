"""Sync status reports on staged, synced and pending rows."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from ledgerflow.functions.flags import is_pending, is_synced
from ledgerflow.functions.money import (
    format_french_amount,
    total,
    sum_if,
    append_currency,
)
from ledgerflow.model.entities import (
    CUSTOMERS,
    DEFAULT_RULES,
    DUE_DATES,
    ENTITIES,
    INVOICES,
    Entity,
    Frames,
)
from ledgerflow.model.tables import TOTAL
from ledgerflow.operators.frames import union_labelled
from ledgerflow.operators.keyed import lookup, with_key_flag
from ledgerflow.staging.overview import latest_rows


class StatisticLabels(NamedTuple):
    total: str
    synced: str
    pending: str
    added: str
    unsent: str


# The single-row summaries use French column names for their readers.
STATISTIC_LABELS = {
    CUSTOMERS: StatisticLabels(
        "total_clients",
        "clients_synchronises",
        "clients_en_attente",
        "clients_ajoutes",
        "clients_a_synchroniser",
    ),
    INVOICES: StatisticLabels(
        "total_factures",
        "factures_synchronisees",
        "factures_en_attente",
        "factures_ajoutees",
        "factures_a_synchroniser",
    ),
    DUE_DATES: StatisticLabels(
        "total_echeances",
        "echeances_synchronisees",
        "echeances_en_attente",
        "echeances_ajoutees",
        "echeances_a_synchroniser",
    ),
}
PENDING_AMOUNT = "montant_en_attente"
SUMMARY_TITLE = "RÉSUMÉ SYNCHRONISATION"


def compute_sync_statistics(
    staging: Frames, currency: str = DEFAULT_RULES.currency
) -> DataFrame:
    """Return a single row with each table's total, synced and pending row counts, and the pending invoice amount."""
    aggregates = (
        aggregate.alias(name)
        for name, aggregate in _build_sync_aggregates(lit(True)).items()
    )
    return _with_display_amount(_union_sync_flags(staging).agg(*aggregates), currency)


def update_sync_statistics(
    previous_stats: Row, removed: Frames, added: Frames, currency: str
) -> DataFrame:
    """Incrementally update a `compute_sync_statistics` result from removed and added rows, avoiding a full scan."""
    changes_df = union_labelled(
        "change",
        {"removed": _union_sync_flags(removed), "added": _union_sync_flags(added)},
    )
    removed_stats, added_stats = (
        _build_sync_aggregates(col("change") == change)
        for change in ("removed", "added")
    )
    aggregates = (
        (added_stats[name] - removed_stats[name] + (previous_stats[name] or 0)).alias(
            name
        )
        for name in added_stats
    )
    return _with_display_amount(changes_df.agg(*aggregates), currency)


def summarise_backfill(
    staging: Frames, added_counts: Mapping[Entity, int]
) -> DataFrame:
    """Return a single row with each table's added, total and unsent counts. Here, unsent excludes null sync flags."""
    return _union_sync_flags(staging).agg(
        lit(SUMMARY_TITLE).alias("statistiques"),
        *(
            lit(added_counts[entity]).cast("bigint").alias(labels.added)
            for entity, labels in STATISTIC_LABELS.items()
        ),
        *(
            _count_for_entity(entity).alias(labels.total)
            for entity, labels in STATISTIC_LABELS.items()
        ),
        *(
            _count_for_entity(entity, ~col("synced")).alias(labels.unsent)
            for entity, labels in STATISTIC_LABELS.items()
        ),
    )


def compute_table_statistics(staging: Frames) -> DataFrame:
    """Return total, synced and pending row counts and the pending amount per table, including empty tables."""

    def aggregate_table(entity: Entity) -> DataFrame:
        return staging[entity].agg(
            count("*").alias("total_rows"),
            count_if(is_synced()).alias("synced_rows"),
            count_if(is_pending()).alias("pending_rows"),
            F.sum(when(is_pending(), col(entity.staged_amount))).alias(
                "pending_amount"
            ),
        )

    return union_labelled(
        "entity", {entity.name: aggregate_table(entity) for entity in staging}
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each named table's row count as `total`."""
    return union_labelled(
        "table_name",
        {name: df.agg(count("*").alias("total")) for name, df in tables.items()},
    )


def summarise_customer_backlog(staging: Frames) -> DataFrame:
    """Summarise each customer's pending invoices, the subset ready to post, and the customer's sync state."""
    pending_due_dates_df = staging[DUE_DATES].filter(is_pending())
    invoices_df = staging[INVOICES].filter(is_pending())
    invoices_df = with_key_flag(
        invoices_df, "ready", pending_due_dates_df, "sage_id", "invoice_sage_id"
    )
    backlog_df = invoices_df.groupBy("customer_sage_id").agg(
        count("*").alias("pending_invoices"),
        total("total_amount").alias("pending_amount"),
        F.min("invoice_date").alias("oldest_invoice_date"),
        count_if("ready").alias("ready_invoices"),
        sum_if(col("ready"), "total_amount").alias("ready_amount"),
    )
    customers_df = latest_rows(staging[CUSTOMERS], CUSTOMERS).select(
        col("sage_id").alias("customer_sage_id"),
        "company_name",
        when(is_synced(), "synced").otherwise("pending").alias("customer_state"),
    )
    enriched_df = lookup(backlog_df, customers_df, "customer_sage_id").fillna(
        {"customer_state": "not_staged"}
    )
    return enriched_df.select(*customers_df.columns, *backlog_df.columns[1:])


def _union_sync_flags(staging: Frames) -> DataFrame:
    """Union the sync flags of all three tables, plus invoice totals, so they can be aggregated in a single pass."""
    columns = {
        entity: ["synced", "total_amount"] if entity is INVOICES else ["synced"]
        for entity in ENTITIES
    }
    return union_labelled(
        "entity",
        {entity.name: staging[entity].select(*columns[entity]) for entity in ENTITIES},
    )


def _build_sync_aggregates(condition: Column) -> dict[str, Column]:
    """Build the `compute_sync_statistics` aggregates by name, over `_union_sync_flags` rows matching `condition`."""
    aggregates = {}
    for entity, labels in STATISTIC_LABELS.items():
        aggregates[labels.total] = _count_for_entity(entity, condition)
        aggregates[labels.synced] = _count_for_entity(entity, condition & is_synced())
        aggregates[labels.pending] = _count_for_entity(entity, condition & is_pending())
    return aggregates | {
        PENDING_AMOUNT: sum_if(condition & is_pending(), "total_amount")
    }


def _with_display_amount(stats_df: DataFrame, currency: str) -> DataFrame:
    """Set the pending amount to null if no invoice is pending, and add a display column that is null for zero."""
    amount = when(
        col(STATISTIC_LABELS[INVOICES].pending) > 0, col(PENDING_AMOUNT).cast(TOTAL)
    )
    display_amount = when(
        amount != 0, append_currency(format_french_amount(amount), currency)
    )
    return stats_df.withColumns(
        {PENDING_AMOUNT: amount, "montant_affiche": display_amount}
    )


def _count_for_entity(entity: Entity, condition: Column | None = None) -> Column:
    matches_entity = col("entity") == entity.name
    return count_if(matches_entity if condition is None else matches_entity & condition)
