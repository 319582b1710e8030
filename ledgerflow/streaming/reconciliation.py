"""Incrementally reconcile invoices against their due dates as both change.

Each invoice's balance is initialized once from staging. Each batch then applies only deltas, adding new
values and retracting the ones they supersede, so an invoice's other due dates are never read again.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, nullif, struct, when
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.money import total, verdict
from ledgerflow.model.entities import DEFAULT_RULES, DUE_DATES, INVOICES, Entity, Rules
from ledgerflow.model.tables import MONEY, TOTAL, Table
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.keyed import semi_join, latest_per_key, lookup
from ledgerflow.session import run_concurrently
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.store import Snapshot, Store, Transaction
from ledgerflow.sources.updates import upsert
from ledgerflow.staging.overview import latest_rows
from ledgerflow.streaming.feeds import Batch, Subscription, apply_batches

FEEDS = (INVOICES.feed, DUE_DATES.feed)

# `change_seq` is null for values that still come from staging. `verdict` is null until a change is applied.
INVOICE_RECONCILIATION = Table(
    "invoice_verdicts",
    {
        "sage_id": "string",
        "total_amount": MONEY,
        "change_seq": "bigint",
        "due_count": "bigint",
        "due_total": TOTAL,
        "changed_due_count": "bigint",
        "verdict": "string",
    },
    key=("sage_id",),
)
_INSTALMENTS = Table(
    "reconciled_due_dates",
    {
        "sage_ecriture_id": "bigint",
        "invoice_sage_id": "string",
        "amount": MONEY,
        "change_seq": "bigint",
    },
    key=("sage_ecriture_id",),
)
_MIN_CHANGE_SEQ = -(2**63)


def start_reconciliation(
    store: Store, subscription: Subscription, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Start a streaming query that maintains `INVOICE_RECONCILIATION`, bootstrapping it from staging if needed."""
    if not store.latest().has(INVOICE_RECONCILIATION):
        with store.transaction() as tx:
            _initialize_balances(tx)
    return apply_batches(
        store, subscription, FEEDS, partial(_apply_changes, rules=rules)
    )


def changed_invoices(snapshot: Snapshot) -> DataFrame:
    """Return reconciliation results for invoices that have changed or currently have a changed due date."""
    results = snapshot.read(INVOICE_RECONCILIATION).filter("verdict IS NOT NULL")
    return results.select(
        "sage_id", "total_amount", "due_count", "due_total", "verdict"
    )


def _initialize_balances(tx: Transaction) -> None:
    null_seq = lit(None).cast("bigint")
    tx.replace(
        _INSTALMENTS,
        latest_rows(tx.read(DUE_DATES.staged), DUE_DATES).withColumn(
            "change_seq", null_seq
        ),
    )
    invoices = latest_rows(tx.read(INVOICES.staged), INVOICES)
    totals = invoices.select("sage_id", "total_amount", null_seq.alias("change_seq"))
    tx.replace(
        INVOICE_RECONCILIATION,
        _aggregate_balances(totals, _balance_deltas(tx.read(_INSTALMENTS), +1)),
    )


def _apply_changes(tx: Transaction, batch: Batch, rules: Rules) -> None:
    totals = _valid_changes(batch, INVOICES, ["sage_id", "total_amount"], rules)
    due_date_changes = _valid_changes(
        batch, DUE_DATES, ["sage_ecriture_id", "invoice_sage_id", "amount"], rules
    )
    existing = semi_join(
        tx.read(_INSTALMENTS), due_date_changes, "sage_ecriture_id"
    ).select(
        "sage_ecriture_id",
        struct("invoice_sage_id", "amount", "change_seq").alias("replaced"),
    )
    updates = materialize(
        lookup(
            latest_per_key(due_date_changes, "sage_ecriture_id", "change_seq"),
            existing,
            "sage_ecriture_id",
        ).filter("replaced.change_seq IS NULL OR change_seq > replaced.change_seq")
    )
    replaced = updates.filter("replaced IS NOT NULL").select("replaced.*")
    deltas = union_all(
        [totals, _balance_deltas(updates, +1), _balance_deltas(replaced, -1)]
    )
    balances = materialize(
        _aggregate_balances(
            semi_join(tx.read(INVOICE_RECONCILIATION), deltas, "sage_id"), deltas
        )
    )
    run_concurrently(
        tx.spark,
        lambda: upsert(tx, INVOICE_RECONCILIATION, balances),
        lambda: upsert(tx, _INSTALMENTS, updates),
    )


def _valid_changes(
    batch: Batch, entity: Entity, columns: list[str], rules: Rules
) -> DataFrame:
    in_scope = batch[entity.feed].filter(entity.in_capture_scope(rules))
    return (
        entity.to_staged(in_scope, rules, keep=("change_seq",))
        .select(*columns, "change_seq")
        .dropna()
    )


def _balance_deltas(instalments: DataFrame, sign: int) -> DataFrame:
    """Convert due dates to invoice balance deltas. `sign` is +1 to add them or -1 to retract them."""
    return instalments.select(
        col("invoice_sage_id").alias("sage_id"),
        lit(sign).alias("due_count"),
        (col("amount") * sign).alias("due_total"),
        when(col("change_seq").isNotNull(), sign).alias("changed_due_count"),
    )


def _aggregate_balances(*dfs: DataFrame) -> DataFrame:
    """Aggregate existing balances, invoice totals and deltas by invoice, and derive the reconciliation status."""
    version = when(
        col("total_amount").isNotNull(), coalesce("change_seq", lit(_MIN_CHANGE_SEQ))
    )
    balances = (
        union_all(dfs)
        .groupBy("sage_id")
        .agg(
            max_by("total_amount", version).alias("total_amount"),
            nullif(F.max(version), lit(_MIN_CHANGE_SEQ)).alias("change_seq"),
            coalesce(F.sum("due_count"), lit(0)).alias("due_count"),
            total("due_total").alias("due_total"),
            coalesce(F.sum("changed_due_count"), lit(0)).alias("changed_due_count"),
        )
    )
    has_changed = expr(
        "total_amount IS NOT NULL AND (change_seq IS NOT NULL OR changed_due_count > 0)"
    )
    difference = col("total_amount") - col("due_total")
    status = when(col("due_count") == 0, "no_due_dates").otherwise(verdict(difference))
    return balances.withColumn("verdict", when(has_changed, status))
