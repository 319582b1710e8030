"""Select, order and batch the rows pending delivery.

Customers are sent in staging order. Invoices are sent newest first, and only while both the invoice
and at least one of its due dates are pending.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    sort_array,
)

from ledgerflow.functions.flags import is_pending
from ledgerflow.functions.money import exceeds_delivery_tolerance
from ledgerflow.model.entities import (
    CUSTOMERS,
    DUE_DATES,
    INVOICES,
    POSTED_ENTITIES,
    Entity,
    Frames,
)
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.keyed import Order, first_per_key, semi_join, lookup
from ledgerflow.operators.ordered import numbered
from ledgerflow.session import map_concurrently

BATCH_SIZE = 50
CYCLE_SECONDS = 300
# Maximum time for a change to be accepted before it counts as late.
MAX_WAIT_SECONDS = 3 * CYCLE_SECONDS
_NUM_BUCKETS = 64


def queue_order(entity: Entity) -> Order:
    return ["id"] if entity is CUSTOMERS else [desc("invoice_date"), "sage_id", "id"]


def get_queued_rows(staging: Frames, entity: Entity) -> DataFrame:
    """Return the staged customers or invoices that are ready to post."""
    pending_df = staging[entity].filter(is_pending())
    if entity is CUSTOMERS:
        return pending_df
    return semi_join(
        pending_df,
        staging[DUE_DATES].filter(is_pending()),
        "sage_id",
        "invoice_sage_id",
    )


def get_candidate_rows(
    staging: Frames, entity: Entity, cycles: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return all queued rows that could be sent in the next `cycles` batches, regardless of the responses.

    Keys are ordered by their first row, with at most `batch_size` new keys per cycle. A key's rows are dequeued
    together, so only its first `batch_size` rows can be sent. This bounds the result at `cycles * batch_size ** 2`.
    """
    order = queue_order(entity)
    first_keys = (
        first_per_key(get_queued_rows(staging, entity), "sage_id", order)
        .orderBy(*order)
        .limit(cycles * batch_size)
    )
    return first_per_key(
        semi_join(staging[entity].filter(is_pending()), first_keys, "sage_id"),
        "sage_id",
        order,
        batch_size,
    )


def with_due_dates(invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Nest `due_dates` and their `due_date_ids` under each invoice row, dropping invoices that have none.

    `flagged` is true when `due_total` differs from the invoice total by more than the delivery tolerance.
    The receiver expects one document per invoice, so its due dates must be collected into a single array.
    The array is built once per input invoice number, and the join is salted to limit skew from duplicate numbers.
    """
    salted_invoices = invoices.withColumn(
        "share", pmod(F.hash("id"), lit(_NUM_BUCKETS))
    )
    salts_by_invoice = salted_invoices.groupBy("sage_id").agg(
        collect_set("share").alias("shares")
    )
    due_date_lines = due_dates.selectExpr(
        "invoice_sage_id AS sage_id",
        "struct(due_date, sage_ecriture_id, id, amount) AS line",
    )
    lines_by_invoice = lookup(
        due_date_lines, salts_by_invoice, "sage_id", "inner"
    ).groupBy("sage_id")
    nested_due_dates = lines_by_invoice.agg(
        any_value("shares").alias("shares"),
        sort_array(collect_list("line")).alias("lines"),
        F.sum("line.amount").alias("due_total"),
    ).selectExpr(
        "sage_id",
        "explode(shares) AS share",
        "transform(lines, due -> struct(string(due.due_date) AS due_date, due.amount AS amount)) AS due_dates",
        "lines.id AS due_date_ids",
        "due_total",
    )
    has_amount_mismatch = exceeds_delivery_tolerance(
        col("total_amount") - col("due_total")
    ).alias("flagged")
    joined_df = salted_invoices.join(nested_due_dates, ["sage_id", "share"])
    return joined_df.select(
        *invoices.columns, "due_dates", "due_date_ids", "due_total", has_amount_mismatch
    )


def build_outgoing_rows(df: DataFrame, staging: Frames, entity: Entity) -> DataFrame:
    """Prepare pending rows for delivery: `id`, the business columns and, for invoices, their pending due dates."""
    df = df.drop("synced", "sync_date")
    return (
        with_due_dates(df, staging[DUE_DATES].filter(is_pending()))
        if entity is INVOICES
        else df
    )


def get_backlog(staging: Frames, entity: Entity) -> DataFrame:
    """Return all outgoing rows in the queue, unordered."""
    return build_outgoing_rows(staging[entity].filter(is_pending()), staging, entity)


def get_next_batch(
    staging: Frames, entity: Entity, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the next batch of outgoing rows in queue order. Due dates are nested for these rows only."""
    batch_df = (
        get_queued_rows(staging, entity).orderBy(*queue_order(entity)).limit(batch_size)
    )
    return (
        build_outgoing_rows(batch_df, staging, entity)
        .orderBy(*queue_order(entity))
        .limit(batch_size)
    )


def assign_batches(
    df: DataFrame, entity: Entity, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split a queue into consecutive batches, adding `batch_no` and `place` (position in batch), both 1-based."""
    numbered_df, _ = numbered(df, "ordinal", queue_order(entity))
    return numbered_df.withColumns(
        {
            "batch_no": expr(f"(ordinal - 1) DIV {batch_size} + 1"),
            "place": expr(f"CAST((ordinal - 1) % {batch_size} + 1 AS int)"),
        }
    ).drop("ordinal")


def estimate_backlog_schedule(
    staging: Frames, batch_size: int = BATCH_SIZE, cycle_seconds: int = CYCLE_SECONDS
) -> DataFrame:
    """Estimate each queued row's delivery cycle and wait time, assuming the receiver accepts every row."""

    def build_schedule(entity: Entity) -> DataFrame:
        columns = ["id", "sage_id"] + (["invoice_date"] if entity is INVOICES else [])
        batches = assign_batches(
            get_queued_rows(staging, entity).select(*columns), entity, batch_size
        )
        wait_seconds = (col("batch_no") - 1) * cycle_seconds
        return batches.select(
            lit(entity.name).alias("entity"),
            "id",
            "sage_id",
            "batch_no",
            "place",
            wait_seconds.alias("wait_seconds"),
        )

    return union_all(
        map_concurrently(
            staging[CUSTOMERS].sparkSession, build_schedule, POSTED_ENTITIES
        ).values()
    )
