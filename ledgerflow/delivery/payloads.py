"""Build the JSON payloads sent to the receiver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from ledgerflow.delivery.queues import (
    BATCH_SIZE,
    get_backlog,
    assign_batches,
    queue_order,
    with_due_dates,
)
from ledgerflow.functions.json_text import to_compact_json
from ledgerflow.model.entities import INVOICES, Entity, Frames
from ledgerflow.model.tables import WARNING
from ledgerflow.operators.keyed import semi_join

# Invoice dates are sent as timestamps, and due dates as plain dates.
MIDNIGHT_UTC = "T00:00:00.000Z"


def payload(entity: Entity) -> Column:
    """Serialise an outgoing row as a JSON object, excluding the internal staging id and flags."""
    fields = {name: col(name) for name in entity.business_columns}
    if entity is INVOICES:
        fields["invoice_date"] = concat(
            col("invoice_date").cast("string"), lit(MIDNIGHT_UTC)
        )
        fields["due_dates"] = col("due_dates")
    return to_compact_json(
        struct(*(value.alias(name) for name, value in fields.items()))
    )


def build_messages(
    outgoing_df: DataFrame, entity: Entity, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Select each outgoing row's `payload`, its request log metadata and the `keep` columns."""
    log_columns = {
        "due_date_ids": array().cast("array<bigint>"),
        "warning": lit(None).cast(WARNING),
    }
    if entity is INVOICES:
        warning_details = struct(
            "id", "sage_id", "total_amount", size("due_dates"), "due_total"
        )
        log_columns = {"warning": when(col("flagged"), warning_details).cast(WARNING)}
    messages = outgoing_df.withColumns(
        {"entity": lit(entity.name), "payload": payload(entity), **log_columns}
    )
    return messages.select(
        "entity", "id", "sage_id", "due_date_ids", "warning", "payload", *keep
    )


def build_request_bodies(
    staging: Frames, entity: Entity, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch the whole queue into requests: `batch_no`, `row_count` and `body`, a JSON array in queue order."""
    batches = assign_batches(get_backlog(staging, entity), entity, batch_size)
    sorted_payloads = sort_array(
        collect_list(struct("place", payload(entity).alias("payload")))
    )["payload"]
    return batches.groupBy("batch_no").agg(
        count("*").cast("int").alias("row_count"),
        concat(lit("["), array_join(sorted_payloads, ","), lit("]")).alias("body"),
    )


def preview_invoices(
    invoices: DataFrame, due_dates: DataFrame, limit: int = 2
) -> DataFrame:
    """Return the latest invoices that have due dates, delivered or not, with all due dates in `due_dates_json`."""
    latest_invoices = (
        semi_join(invoices, due_dates, "sage_id", "invoice_sage_id")
        .orderBy(*queue_order(INVOICES))
        .limit(limit)
    )
    return (
        with_due_dates(latest_invoices, due_dates)
        .orderBy(*queue_order(INVOICES))
        .limit(limit)
        .withColumn("invoice_date", col("invoice_date").cast("string"))
        .select(
            *INVOICES.business_columns,
            to_compact_json(col("due_dates")).alias("due_dates_json")
        )
    )
