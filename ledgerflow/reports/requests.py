"""Reports on receiver behaviour, derived from the request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    posexplode,
    posexplode_outer,
    some,
    sort_array,
    struct,
    to_date,
    when,
    zip_with,
)

from ledgerflow.delivery.answers import (
    CREATED,
    UPDATED,
    acceptances,
    accepted_keys,
    distinct_sent_keys,
    was_sent,
    with_parsed_responses,
    with_unexpected_keys,
)
from ledgerflow.delivery.queues import BATCH_SIZE, estimate_backlog_schedule
from ledgerflow.functions.flags import is_synced
from ledgerflow.model.entities import CUSTOMERS, INVOICES, Frames
from ledgerflow.model.tables import TOTAL
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.keyed import lookup, with_key_flag
from ledgerflow.operators.ordered import (
    running_count,
    running_min,
    with_window_measures,
)
from ledgerflow.sources.scratch import materialize
from ledgerflow.staging.overview import latest_rows

REJECTION_REVIEW_THRESHOLD = 3


def summarise_daily_requests(log_df: DataFrame) -> DataFrame:
    """Count requests, failures, keys sent and rows the receiver reported as stored, per entity and day."""
    return (
        with_parsed_responses(log_df)
        .groupBy("entity", to_date("sent_at").alias("sent_day"))
        .agg(
            count("*").alias("requests"),
            count_if(~col("succeeded")).alias("failed"),
            F.sum(array_size("sent_keys")).alias("keys_sent"),
            F.sum("imported").alias("imported"),
            F.sum("updated").alias("updated"),
        )
        .withColumn("reported", col("imported") + col("updated"))
    )


def find_anomalous_responses(log_df: DataFrame) -> DataFrame:
    """Return successful responses with missing, unexpected or duplicate keys, or counts that do not match their items."""
    response_keys = col("processed.sage_id")
    sorted_keys = sort_array(array_compact(response_keys))
    next_keys = F.slice(sorted_keys, 2, array_size(response_keys))
    duplicate_keys = zip_with(
        sorted_keys, next_keys, lambda key, next_key: when(key == next_key, key)
    )

    def count_items_with_status(status: str) -> Column:
        return array_size(F.filter("processed", lambda item: item.status == status))

    counts_differ = (col("imported") != count_items_with_status(CREATED)) | (
        col("updated") != count_items_with_status(UPDATED)
    )
    findings_df = with_unexpected_keys(
        with_parsed_responses(log_df).filter("succeeded")
    ).select(
        "request_id",
        "entity",
        array_size(array_except(distinct_sent_keys(), response_keys)).alias(
            "unanswered"
        ),
        array_size(F.filter(response_keys, lambda key: ~was_sent(key))).alias(
            "never_sent"
        ),
        array_size(array_distinct(array_compact(duplicate_keys))).alias("repeated"),
        counts_differ.alias("counts_differ"),
    )
    return findings_df.filter(
        "counts_differ OR unanswered > 0 OR never_sent > 0 OR repeated > 0"
    )


def extract_delivery_warnings(log_df: DataFrame) -> DataFrame:
    """Extract from a store's request log the invoice rows, as posted, whose due dates did not sum to their total.

    `warned_at` is the delivery timestamp, and `accepted` indicates whether the key was accepted in that delivery.
    """
    deliveries_df = log_df.filter(col("entity") == INVOICES.name).withColumnRenamed(
        "stamp", "warned_at"
    )
    warnings_df = deliveries_df.select("warned_at", inline("warnings"))
    accepted_df = with_parsed_responses(deliveries_df).select(
        "warned_at", explode(accepted_keys()).alias("sage_id")
    )
    gap = (col("total_amount") - col("due_total")).cast(TOTAL)
    return with_key_flag(
        warnings_df.withColumn("gap", gap),
        "accepted",
        accepted_df,
        ["warned_at", "sage_id"],
    )


def count_attempts_by_key(
    log_df: DataFrame, review_threshold: int = REJECTION_REVIEW_THRESHOLD
) -> DataFrame:
    """Count each key's delivery attempts, its acceptances, and its rejections since the last acceptance.

    Keys that a successful request does not accept count as rejected. Failed requests do not count as rejections.
    """
    accepted = col("accepted_keys")
    unaccepted = array_except(distinct_sent_keys(), "accepted_keys")
    attempts_df = materialize(
        with_parsed_responses(log_df)
        .withColumn("accepted_keys", accepted_keys())
        .select("*", array_size(accepted).alias("accepted_count"))
        .select("*", posexplode(concat(accepted, unaccepted)).alias("index", "sage_id"))
        .select(
            "entity",
            "sage_id",
            "sent_at",
            "succeeded",
            expr("index < accepted_count AS accepted"),
        )
    )
    last_acceptances_df = (
        attempts_df.filter("accepted")
        .groupBy("entity", "sage_id")
        .agg(F.max("sent_at").alias("cleared_at"))
    )
    is_unresolved_rejection = expr(
        "succeeded AND NOT accepted AND (cleared_at IS NULL OR sent_at > cleared_at)"
    )
    return (
        lookup(attempts_df, last_acceptances_df, ["entity", "sage_id"])
        .groupBy("entity", "sage_id")
        .agg(
            count("*").alias("attempts"),
            count_if("accepted").alias("acceptances"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.max("cleared_at").alias("last_accepted_at"),
            count_if(is_unresolved_rejection).alias("open_refusals"),
        )
        .withColumn("needs_review", col("open_refusals") >= review_threshold)
    )


def find_rejected_queued_rows(
    staging: Frames, log_df: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return queued rows whose key has been rejected since its last acceptance, with their queue position.

    Rejected rows keep their position, which can cause head-of-line blocking. `blocked_places` is their running
    count; once it reaches the batch size, no later row is posted for as long as they keep being rejected.
    """
    rejected_df = (
        count_attempts_by_key(log_df)
        .filter("open_refusals > 0")
        .select("entity", "sage_id", "open_refusals")
    )
    blocking_df = lookup(
        estimate_backlog_schedule(staging, batch_size),
        rejected_df,
        ["entity", "sage_id"],
        "inner",
    )
    return with_window_measures(
        blocking_df.drop("wait_seconds"),
        "entity",
        ["batch_no", "place"],
        blocked_places=running_count(),
    )


def find_outages(log_df: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find runs of consecutive failed requests per entity by grouping failures on the next successful request."""
    requests_df = with_parsed_responses(log_df).select(
        "entity",
        "sent_at",
        "request_id",
        "succeeded",
        when(~col("succeeded"), col("sent_keys")).alias("delayed"),
    )
    request_key = struct("sent_at", "request_id")
    next_success = running_min(when(col("succeeded"), request_key))
    timeline_df = with_window_measures(
        materialize(requests_df),
        "entity",
        [desc("sent_at"), desc("request_id")],
        recovery=next_success,
    )
    outages_df = (
        timeline_df.filter("NOT succeeded")
        .select("*", posexplode_outer("delayed").alias("index", "sage_id"))
        .groupBy("entity", "recovery")
        .agg(
            F.min(request_key).alias("opening"),
            F.max("sent_at").alias("ended_at"),
            count_if(expr("index IS NULL OR index = 0")).alias("failures"),
            count_distinct("sage_id").alias("keys_delayed"),
        )
    )
    return outages_df.filter(col("failures") >= min_failures).select(
        "entity",
        col("opening.request_id").alias("first_request_id"),
        col("opening.sent_at").alias("started_at"),
        "ended_at",
        "failures",
        "keys_delayed",
        col("recovery.sent_at").alias("recovered_at"),
    )


def find_invoices_accepted_before_customer(
    customers_df: DataFrame, invoices_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Return invoices accepted before the receiver had their customer, as inferred from sync flags and the request log."""
    accepted_df = materialize(
        acceptances(log_df).select("entity", "sage_id", "sent_at")
    )
    invoice_acceptances_df = (
        accepted_df.filter(col("entity") == INVOICES.name)
        .groupBy("sage_id")
        .agg(F.min("sent_at").alias("invoice_accepted_at"))
    )
    sync_flags_df = customers_df.select("sage_id", is_synced().alias("was_synced"))
    customer_states_df = (
        union_all([sync_flags_df, accepted_df.filter(col("entity") == CUSTOMERS.name)])
        .groupBy(col("sage_id").alias("customer_sage_id"))
        .agg(
            some("was_synced").alias("was_synced"),
            F.min("sent_at").alias("customer_accepted_at"),
        )
    )
    joined_df = latest_rows(invoices_df, INVOICES).join(
        invoice_acceptances_df, "sage_id"
    )
    joined_df = lookup(joined_df, customer_states_df, "customer_sage_id").filter(
        "was_synced IS NOT TRUE"
    )
    return joined_df.filter(
        "customer_accepted_at IS NULL OR customer_accepted_at > invoice_accepted_at"
    ).select(
        "sage_id",
        "customer_sage_id",
        "invoice_accepted_at",
        "customer_accepted_at",
        col("was_synced").isNotNull().alias("customer_staged"),
    )
