"""Audit reports on past deliveries and source changes, built from the request log and the change feeds."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.delivery.answers import acceptances, extract_acknowledgements
from ledgerflow.delivery.queues import BATCH_SIZE
from ledgerflow.model.entities import DEFAULT_RULES, DUE_DATES, POSTED_ENTITIES, Rules
from ledgerflow.model.tables import (
    ACCOUNT_CHANGES,
    DOCUMENT_CHANGES,
    ENTRIES,
    ENTRY_CHANGES,
    RESPONSES,
    STAGED_CUSTOMERS,
    STAGED_DUE_DATES,
    STAGED_INVOICES,
)
from ledgerflow.plans.common import FIRST_DAY, LAST_DAY, MID_MONTH
from ledgerflow.reports import estimates, history, requests, timeliness
from ledgerflow.sources.data_folder import (
    read_feeds,
    read_staging,
    read_table,
    read_tables,
    write_table,
)
from ledgerflow.sources.scratch import new_folder
from ledgerflow.staging.changes import outbound_changes


def parse_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the receiver's raw responses into one row per acknowledged key, with an acceptance flag."""
    return extract_acknowledgements(read_table(spark, data_dir, RESPONSES))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures and the records the receiver reported as stored, per entity and day."""
    return requests.summarise_daily_requests(read_table(spark, data_dir, RESPONSES))


def ack_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful responses that are inconsistent with their request or their own reported counts."""
    return requests.find_anomalous_responses(read_table(spark, data_dir, RESPONSES))


def retry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivery attempts per key and flag keys that the receiver repeatedly rejects."""
    return requests.count_attempts_by_key(read_table(spark, data_dir, RESPONSES))


def queue_blockers(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Find queued rows with unresolved rejections and count the batch slots they would occupy."""
    return requests.find_rejected_queued_rows(
        read_staging(spark, data_dir),
        read_table(spark, data_dir, RESPONSES),
        batch_size,
    )


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive request failures and when delivery recovered."""
    return requests.find_outages(read_table(spark, data_dir, RESPONSES))


def approx_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily request latency percentiles for comparison with the timeout."""
    return estimates.estimate_request_latency(read_table(spark, data_dir, RESPONSES))


def invoices_ahead_of_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that the receiver accepted before it had their customer record."""
    customers_df, invoices_df, responses_df = read_tables(
        spark, data_dir, STAGED_CUSTOMERS, STAGED_INVOICES, RESPONSES
    )
    return requests.find_invoices_accepted_before_customer(
        customers_df, invoices_df, responses_df
    )


def delivery_lag(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the lag between each customer or invoice change and the receiver's acceptance of its key."""
    return timeliness.time_to_acceptance(
        *_read_changes_and_acceptances(spark, data_dir, rules)
    )


def lost_updates(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find changes made while their key was in flight, which are lost if rows are marked synced by key alone."""
    return timeliness.changes_in_flight(
        *_read_changes_and_acceptances(spark, data_dir, rules)
    )


def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the undelivered changes and their distinct keys at the end of each day."""
    return timeliness.backlog_at_midnight(
        *_read_changes_and_acceptances(spark, data_dir, rules), first_day, last_day
    )


def customer_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's name, credit limit, risk level and active flag."""
    versions_df = history.build_customer_versions(
        read_table(spark, data_dir, ACCOUNT_CHANGES), rules
    )
    return write_table(versions_df, output_dir or new_folder(spark, "customer-history"))


def ledger_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = MID_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return a point-in-time snapshot of the ledger."""
    snapshot_df = history.source_as_of(
        *read_tables(spark, data_dir, ENTRIES, ENTRY_CHANGES), DUE_DATES, as_of
    )
    return write_table(snapshot_df, output_dir or new_folder(spark, "ledger"))


def due_date_moves(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find changes that rescheduled a due date or reassigned it to another invoice."""
    return history.find_moved_due_dates(
        *read_tables(spark, data_dir, ENTRY_CHANGES, STAGED_DUE_DATES), rules
    )


def needless_changes(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count daily invoice inserts, updates and no-op updates, which mark a row pending without changing its payload."""
    return history.summarise_invoice_changes(
        *read_tables(spark, data_dir, DOCUMENT_CHANGES, STAGED_INVOICES), rules
    )


def ledger_change_effects(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count daily ledger changes by effect: due date insert, payload update, non-payload update or no-op."""
    return history.summarise_entry_changes(
        *read_tables(spark, data_dir, ENTRY_CHANGES, STAGED_DUE_DATES), rules
    )


def overtaken_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order changes that would overwrite a newer version of the row if applied in arrival order."""
    return history.find_out_of_order_changes(read_feeds(spark, data_dir))


def _read_changes_and_acceptances(
    spark: SparkSession, data_dir: str, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    feeds = {
        entity: read_table(spark, data_dir, entity.feed) for entity in POSTED_ENTITIES
    }
    return outbound_changes(feeds, rules), acceptances(
        read_table(spark, data_dir, RESPONSES)
    )
