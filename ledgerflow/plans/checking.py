"""Row counts, reconciliations and data quality checks for the accounting source and staging tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.model.entities import (
    CUSTOMERS,
    DEFAULT_RULES,
    DUE_DATES,
    POSTED_ENTITIES,
    Entity,
    Rules,
)
from ledgerflow.model.tables import (
    ACCOUNTS,
    DOCUMENTS,
    ENTRIES,
    INPUT_TABLES,
    RESPONSES,
    STAGED_CUSTOMERS,
    STAGED_DUE_DATES,
    STAGED_INVOICES,
)
from ledgerflow.reports import links, quality, reconciliation, status
from ledgerflow.session import map_concurrently
from ledgerflow.sources.data_folder import (
    read_feeds,
    read_sources,
    read_staging,
    read_table,
    read_tables,
    table_path,
    write_table,
)
from ledgerflow.sources.scratch import new_folder
from ledgerflow.staging.admission import screen_changes


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table, as a smoke test that the data directory is complete and readable."""
    return status.count_rows(
        {table.name: read_table(spark, data_dir, table) for table in INPUT_TABLES}
    )


def sync_stats(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with total, delivered and pending counts per staging table, and the pending invoice amount."""
    return status.compute_sync_statistics(read_staging(spark, data_dir), rules.currency)


def backlog_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pending invoices per customer: count, amount, age and how much is ready to send."""
    return status.summarise_customer_backlog(read_staging(spark, data_dir))


def check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ready-to-send invoices whose total differs from the sum of their pending due dates by more than a cent."""
    return reconciliation.find_mismatched_totals(
        *read_tables(spark, data_dir, STAGED_INVOICES, STAGED_DUE_DATES)
    )


def reconcile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each staged invoice against the sum of its due date amounts."""
    return reconciliation.reconcile(
        *read_tables(spark, data_dir, STAGED_INVOICES, STAGED_DUE_DATES)
    )


def reconciliation_sample(
    spark: SparkSession, data_dir: str, *, size: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the latest invoices against their due dates and format the result for display."""
    invoices_df, due_dates_df = read_tables(
        spark, data_dir, STAGED_INVOICES, STAGED_DUE_DATES
    )
    return reconciliation.build_reconciliation_sample(
        invoices_df, due_dates_df, rules.currency, size
    )


def invoice_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return a denormalised table of staged invoices and their numbered due dates."""
    lines_df = reconciliation.build_invoice_lines(
        *read_tables(spark, data_dir, STAGED_INVOICES, STAGED_DUE_DATES)
    )
    return write_table(lines_df, output_dir or new_folder(spark, "invoice-lines"))


def validate_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the in-scope source rows that fail staging validation, and return one row per invalid value."""
    sources = read_sources(spark, data_dir)
    invalid_rows_dir = output_dir or new_folder(spark, "refused-rows")

    def write_invalid_rows(entity: Entity) -> DataFrame:
        return write_table(
            quality.find_invalid_rows(sources[entity], entity, rules),
            table_path(invalid_rows_dir, entity.source),
        )

    return quality.explode_validation_errors(
        map_concurrently(spark, write_invalid_rows, sources)
    )


def validate_changes(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find in-scope changes that change capture would quarantine, with one row per change and invalid value."""
    feeds = read_feeds(spark, data_dir)
    rejected_by_entity = {
        entity: screen_changes(changes_df, entity, rules).refused
        for entity, changes_df in feeds.items()
    }
    return quality.explode_validation_errors(rejected_by_entity, keep=("change_seq",))


def captured_outside_backfill(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find customers and invoices that are staged only by change capture, which a rebuild would drop."""
    return quality.find_capture_only_keys(
        read_feeds(spark, data_dir, POSTED_ENTITIES), rules
    )


def backfill_resends(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find delivered keys that a backfill would resend, such as those removed from staging in delete mode."""
    sources = read_sources(spark, data_dir, POSTED_ENTITIES)
    staging = read_staging(spark, data_dir, POSTED_ENTITIES)
    return quality.find_delivered_unstaged_keys(
        sources, staging, read_table(spark, data_dir, RESPONSES), rules
    )


def load_funnel(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise the source row counts and amounts excluded from a backfill, by first failed rule."""
    return quality.build_backfill_funnel(
        read_sources(spark, data_dir), read_staging(spark, data_dir), rules
    )


def control_totals(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute source, staged and delivered invoice counts and amounts by month, by year and overall."""
    return quality.compute_invoice_control_totals(
        *read_tables(spark, data_dir, DOCUMENTS, STAGED_INVOICES), rules
    )


def customer_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged customers that no longer match the source, and list the mismatched fields."""
    return quality.drifted_fields(
        *read_tables(spark, data_dir, ACCOUNTS, STAGED_CUSTOMERS), CUSTOMERS
    )


def due_date_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged due dates that no longer match the ledger, such as those settled since they were loaded."""
    return quality.drifted_fields(
        *read_tables(spark, data_dir, ENTRIES, STAGED_DUE_DATES), DUE_DATES
    )


def invoice_drift(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find invoices that differ between the source and staging: missing, deleted, out of scope or stale."""
    return quality.find_drifted_invoices(
        *read_tables(spark, data_dir, DOCUMENTS, STAGED_INVOICES), rules
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged invoices and due dates with broken references to each other or to a customer."""
    return quality.find_orphan_rows(read_staging(spark, data_dir))


def double_billed_invoices(
    spark: SparkSession, data_dir: str, *, within_days: int = links.DOUBLE_BILLING_DAYS
) -> DataFrame:
    """Find suspected duplicate invoices in staging: the same sale billed under different invoice numbers."""
    return links.find_suspected_duplicate_invoices(
        *read_tables(spark, data_dir, STAGED_INVOICES), within_days
    )


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate staged customers by shared email address or phone number."""
    return links.cluster_customers(*read_tables(spark, data_dir, STAGED_CUSTOMERS))


def document_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document to the root of its chain and detect cycles."""
    return links.find_document_roots(*read_tables(spark, data_dir, DOCUMENTS))
