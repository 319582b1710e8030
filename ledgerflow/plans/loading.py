"""Plans that load accounting rows into staging and maintain the staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array

from ledgerflow.jobs import repair
from ledgerflow.jobs.extract import extracted_at
from ledgerflow.jobs.load import backfill, load_new_rows, rebuild
from ledgerflow.jobs.merge import merge
from ledgerflow.jobs.restore import restore
from ledgerflow.jobs.settle import editing
from ledgerflow.jobs.state import last_id
from ledgerflow.model.entities import (
    CUSTOMERS,
    DEFAULT_RULES,
    DUE_DATES,
    INVOICES,
    Entity,
    Rules,
)
from ledgerflow.model.tables import RESPONSES
from ledgerflow.plans.common import old_id, open_store, staged_rows
from ledgerflow.sources.data_folder import (
    read_feeds,
    read_input,
    read_sources,
    read_table,
)


def rebuild_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild staging from the accounting tables. Returns each loaded row's key, parent key and amount."""
    store = open_store(spark, data_dir, store_dir, adopt=())
    rebuild(store, read_sources(spark, data_dir), rules)
    return staged_rows(store.latest()).select(
        "entity", "business_key", "parent_key", "amount", "synced"
    )


def backfill_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Insert all unstaged customers, invoices and due dates. Returns one row of inserted, total and pending counts."""
    return backfill(
        open_store(spark, data_dir, store_dir), read_sources(spark, data_dir), rules
    ).summary


def backfill_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Insert unstaged customer accounts that have a name. Returns the inserted rows."""
    return _backfill_table(spark, data_dir, CUSTOMERS, store_dir, rules)


def backfill_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Insert unstaged customer invoices with a positive total, dated since the cutoff. Returns the inserted rows."""
    return _backfill_table(spark, data_dir, INVOICES, store_dir, rules)


def backfill_due_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Insert unstaged due dates that belong to staged invoices. Returns the inserted rows."""
    return _backfill_table(spark, data_dir, DUE_DATES, store_dir, rules)


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert account changes into staged customers and mark the affected rows pending. Returns the table."""
    return _merge_table(spark, data_dir, CUSTOMERS, store_dir, rules)


def upsert_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert document changes into staged invoices and mark the affected rows pending. Returns the table."""
    return _merge_table(spark, data_dir, INVOICES, store_dir, rules)


def upsert_due_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert ledger changes into staged due dates and mark the affected rows pending. Returns the table."""
    return _merge_table(spark, data_dir, DUE_DATES, store_dir, rules)


def dedupe_staging(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate staging by business key. Returns each duplicated key with its kept and dropped ids."""
    dropped = repair.deduplicate_staging(open_store(spark, data_dir, store_dir))
    key_cols = ["entity", "business_key", "kept_id"]
    status_cols = ["conflicting", "synced", "sync_date"]
    grouped = dropped.groupBy(*key_cols, *status_cols).agg(
        sort_array(collect_list("dropped_id")).alias("dropped_ids")
    )
    return grouped.select(*key_cols, "dropped_ids", *status_cols)


def requeue_stuck_invoices(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Requeue invoices and all their due dates when their sync flags disagree. Returns each invoice and the reason."""
    return repair.requeue_stuck(
        open_store(spark, data_dir, store_dir, adopt=(INVOICES, DUE_DATES))
    )


def retire_stale_due_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Remove due dates whose ledger entry was deleted or is no longer in scope. Returns the removed rows."""
    store = open_store(spark, data_dir, store_dir, adopt=(DUE_DATES,))
    entries = read_input(spark, data_dir, DUE_DATES.source)
    return repair.delete_stale_due_dates(
        store, entries, rules, extracted_at(spark, data_dir)
    )


def resync_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the change feeds, then refresh stale rows and remove those with no in-scope source row.

    Returns the action taken on each row.
    """
    store = open_store(spark, data_dir, store_dir)
    before = store.latest()
    merge(store, read_feeds(spark, data_dir), rules)
    resynced = repair.resync(
        store, read_sources(spark, data_dir), rules, extracted_at(spark, data_dir)
    )
    return resynced.select(
        "entity",
        "business_key",
        old_id(before),
        "action",
        "amount",
        "synced",
        "sync_date",
    )


def restore_staging(
    spark: SparkSession,
    data_dir: str,
    *,
    feed_dir: str | None = None,
    log_dir: str | None = None,
    store_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Restore staging from its snapshot, the change feeds and the request log. Returns each row and its sync status."""
    store = open_store(spark, data_dir, store_dir, adopt=())
    snapshot = open_store(spark, data_dir, None).latest()
    feeds = read_feeds(spark, feed_dir or data_dir)
    request_log = read_table(spark, log_dir or data_dir, RESPONSES)
    restored = restore(store, data_dir, feeds, request_log, rules)
    return restored.select(
        "entity",
        "business_key",
        old_id(snapshot),
        "amount",
        "change_seq",
        "synced",
        "sync_date",
        "outdated_ack",
    )


def _backfill_table(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    store_dir: str | None,
    rules: Rules,
) -> DataFrame:
    store = open_store(
        spark,
        data_dir,
        store_dir,
        adopt=(INVOICES, DUE_DATES) if entity is DUE_DATES else (entity,),
    )
    with editing(store) as tx:
        inserted_count = load_new_rows(
            tx, read_sources(spark, data_dir, [entity]), rules
        )[entity]
    snapshot = store.latest()
    return snapshot.read(entity.staged).filter(
        col("id") > last_id(snapshot, entity) - inserted_count
    )


def _merge_table(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    store_dir: str | None,
    rules: Rules,
) -> DataFrame:
    store = open_store(spark, data_dir, store_dir, adopt=(entity,))
    merge(store, read_feeds(spark, data_dir, [entity]), rules)
    return store.latest().read(entity.staged)
