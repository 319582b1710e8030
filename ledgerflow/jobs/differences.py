"""Change data capture by diffing two extracts, for installations without a change feed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, expr, struct, to_json, xxhash64

from ledgerflow.functions.flags import mark_pending, is_synced
from ledgerflow.functions.times import timestamp_ntz_literal
from ledgerflow.jobs.settle import editing
from ledgerflow.jobs.state import insert_rows, save_report, rejected_rows_table
from ledgerflow.model.entities import DEFAULT_RULES, FEED_NAMES, Entity, Frames, Rules
from ledgerflow.model.tables import TIME, Table
from ledgerflow.operators.frames import union_labelled
from ledgerflow.operators.keyed import semi_join, anti_join, lookup
from ledgerflow.operators.ordered import numbered
from ledgerflow.session import map_concurrently
from ledgerflow.sources.data_folder import has_table, read_input, table_path
from ledgerflow.sources.scratch import materialize
from ledgerflow.sources.store import Store, Transaction
from ledgerflow.sources.updates import upsert
from ledgerflow.staging.admission import validate_rows
from ledgerflow.staging.differences import (
    classify_changed_keys,
    describe_differences,
    differing_rows,
)


def deletions_table(entity: Entity) -> Table:
    """Define the table of deleted source keys. It shares its `change_seq` sequence with the entity's feed."""
    key = entity.source_key
    columns = {
        "change_seq": "bigint",
        "changed_at": TIME,
        key: entity.source.columns[key],
    }
    return Table(entity.feed.name.replace("changes", "deletions"), columns)


def derive_feeds(
    spark: SparkSession, earlier: Frames, later: Frames, feed_dir: str, now: datetime
) -> DataFrame:
    """Diff two extracts and append the result to the change feeds and deletion tables in `feed_dir`.

    Returns each changed key with its operation, changed columns and amounts. Identical extracts append nothing.
    """

    def derive_entity_feed(entity: Entity) -> DataFrame:
        key = entity.source_key
        feed = entity.feed
        deletions = deletions_table(entity)
        diff_df = differing_rows(earlier[entity], later[entity], entity)
        after_images_df = diff_df.filter("in_later")
        deleted_keys_df = (
            anti_join(diff_df, after_images_df, key).select(key, "in_later").distinct()
        )
        # For duplicate keys, new rows get the highest sequence numbers so they take precedence when merged.
        sort_cols = [key, desc("in_earlier"), struct(*entity.source.columns)]
        last_seq = max(
            _get_last_change_seq(spark, feed_dir, table) for table in (feed, deletions)
        )
        changes_df, _ = numbered(
            after_images_df.unionByName(deleted_keys_df, allowMissingColumns=True),
            "change_seq",
            sort_cols,
            last_seq,
        )
        changes_df = changes_df.withColumns(
            {
                "changed_at": timestamp_ntz_literal(now),
                "arrived_at": timestamp_ntz_literal(now),
            }
        )
        for table, condition in ((feed, "in_later"), (deletions, "NOT in_later")):
            table.conform(changes_df.filter(condition)).write.mode("append").parquet(
                table_path(feed_dir, table)
            )
        return describe_differences(diff_df, entity)

    reports = map_concurrently(spark, derive_entity_feed, later)
    return union_labelled(
        "feed_name",
        {FEED_NAMES[entity]: report_df for entity, report_df in reports.items()},
    )


def apply_differences(
    store: Store, earlier: Frames, later: Frames, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the diff between two extracts to staging, removing rows for deleted or out-of-scope keys.

    Returns each inserted, updated or deleted row, and whether it had been delivered.
    Idempotent: reapplying the same diff does not reset delivered rows to pending.
    """
    with editing(store) as tx:
        reports = map_concurrently(
            tx.spark,
            partial(_apply_entity_differences, tx, earlier, later, rules),
            later,
        )
        reports_by_name = {
            entity.name: report_df for entity, report_df in reports.items()
        }
        return save_report(
            tx, "applied_differences", union_labelled("entity", reports_by_name)
        )


def _get_last_change_seq(spark: SparkSession, feed_dir: str, table: Table) -> int:
    if not has_table(spark, feed_dir, table):
        return 0
    return read_input(spark, feed_dir, table).agg(F.max("change_seq")).first()[0] or 0


def _apply_entity_differences(
    tx: Transaction, earlier: Frames, later: Frames, rules: Rules, entity: Entity
) -> DataFrame:
    key = entity.staged_key
    checksum_key = f"checksum of the last differences in {entity.source.name}"
    diff_df = differing_rows(earlier[entity], later[entity], entity)
    classified_df = materialize(classify_changed_keys(diff_df, entity, rules))
    changes_df = entity.to_staged(
        classified_df.filter("fate <> 'quarantined'"), rules, keep=("fate",)
    )
    upserts_df = changes_df.filter("fate = 'staged'")
    matched_df = materialize(semi_join(tx.read(entity.staged), changes_df, key))
    inserts_df = anti_join(upserts_df, matched_df, key)
    report_df = _build_change_report(matched_df, changes_df, inserts_df, entity)

    checksum = diff_df.agg(bit_xor(xxhash64(to_json(struct("*"))))).first()[0]
    if checksum == tx.notes.get(checksum_key):
        return report_df.limit(0)
    tx.notes[checksum_key] = checksum
    tx.replace(
        rejected_rows_table(entity),
        validate_rows(
            classified_df.filter("fate = 'quarantined'"), entity, rules
        ).refused,
    )
    insert_rows(tx, entity, inserts_df, order=[key])
    updated_df = mark_pending(
        lookup(matched_df.select("id", key), upserts_df, key, "inner")
    )
    upsert(tx, entity.staged, updated_df, replacing=matched_df)
    return report_df


def _build_change_report(
    matched_df: DataFrame, changes_df: DataFrame, inserts_df: DataFrame, entity: Entity
) -> DataFrame:
    key = entity.staged_key
    amount_col = entity.staged_amount
    existing_df = lookup(
        matched_df,
        changes_df.select(key, "fate", col(amount_col).alias("new_amount")),
        key,
    ).select(
        col(key).cast("string").alias("business_key"),
        col("id").alias("old_id"),
        expr("if(fate = 'staged', 'updated', fate) AS action"),
        expr(f"if(fate = 'staged', new_amount, {amount_col}) AS amount"),
        is_synced().alias("was_synced"),
    )
    return existing_df.union(
        inserts_df.selectExpr(
            f"string({key})", "NULL", "'inserted'", amount_col, "false"
        )
    )
