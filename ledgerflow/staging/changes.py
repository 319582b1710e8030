"""Convert change events into updates and inserts, handling out-of-order and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, max_by, struct

from ledgerflow.functions.flags import mark_pending
from ledgerflow.model.entities import (
    DEFAULT_RULES,
    POSTED_ENTITIES,
    Entity,
    Frames,
    Rules,
)
from ledgerflow.operators.frames import union_all, union_labelled
from ledgerflow.operators.keyed import semi_join, lookup


def latest_unapplied_changes(
    changes_df: DataFrame, staged_df: DataFrame, applied_df: DataFrame, key: str
) -> DataFrame:
    """Return the latest change per key, unless `applied_df` already has the same or a higher `change_seq`.

    `first_seq` is the key's lowest `change_seq` in `changes_df` and determines insert order. `is_staged` flags
    existing keys; `staged_files` and `applied_file` hold the key's `file` values in `staged_df` and `applied_df`.
    """
    input_dfs = [
        changes_df.select(key, "change_seq", struct("*").alias("change")),
        semi_join(staged_df, changes_df, key).selectExpr(key, "file AS staged_file"),
        semi_join(applied_df, changes_df, key).selectExpr(
            key, "file AS applied_file", "change_seq AS applied_seq"
        ),
    ]
    by_key = union_all(input_dfs).groupBy(key)
    latest_df = by_key.agg(
        max_by("change", "change_seq").alias("change"),
        F.min("change_seq").alias("first_seq"),
        collect_set("staged_file").alias("staged_files"),
        F.max("applied_file").alias("applied_file"),
        F.max("applied_seq").alias("applied_seq"),
    )
    return latest_df.filter(
        "applied_seq IS NULL OR change.change_seq > applied_seq"
    ).selectExpr(
        "change.*",
        "first_seq",
        "size(staged_files) > 0 AS is_staged",
        "staged_files",
        "applied_file",
    )


def apply_after_images(
    staged_df: DataFrame, after_images_df: DataFrame, entity: Entity
) -> DataFrame:
    """Overwrite staged rows that have an after-image, keeping their ids and marking them pending even if unchanged."""
    key = entity.staged_key
    columns = [name for name in entity.staged.columns if name != "id"]
    joined_df = lookup(
        staged_df,
        mark_pending(after_images_df).select(key, struct(*columns).alias("image")),
        key,
    )
    return joined_df.selectExpr(
        "id",
        *(f"if(image IS NULL, {name}, image.{name}) AS {name}" for name in columns),
    )


def outbound_changes(feeds: Frames, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct customer and invoice changes that must be delivered to the receiver.

    Columns: `entity`, `change_seq`, `sage_id` and `changed_at`.
    """

    def select_changes(entity: Entity) -> DataFrame:
        key = col(entity.source_key)
        changes_df = feeds[entity].filter(
            entity.in_capture_scope(rules) & key.isNotNull()
        )
        return changes_df.select("change_seq", key.alias("sage_id"), "changed_at")

    return union_labelled(
        "entity", {entity.name: select_changes(entity) for entity in POSTED_ENTITIES}
    ).distinct()
