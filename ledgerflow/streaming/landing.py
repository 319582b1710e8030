"""Land a change feed in a date-partitioned archive, writing each change exactly once."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, to_date
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.delivery.queues import CYCLE_SECONDS
from ledgerflow.functions.money import total
from ledgerflow.functions.times import MICROS_PER_SECOND, to_epoch_micros
from ledgerflow.model.entities import Entity
from ledgerflow.sources.folders import Folder
from ledgerflow.streaming.feeds import Subscription, parse_batch


def start_landing(
    spark: SparkSession, subscription: Subscription, entity: Entity, archive_dir: str
) -> StreamingQuery:
    """Append the feed's changes to `archive_dir`, partitioned by `changed_at` date regardless of lateness.

    Changes are deduplicated against the archive, which handles both duplicate deliveries and batches
    replayed after a restart. Duplicates share a date, so only the partitions in the batch are scanned.
    """
    archive = Folder(spark, archive_dir)
    archive.create()

    def append_new_changes(batch_df: DataFrame, _batch_id: int) -> None:
        if not (batch := parse_batch(batch_df, [entity.feed])):
            return
        changes = batch[entity.feed].withColumn("change_day", to_date("changed_at"))
        partitions = [
            f"change_day={day}"
            for day in changes.agg(collect_set("change_day")).first()[0]
        ]
        paths = [
            f"{archive_dir}/{partition}"
            for partition in partitions
            if archive.holds(partition)
        ]
        if paths:
            existing = (
                spark.read.schema(entity.feed.ddl)
                .parquet(*paths)
                .join(changes, "change_seq", "left_semi")
            )
            changes = changes.join(existing, "change_seq", "left_anti")
        changes = changes.dropDuplicates(["change_seq"])
        writer = (
            changes.hint("rebalance", "change_day")
            .write.mode("append")
            .partitionBy("change_day")
        )
        # Use a random attempt ID so this write does not also commit files left behind by a crashed write.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(archive_dir)

    return subscription.start(
        subscription.read(spark, [entity.feed]), append_new_changes
    )


def read_landed(spark: SparkSession, entity: Entity, archive_dir: str) -> DataFrame:
    return spark.read.schema(f"{entity.feed.ddl}, change_day date").parquet(archive_dir)


def summarize_landed_by_day(
    landed: DataFrame, entity: Entity, max_lag_seconds: int = CYCLE_SECONDS
) -> DataFrame:
    """Return the change count, `change_seq` range, late-arrival count and total amount for each day."""
    is_late = (
        to_epoch_micros("arrived_at") - to_epoch_micros("changed_at")
        > max_lag_seconds * MICROS_PER_SECOND
    )
    return landed.groupBy("change_day").agg(
        count("*").alias("changes"),
        F.min("change_seq").alias("first_seq"),
        F.max("change_seq").alias("last_seq"),
        count_if(is_late).alias("late_changes"),
        total(entity.source_amount).alias("amount"),
    )
