"""Read feed folders as streams and apply their micro-batches to a store exactly once."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.jobs.housekeeping import compact_small_files
from ledgerflow.jobs.settle import editing
from ledgerflow.model.tables import RESPONSES, Table
from ledgerflow.operators.frames import union_all, union_labelled
from ledgerflow.sources.data_folder import require_columns, table_path
from ledgerflow.sources.folders import Folder, parquet_columns, plain_path
from ledgerflow.sources.scratch import materialize, scratch_scope
from ledgerflow.sources.store import Store, Transaction

# The rows of one micro-batch, keyed by source feed.
type Batch = Mapping[Table, DataFrame]


def arrival(feed: Table) -> Column:
    return col("sent_at" if feed == RESPONSES else "arrived_at")


def arrival_times(batch: Batch) -> DataFrame:
    return union_all(
        df.select(arrival(feed).alias("arrival")) for feed, df in batch.items()
    )


@dataclass(frozen=True)
class Subscription:
    """Source, checkpoint and trigger settings for a streaming job."""

    # Source data folder. An upstream system adds fully written Parquet files to its feeds.
    feed_dir: str
    progress_dir: str
    # Trigger interval. If None, the job processes all available data and stops.
    interval_seconds: float | None = None
    max_files_per_batch: int | None = None
    # Location of the sender's store, whose requests extend the data folder's log. Defaults to `feed_dir`.
    sender_store_dir: str | None = None

    def every(self, interval_seconds: float | None) -> "Subscription":
        return replace(self, interval_seconds=interval_seconds)

    def read(self, spark: SparkSession, feeds: Sequence[Table]) -> DataFrame:
        """Union the feeds into one stream with `feed` and `file` columns, so the store has a single writer."""
        return union_labelled(
            "feed", {feed.name: self._read_feed(spark, feed) for feed in feeds}
        )

    def start(
        self, stream: DataFrame, on_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        def run_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                on_batch(batch_df, batch_id)

        writer = stream.writeStream.foreachBatch(run_in_scratch_scope).option(
            "checkpointLocation", self.progress_dir
        )
        if self.interval_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.interval_seconds} seconds").start()

    def query_id(self, spark: SparkSession) -> str:
        """Return the query ID that scopes batch IDs. It is stable for the lifetime of the checkpoint directory."""
        return json.loads(Folder(spark, self.progress_dir).read_text("metadata"))["id"]

    def _read_feed(self, spark: SparkSession, feed: Table) -> DataFrame:
        folder = Folder(spark, table_path(self.feed_dir, feed))
        if not folder.exists():
            folder.create()
        reader = spark.readStream.schema(feed.ddl).option("recursiveFileLookup", True)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # A literal path must be a directory, whereas a glob pattern can also match a single file.
        patterns = [f"{self.feed_dir}/{{{feed.name}.parquet}}"]
        if feed == RESPONSES:
            patterns.append(
                Store(spark, self.sender_store_dir or self.feed_dir).additions(feed)
            )
        return union_all(
            reader.parquet(path).withColumn("file", col("_metadata.file_path"))
            for path in patterns
        )


def parse_batch(batch_df: DataFrame, feeds: Sequence[Table]) -> Batch | None:
    """Split a micro-batch by feed, or return None if it is empty.

    Raises if a source file is missing a column, which Spark would otherwise silently read as nulls.
    """
    batch_df, feeds_by_name = materialize(batch_df), {feed.name: feed for feed in feeds}
    files = batch_df.select("feed", "file").dropna().distinct().collect()
    for feed_name, file in files:
        require_columns(
            parquet_columns(batch_df.sparkSession, plain_path(file)),
            feeds_by_name[feed_name],
            file,
        )
    return (
        {
            feed: batch_df.filter(col("feed") == feed.name).select(*feed.columns)
            for feed in feeds
        }
        if files
        else None
    )


def apply_batches(
    store: Store,
    subscription: Subscription,
    feeds: Sequence[Table],
    apply: Callable[[Transaction, Batch], None],
) -> StreamingQuery:
    """Start a streaming query that calls `apply` once per micro-batch, each in its own transaction."""
    stream = subscription.read(store.spark, feeds)
    return subscription.start(stream, BatchWriter(store, subscription, feeds, apply))


@dataclass(frozen=True)
class BatchWriter:
    """Idempotent writer that commits each batch atomically with its ID and skips batches replayed after a restart."""

    store: Store
    subscription: Subscription
    feeds: Sequence[Table]
    apply: Callable[[Transaction, Batch], None]

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_key = (
            f"last batch of query {self.subscription.query_id(self.store.spark)}"
        )
        if batch_id <= self.store.latest().notes.get(last_batch_key, -1):
            return
        if batch := parse_batch(batch_df, self.feeds):
            with editing(self.store) as tx:
                self.apply(tx, batch)
                tx.notes[last_batch_key] = batch_id
            compact_small_files(self.store)
