"""Replay archived feeds through a streaming job in arrival order."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.times import timestamp_ntz_literal
from ledgerflow.model.tables import Table
from ledgerflow.session import map_concurrently
from ledgerflow.sources.data_folder import read_table, table_path
from ledgerflow.sources.folders import Folder
from ledgerflow.sources.scratch import shared_folder
from ledgerflow.streaming.feeds import Subscription, arrival, arrival_times

DEFAULT_REPLAY_INTERVALS = 3


def replay(
    spark: SparkSession,
    archive_dir: str,
    feeds: Sequence[Table],
    job: Callable[[Subscription], StreamingQuery],
    num_intervals: int = DEFAULT_REPLAY_INTERVALS,
) -> None:
    """Replay the archive through `job` in equal time intervals, restarting from the checkpoint between them."""
    for subscription in simulate_arrivals(
        spark,
        archive_dir,
        feeds,
        _evenly_spaced_cutoffs(spark, archive_dir, feeds, num_intervals),
    ):
        job(subscription).awaitTermination()


def simulate_arrivals(
    spark: SparkSession,
    archive_dir: str,
    feeds: Sequence[Table],
    cutoffs: Sequence[datetime],
) -> Iterator[Subscription]:
    """Copy the archive to a temporary feed folder, yielding its subscription at each cutoff and at the end."""
    archive = {feed: read_table(spark, archive_dir, feed) for feed in feeds}

    def write_interval(
        start: datetime | None, end: datetime | None, feed: Table
    ) -> None:
        df = archive[feed]
        if start:
            df = df.filter(arrival(feed) >= timestamp_ntz_literal(start))
        if end:
            df = df.filter(arrival(feed) < timestamp_ntz_literal(end))
        df.write.mode("append").parquet(table_path(subscription.feed_dir, feed))

    with Folder(spark, shared_folder(spark)).temporary_child() as temp_dir:
        subscription = Subscription(f"{temp_dir}/feeds", f"{temp_dir}/progress")
        for start, end in pairwise([None, *cutoffs, None]):
            map_concurrently(spark, partial(write_interval, start, end), feeds)
            yield subscription


def _evenly_spaced_cutoffs(
    spark: SparkSession, archive_dir: str, feeds: Sequence[Table], num_intervals: int
) -> list[datetime]:
    arrivals = arrival_times(
        {feed: read_table(spark, archive_dir, feed) for feed in feeds}
    )
    first, last = arrivals.agg(F.min("arrival"), F.max("arrival")).first()
    return (
        []
        if first == last
        else [
            first + (last - first) * i / num_intervals for i in range(1, num_intervals)
        ]
    )
