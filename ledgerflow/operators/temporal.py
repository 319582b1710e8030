"""Joins on time. None of them pairs every row of a key with every event of that key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    log,
    sequence,
    struct,
    when,
)

from ledgerflow.functions.times import (
    MICROS_PER_SECOND,
    floor_to_multiple,
    to_epoch_micros,
    timestamp_ntz_literal,
)
from ledgerflow.model.tables import TIME
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.keyed import Keys, lookup, names
from ledgerflow.operators.ordered import running_min, with_window_measures


def min_time_literal(rows: DataFrame, name: str) -> Column:
    """The lowest time in a column, as a literal. Filtering a long history by it skips the older files unread."""
    time = rows.agg(F.min(name)).first()[0]
    return lit(None).cast(TIME) if time is None else timestamp_ntz_literal(time)


def with_next_event(
    rows: DataFrame,
    events: DataFrame,
    by: Keys,
    *,
    at: str,
    row_id: str,
    event_at: str,
    event_id: str
) -> DataFrame:
    """As-of join: add `event_at` and `event_id` of the key's earliest event at or after each row's time.

    Events at the same time are told apart by the lower id. Both columns are null if no event follows.
    Rows and events are merged into one timeline that is walked backwards once.
    """
    by = names(by)
    own = rows.withColumns({"_at": col(at), "_id": col(row_id), "_is_row": lit(True)})
    others = events.select(
        *by,
        col(event_at).alias("_at"),
        col(event_id).alias("_id"),
        lit(False).alias("_is_row"),
    )
    event = when(
        ~col("_is_row"), struct(col("_at").alias(event_at), col("_id").alias(event_id))
    )
    timeline = with_window_measures(
        union_all([own, others]),
        by,
        [desc("_at"), "_is_row", "_id"],
        _next=running_min(event),
    )
    return timeline.filter("_is_row").select(*rows.columns, "_next.*")


def with_event_flag(
    rows: DataFrame,
    flag: str,
    events: DataFrame,
    by: Keys,
    *,
    at: str,
    event_at: str,
    seconds: int
) -> DataFrame:
    """Add the boolean column `flag`: whether the key has an event from the row's time to `seconds` later.

    Both ends count. With time cut into buckets of that length, only the last event of the row's own
    bucket and the first of the next one can decide, so events are reduced to those before the join.
    """
    by, width = names(by), seconds * MICROS_PER_SECOND
    time, bucket = col("_time"), col("_bucket")
    deciding = (
        events.select(*by, to_epoch_micros(event_at).alias("_time"))
        .withColumn(
            "_bucket",
            explode(
                array(
                    floor_to_multiple(time, width),
                    floor_to_multiple(time, width) - width,
                )
            ),
        )
        .groupBy(*by, "_bucket")
        .agg(
            F.max(when(time < bucket + width, time)).alias("_last_inside"),
            F.min(when(time >= bucket + width, time)).alias("_first_after"),
        )
    )
    start = to_epoch_micros(at)
    found = (col("_last_inside") >= start) | (col("_first_after") <= start + width)
    joined = lookup(
        rows.withColumn("_bucket", floor_to_multiple(start, width)),
        deciding,
        [*by, "_bucket"],
    )
    return joined.select(*rows.columns, coalesce(found, lit(False)).alias(flag))


def interval_join(
    rows: DataFrame, spans: DataFrame, by: Keys, *, at: str, start: str, length: Column
) -> DataFrame:
    """Interval join: pair each row with the spans of its key where `start < at <= start + length`.

    `length` is in microseconds. Each span is filed under the one or two time buckets that it touches,
    at a bucket width just above its own length, so one very long span neither fans out nor widens the
    buckets of the others. A row probes one bucket for each of the few widths that its key uses.
    """
    by = names(by)
    width = col("_width")
    first = col("_first")
    last = col("_last")
    measured = (
        spans.filter(length > 0)
        .withColumns(
            {
                "_first": to_epoch_micros(start) + 1,
                "_last": to_epoch_micros(start) + length,
            }
        )
        .withColumn("_width", F.pow(4, ceil(log(4.0, length))).cast("bigint"))
    )
    filed = measured.withColumn(
        "_bucket",
        explode(
            sequence(
                floor_to_multiple(first, width), floor_to_multiple(last, width), width
            )
        ),
    )
    widths = measured.groupBy(*by).agg(collect_set(width).alias("_widths"))
    probes = (
        lookup(rows, widths, by, "inner")
        .withColumn("_width", explode("_widths"))
        .withColumn("_bucket", floor_to_multiple(to_epoch_micros(at), width))
    )
    pairs = probes.join(filed, [*by, "_width", "_bucket"]).filter(
        to_epoch_micros(at).between(first, last)
    )
    return pairs.drop("_widths", "_width", "_bucket", "_first", "_last")
