"""Delivery latency and backlog reports.

These reports expect `changes_df` from `outbound_changes` and `accepted_df` from `acceptances`.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    sequence,
    to_date,
    when,
)

from ledgerflow.delivery.answers import acceptances
from ledgerflow.delivery.queues import MAX_WAIT_SECONDS
from ledgerflow.functions.times import MICROS_PER_MILLI
from ledgerflow.model.entities import DEFAULT_RULES, POSTED_ENTITIES, Frames, Rules
from ledgerflow.operators.frames import create_values_df, union_all
from ledgerflow.operators.keyed import lookup
from ledgerflow.operators.temporal import interval_join, with_next_event
from ledgerflow.sources.scratch import materialize
from ledgerflow.staging.admission import is_invalid
from ledgerflow.staging.changes import outbound_changes

_JOIN_KEY = ("entity", "sage_id")


def time_to_acceptance(changes_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Match each change to the first request at or after it that accepted its key, with the lag in milliseconds."""
    matched_df = _with_next_acceptance(changes_df, accepted_df)
    lag_ms = expr("(sent_at - changed_at) DIV INTERVAL '0.001' SECOND")
    return matched_df.select(
        "entity", "change_seq", "sage_id", "request_id", lag_ms.alias("lag_ms")
    )


def change_outcomes(
    feeds: Frames,
    log_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    patience_seconds: int = MAX_WAIT_SECONDS,
) -> DataFrame:
    """Return the next acceptance time and delivery `outcome` for each customer or invoice change.

    The outcome is 'quarantined' if the change failed staging validation, 'on_time' or 'late' if it was
    accepted, 'unaccepted' if its key has since been sent but not accepted, and 'unsent' otherwise.
    """
    invalid_feeds = {
        entity: feeds[entity].filter(is_invalid(entity)) for entity in POSTED_ENTITIES
    }
    valid_feeds = {
        entity: feeds[entity].filter(~is_invalid(entity)) for entity in POSTED_ENTITIES
    }
    attempts_df = log_df.select(
        "entity", explode("sent_keys").alias("sage_id"), "sent_at"
    )
    last_attempts_df = attempts_df.groupBy(*_JOIN_KEY).agg(
        F.max("sent_at").alias("last_sent_at")
    )
    outcome = (
        when(
            col("sent_at") - col("changed_at") <= timedelta(seconds=patience_seconds),
            "on_time",
        )
        .when(isnotnull("sent_at"), "late")
        .when(col("last_sent_at") >= col("changed_at"), "unaccepted")
        .otherwise("unsent")
    )
    matched_df = _with_next_acceptance(
        outbound_changes(valid_feeds, rules), acceptances(log_df)
    )
    classified_df = lookup(matched_df, last_attempts_df, _JOIN_KEY).withColumn(
        "outcome", outcome
    )
    quarantined_df = outbound_changes(invalid_feeds, rules).withColumn(
        "outcome", lit("quarantined")
    )
    return union_all([classified_df, quarantined_df]).selectExpr(
        "entity", "change_seq", "sage_id", "sent_at AS accepted_at", "outcome"
    )


def changes_in_flight(changes_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return changes made while a request that accepted their key was in flight. `repaired` flags a later acceptance."""
    accepted_df = materialize(accepted_df)
    duration_micros = col("duration_ms").cast("bigint") * MICROS_PER_MILLI
    in_flight_df = interval_join(
        changes_df,
        accepted_df,
        _JOIN_KEY,
        at="changed_at",
        start="sent_at",
        length=duration_micros,
    )
    last_acceptances_df = accepted_df.groupBy(*_JOIN_KEY).agg(
        F.max("sent_at").alias("last_accepted_at")
    )
    is_repaired = col("last_accepted_at") >= col("changed_at")
    in_flight_df = lookup(in_flight_df, last_acceptances_df, _JOIN_KEY)
    return in_flight_df.select(
        "entity", "change_seq", "request_id", "sage_id", is_repaired.alias("repaired")
    )


def backlog_at_midnight(
    changes_df: DataFrame, accepted_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute each entity's end-of-day backlog: changes not yet accepted, their key count and the oldest change time."""
    num_days = (last_day - first_day).days + 1
    intervals_df = (
        _daily_backlog_by_key(changes_df, accepted_df, first_day, num_days)
        .groupBy("entity", greatest("day", lit(0)).alias("first_night"), "cleared_on")
        .agg(
            F.sum("changes").alias("changes"),
            count_if("opens").alias("keys"),
            F.min("oldest").alias("oldest"),
        )
        .filter("first_night < cleared_on")
    )
    daily_backlog_df = intervals_df.withColumn(
        "day", explode(sequence("first_night", col("cleared_on") - 1))
    )
    entities_df = create_values_df(
        changes_df.sparkSession, "entity", [entity.name for entity in POSTED_ENTITIES]
    )
    date_spine_df = entities_df.withColumn(
        "day", explode(sequence(lit(0), lit(num_days - 1)))
    )
    return (
        union_all([daily_backlog_df, date_spine_df])
        .groupBy("entity", date_add(lit(first_day), "day").alias("backlog_day"))
        .agg(
            coalesce(F.sum("changes"), lit(0)).alias("waiting_changes"),
            coalesce(F.sum("keys"), lit(0)).alias("waiting_keys"),
            F.min("oldest").alias("oldest_change_at"),
        )
    )


def _with_next_acceptance(changes_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    events_df = materialize(accepted_df)
    return with_next_event(
        changes_df,
        events_df,
        _JOIN_KEY,
        at="changed_at",
        row_id="change_seq",
        event_at="sent_at",
        event_id="request_id",
    )


def _daily_backlog_by_key(
    changes_df: DataFrame, accepted_df: DataFrame, first_day: date, num_days: int
) -> DataFrame:
    """Count the changes still pending at midnight per key and day, with the day an acceptance cleared them.

    `opens` marks the first such day since the key was last cleared. Days are offsets from `first_day`, with
    all earlier dates mapped to -1, so even a hot key has only a few dozen rows in its window partition.
    """

    def with_day_index(df: DataFrame, timestamp_col: str) -> DataFrame:
        day_index = greatest(datediff(to_date(timestamp_col), lit(first_day)), lit(-1))
        return df.withColumn("day", day_index).filter(col("day") < num_days)

    last_acceptances_df = materialize(
        with_day_index(accepted_df, "sent_at")
        .groupBy(*_JOIN_KEY, "day")
        .agg(F.max("sent_at").alias("sent_at"))
    )
    pending_df = (
        lookup(
            with_day_index(changes_df, "changed_at"),
            last_acceptances_df,
            [*_JOIN_KEY, "day"],
        )
        .filter("sent_at IS NULL OR sent_at < changed_at")
        .groupBy(*_JOIN_KEY, "day")
        .agg(count("*").alias("changes"), F.min("changed_at").alias("oldest"))
    )
    is_backlog_row = col("changes").isNotNull()
    key_window = Window.partitionBy(*_JOIN_KEY).orderBy("day", is_backlog_row)
    next_acceptance_day = F.min(when(~is_backlog_row, col("day"))).over(
        key_window.rowsBetween(1, Window.unboundedFollowing)
    )
    window_cols = {
        "cleared_on": coalesce(next_acceptance_day, lit(num_days)),
        "opens": ~lag(is_backlog_row, 1, False).over(key_window),
    }
    return (
        union_all([pending_df, last_acceptances_df])
        .withColumns(window_cols)
        .filter(is_backlog_row)
    )
