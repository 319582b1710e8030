"""Parse the receiver's responses in a request log.

A request succeeded if its status is 2xx and its response body is JSON with `success` true. A key is
accepted if it was sent in a successful request and the response lists it with an accepted status.
A key that appears in the response but not in the request is never accepted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    col,
    explode,
    expr,
    posexplode,
    when,
)

from ledgerflow.functions.json_text import parse_json_object
from ledgerflow.model.entities import INVOICES
from ledgerflow.operators.frames import with_column_evaluated_once
from ledgerflow.operators.keyed import with_key_flag

# Statuses that mean the receiver accepted a row. The last applies to invoices only.
CREATED = "created"
UPDATED = "updated"
PARTIALLY_UPDATED = "partially_updated"

_ITEM_SCHEMA = "struct<sage_id: string, status: string>"
# Parse counts as strings, since a receiver may return them as 1.0 or "1".
_RESPONSE_FIELDS = f"success: boolean, data: struct<imported: string, updated: string, processed: array<{_ITEM_SCHEMA}>>"
# A single non-object item makes the whole array parse as null, so fall back to parsing each item separately.
_RAW_ITEMS_EXPR = (
    "from_json(body, 'data struct<processed: array<string>>').data.processed"
)
_PROCESSED_ITEMS_EXPR = f"coalesce(answer.data.processed, transform({_RAW_ITEMS_EXPR}, item -> from_json(item, '{_ITEM_SCHEMA}')))"


def with_parsed_responses(request_log: DataFrame) -> DataFrame:
    """Parse `body` into `succeeded`, `imported`, `updated` and `processed`; failures get zero counts and no items."""

    def build_count_expr(name: str) -> str:
        cast_expr = f"try_cast(try_cast(answer.data.{name} AS decimal(19)) AS bigint)"
        return f"coalesce(CASE WHEN answer.success THEN {cast_expr} END, 0) AS {name}"

    response = when(
        expr("http_status BETWEEN 200 AND 299"),
        parse_json_object(col("body"), _RESPONSE_FIELDS),
    )
    return with_column_evaluated_once(request_log, "answer", response).selectExpr(
        "* EXCEPT (answer, body)",
        "answer.success IS TRUE AS succeeded",
        build_count_expr("imported"),
        build_count_expr("updated"),
        f"coalesce(CASE WHEN answer.success THEN {_PROCESSED_ITEMS_EXPR} END, array()) AS processed",
    )


def is_accepted_status(status: Column) -> Column:
    is_partial_invoice_update = (col("entity") == INVOICES.name) & (
        status == PARTIALLY_UPDATED
    )
    return (status.isin(CREATED, UPDATED) | is_partial_invoice_update).eqNullSafe(True)


def distinct_sent_keys() -> Column:
    return array_distinct(array_compact("sent_keys"))


def accepted_keys() -> Column:
    """Return the request's distinct accepted keys. Requires the output of `with_parsed_responses`."""
    accepted_items = F.filter("processed", lambda item: is_accepted_status(item.status))
    return array_intersect(array_compact("sent_keys"), accepted_items["sage_id"])


def with_unexpected_keys(responses: DataFrame) -> DataFrame:
    """Add `foreign_keys`, the keys (usually few) that appear in a response but not in its request."""
    unexpected_keys = array_compact(array_except("processed.sage_id", "sent_keys"))
    return with_column_evaluated_once(responses, "foreign_keys", unexpected_keys)


def was_sent(key: Column) -> Column:
    """Check whether a response key was in the request. Requires the output of `with_unexpected_keys`."""
    return key.isNotNull() & ~array_contains("foreign_keys", key)


def extract_acknowledgements(request_log: DataFrame) -> DataFrame:
    """Return one row per item in each successful response, with `was_sent` and `accepted` flags."""
    items = with_unexpected_keys(with_parsed_responses(request_log)).select(
        "*", posexplode("processed").alias("index", "item")
    )
    is_sent = was_sent(col("item.sage_id"))
    return items.select(
        "request_id",
        (col("index") + 1).alias("item_no"),
        "entity",
        "item.sage_id",
        "item.status",
        is_sent.alias("was_sent"),
        (is_sent & is_accepted_status(col("item.status"))).alias("accepted"),
    )


def acceptances(request_log: DataFrame) -> DataFrame:
    """Return one row per request and accepted key: `entity`, `sage_id`, `request_id`, `sent_at`, `duration_ms`."""
    return with_parsed_responses(request_log).select(
        "entity",
        explode(accepted_keys()).alias("sage_id"),
        "request_id",
        "sent_at",
        "duration_ms",
    )


def with_accepted_flag(df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Add an `accepted` flag indicating whether the row's (`posted_as`, `sage_id`) key is in `accepted_df`."""
    return with_key_flag(
        df, "accepted", accepted_df, ["posted_as", "sage_id"], ["entity", "sage_id"]
    )
