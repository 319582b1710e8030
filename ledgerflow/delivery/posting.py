"""Posting messages from the executors. No other receivables job runs Python there."""

import sys
import time
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerflow.delivery.receivers import SYNC_ROUTE, Receiver
from ledgerflow.model.tables import REQUEST_LOG

# Ship these functions with the task, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOG_ROWS_PER_BATCH = 100


def post_messages(
    messages: DataFrame, receiver: Receiver, batch_size: int, connections: int
) -> DataFrame:
    """Post each partition's messages in order, at most `batch_size` a request, from at most `connections` tasks.

    Returns a row per request, failed or not, with a `request_id` that is unique within this result.
    Every action on the result posts again, so write it once and work from what was written.
    """
    schema = (
        REQUEST_LOG.empty(messages.sparkSession)
        .drop("stamp", "logged_in_version")
        .schema
    )
    post = partial(
        _post_partition, receiver, batch_size, connections, to_arrow_schema(schema)
    )
    return messages.coalesce(connections).mapInArrow(post, schema)


def _post_partition(
    receiver: Receiver,
    batch_size: int,
    connections: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    request_ids = count(TaskContext.get().partitionId(), connections)
    messages = (message for batch in batches for message in batch.to_pylist())
    log = (
        {"request_id": next(request_ids), **_post_request(receiver, entity, request)}
        for entity, queue in groupby(messages, itemgetter("entity"))
        for request in batched(queue, batch_size)
    )
    for rows in batched(log, _LOG_ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows), schema)


def _post_request(receiver: Receiver, entity: str, messages: tuple[dict, ...]) -> dict:
    body = "[" + ",".join(message["payload"] for message in messages) + "]"
    sent_at = datetime.now(UTC).replace(tzinfo=None)
    started = time.monotonic()
    status = answer = error_text = None
    try:
        status, answer = receiver.post(SYNC_ROUTE.format(entity=entity), body)
    except Exception as error:
        error_text = f"{type(error).__name__}: {error}"
    return {
        "entity": entity,
        "sent_at": sent_at,
        "duration_ms": int((time.monotonic() - started) * 1000),
        "sent_keys": [message["sage_id"] for message in messages],
        "http_status": status,
        "body": answer,
        "error_text": error_text,
        "sent_ids": [message["id"] for message in messages],
        "due_date_ids": [
            due_date_id
            for message in messages
            for due_date_id in message["due_date_ids"]
        ],
        "warnings": [message["warning"] for message in messages if message["warning"]],
    }
