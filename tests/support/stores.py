"""Helpers for seeding stores, inspecting their contents and injecting job failures."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from ledgerflow.jobs.state import register_staging_tables
from ledgerflow.model.entities import CUSTOMERS, DUE_DATES, INVOICES, Entity, Frames
from ledgerflow.sources.folders import Folder
from ledgerflow.sources.store import Store
from tests.support.rows import add_file, make_df, values


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def stage(
    store: Store,
    customers: Sequence[dict] = (),
    invoices: Sequence[dict] = (),
    due_dates: Sequence[dict] = (),
):
    with store.transaction() as tx:
        for entity, rows in {
            CUSTOMERS: customers,
            INVOICES: invoices,
            DUE_DATES: due_dates,
        }.items():
            add_file(f"{store.location}-start", entity.staged, *rows)
            register_staging_tables(tx, f"{store.location}-start", [entity])


def make_sources(
    spark: SparkSession,
    accounts: Sequence = (),
    documents: Sequence = (),
    entries: Sequence = (),
) -> Frames:
    rows_by_entity = {CUSTOMERS: accounts, INVOICES: documents, DUE_DATES: entries}
    return {
        entity: make_df(spark, entity.source, *rows)
        for entity, rows in rows_by_entity.items()
    }


def staged(store: Store, entity: Entity, *columns: str) -> list:
    return values(
        store.latest().read(entity.staged), *(columns or entity.staged.columns)
    )


@contextmanager
def stopping_at_commit(
    number: int, raised: type[Exception] = Stopped
) -> Iterator[None]:
    """Inject a failure just before commit `number` (1-based) and assert that the block raises `raised`."""
    commit_counter = count(1)
    original_publish = Folder.publish

    def publish_or_fail(folder: Folder, name: str, content: bytes) -> None:
        if next(commit_counter) == number:
            raise Stopped
        original_publish(folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(raised):
        patch.setattr(Folder, "publish", publish_or_fail)
        yield
