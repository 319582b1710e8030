"""The store commits versions atomically, and scratch data is written under the shared folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from ledgerflow.jobs.housekeeping import compact, compact_small_files, find_unused_files
from ledgerflow.model.tables import Table
from ledgerflow.session import run_concurrently
from ledgerflow.sources.data_folder import read_table
from ledgerflow.sources.scratch import materialize, scratch_scope, shared_folder
from ledgerflow.sources.store import Store
from ledgerflow.sources.updates import delete, upsert
from tests.support.plans import physical_plan
from tests.support.rows import make_df, values
from tests.support.stores import Stopped

ITEMS = Table("items", {"id": "bigint", "colour": "string"}, key=("id",))
OTHER_ITEMS = Table("others", ITEMS.columns)


def items(store: Store, colours_by_id: dict[int, str | None]):
    return make_df(
        store.spark,
        ITEMS,
        *({"id": key, "colour": colour} for key, colour in colours_by_id.items())
    )


def read_items(snapshot) -> list[tuple]:
    return values(snapshot.read(ITEMS), "id", "colour")


def test_new_store_has_empty_tables(store):
    assert (store.latest().version, read_items(store.latest())) == (0, [])


def test_last_write_wins_and_earlier_versions_stay_readable(store):
    with store.transaction() as tx:
        tx.replace(ITEMS, items(store, {1: "red", 2: "red", 3: "red"}))
    with store.transaction() as tx:
        upsert(tx, ITEMS, items(store, {1: "blue", 4: "blue"}))
        delete(tx, ITEMS, items(store, {2: None, 4: None}))
        upsert(tx, ITEMS, items(store, {1: None, 4: "green"}))
        tx.append(ITEMS, items(store, {5: "grey"}))
    assert read_items(Store(store.spark, store.location).latest()) == [
        (1, None),
        (3, "red"),
        (4, "green"),
        (5, "grey"),
    ]
    assert read_items(store.at(1)) == [(1, "red"), (2, "red"), (3, "red")]


def test_upsert_rewrites_only_affected_files_and_read_stays_a_plain_scan(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "a store 100%"))
    with store.transaction() as tx:
        affected_paths, unaffected_paths = (
            tx.append(ITEMS, items(store, {n: "red", n + 1: "red"}).coalesce(1))
            for n in (1, 3)
        )
        upsert(tx, ITEMS, items(store, {1: "blue"}))
    snapshot = store.latest()
    assert read_items(snapshot) == [(1, "blue"), (2, "red"), (3, "red"), (4, "red")]
    assert set(snapshot.paths(ITEMS)) & {*affected_paths, *unaffected_paths} == set(
        unaffected_paths
    )
    assert not any(
        operator in physical_plan(snapshot.read(ITEMS))
        for operator in ("Join", "Window", "Exchange", "Union")
    )


def test_failed_transaction_leaves_tables_and_metadata_unchanged(store):
    with store.transaction() as tx:
        tx.replace(ITEMS, items(store, {1: "red"}))
    with pytest.raises(Stopped), store.transaction() as tx:
        upsert(tx, ITEMS, items(store, {1: "blue"}))
        tx.append(OTHER_ITEMS, items(store, {1: "blue"}))
        tx.notes["done"] = 1
        raise Stopped
    snapshot = store.latest()
    assert (read_items(snapshot), snapshot.has(OTHER_ITEMS), snapshot.notes) == (
        [(1, "red")],
        False,
        {},
    )


def test_second_of_two_concurrent_commits_is_rejected(store):
    with pytest.raises(FileExistsError), store.transaction() as slow_tx:
        with Store(store.spark, store.location).transaction() as fast_tx:
            fast_tx.notes["writer"] = "quick"
        slow_tx.notes["writer"] = "slow"
    assert store.latest().notes == {"writer": "quick"}


def test_new_store_instance_finds_latest_version(store):
    for version in range(1, 20):
        with store.transaction() as tx:
            tx.notes["version"] = version
        assert Store(store.spark, store.location).latest().notes == {"version": version}


def test_small_file_compaction_limits_write_amplification(store):
    rewritten_row_counts = []
    for key in range(16):
        with store.transaction() as tx:
            tx.append(ITEMS, items(store, {key: "red"}))
        paths_before = set(store.latest().paths(ITEMS))
        compact_small_files(store, every=1)
        rewritten_row_counts.append(
            store.latest()
            .read(ITEMS, set(store.latest().paths(ITEMS)) - paths_before)
            .count()
        )
        assert len(store.latest().paths(ITEMS)) <= 4
    # A row is rewritten at most once per doubling of its file's size. A full compaction each time would write 135 rows.
    assert sum(rewritten_row_counts) <= 16 * 4
    assert read_items(store.latest()) == [(key, "red") for key in range(16)]


def test_files_are_unused_once_no_retained_version_references_them(store):
    with store.transaction() as tx:
        tx.append(OTHER_ITEMS, items(store, {1: "red"}))
        tx.append(ITEMS, items(store, {1: "blue"}))
        tx.append(ITEMS, items(store, {2: "red"}))
    compact(store)
    with store.transaction() as tx:
        tx.append(ITEMS, items(store, {3: "grey"}))
        assert sorted(find_unused_files(store, keep_versions=1)) == sorted(
            store.at(1).paths(ITEMS)
        )
        assert find_unused_files(store, keep_versions=2) == []
    assert read_items(store.latest()) == [(1, "blue"), (2, "red"), (3, "grey")]


def test_upsert_requires_table_key(store):
    with pytest.raises(ValueError, match="no key"), store.transaction() as tx:
        upsert(tx, OTHER_ITEMS, items(store, {1: "red"}))


def test_store_can_be_read_as_a_data_folder(store):
    with store.transaction() as tx:
        tx.replace(ITEMS, items(store, {1: "red"}))
        upsert(tx, ITEMS, items(store, {1: "blue"}))
    assert values(read_table(store.spark, store.location, ITEMS), "colour") == ["blue"]


def test_scratch_scope_deletes_only_files_materialized_inside_it(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scratch_files = [Path(urlsplit(uri).path) for uri in scoped_df.inputFiles()]
        assert all(
            path.exists() and path.is_relative_to(urlsplit(shared_folder(spark)).path)
            for path in scratch_files
        )
    assert not any(path.exists() for path in scratch_files)
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert shared_folder(configured_session) == "hdfs:///shared/ledgerflow"
