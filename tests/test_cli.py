"""Tests for the CLI, from staging setup through reporting. The receiver URL is a placeholder."""

import pytest

from ledgerflow import cli
from ledgerflow.model.entities import CUSTOMERS
from ledgerflow.model.tables import ACCOUNT_CHANGES, ACCOUNTS, DOCUMENTS, ENTRIES
from ledgerflow.plans.catalog import PLANS
from ledgerflow.sources.store import Store
from tests.support.receivers import RecordingReceiver
from tests.support.rows import (
    account,
    add_file,
    change,
    document,
    entry,
    values,
    write_data_folder,
)
from tests.support.stores import staged

URL = "https://receiver.example"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def data_dir(tmp_path) -> str:
    tables = {
        ACCOUNTS: [account("411A")],
        DOCUMENTS: [document("FA")],
        ENTRIES: [entry(1, "FA")],
    }
    return write_data_folder(tmp_path / "data", tables)


def test_end_to_end_workflow(spark, data_dir, tmp_path, monkeypatch):
    receiver = RecordingReceiver(tmp_path / "received")
    monkeypatch.setattr(cli, "HttpsReceiver", lambda _url: receiver)

    cli.main(["rebuild", data_dir, "--currency", "EUR"])
    cli.main(["deliver", data_dir, "--url", URL])
    add_file(data_dir, ACCOUNT_CHANGES, change(1, account("411B")))
    cli.main(["sync", data_dir, "--url", URL, "--once", "--delete-after-sync"])
    cli.main(["compact", data_dir])
    cli.main(
        [
            "run",
            "receivables_ageing",
            data_dir,
            "--set",
            "as_of=2024-04-11",
            "--output",
            str(tmp_path / "ageing"),
        ]
    )

    assert [keys for _, keys in receiver.keys()] == [["411A"], ["FA"], ["411B"]]
    assert staged(
        Store(spark, data_dir), CUSTOMERS, "sage_id", "currency", "synced"
    ) == [("411A", "EUR", True)]
    assert values(
        spark.read.parquet(str(tmp_path / "ageing")), "customer_sage_id", "days_1_30"
    ) == [("411A", 100)]


def test_watch_consumes_change_feed_derived_from_extracts(data_dir, tmp_path, capsys):
    previous_dir = str(tmp_path / "earlier")
    rates_dir = str(tmp_path / "rates")
    cli.main(["extract", previous_dir, "--export", data_dir])
    add_file(data_dir, ACCOUNTS, account("411B"))
    cli.main(["compare", data_dir, "--earlier", previous_dir, "--feeds", data_dir])
    cli.main(["watch", data_dir, "--job", "change-rates", "--output", rates_dir])
    capsys.readouterr()
    cli.main(["show", rates_dir, "change_rates"])
    assert "|customers|" in capsys.readouterr().out


def test_list_describes_every_plan(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            ["run", "receivables_ageing", "--set", "as_of=soon"],
            "receivables_ageing takes as_of",
        ),
        (["deliver", "--url", "http://receiver.example"], "must start with https://"),
        (["deliver", "--url", URL, "--batch-size", "0"], "at least 1"),
        (["backfill"], "staging is set up by a rebuild"),
    ],
)
def test_invalid_usage_exits_with_error_message(tmp_path, capsys, command, message):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, str(tmp_path)])
    assert exc_info.value.code != 0
    assert message in capsys.readouterr().err
