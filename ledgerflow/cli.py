"""Load, synchronise and reconcile accounts-receivable data.

Every command operates on a data folder. Commands that modify staging keep their store in the same
folder unless --store is set.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from ledgerflow.delivery.queues import BATCH_SIZE, CYCLE_SECONDS
from ledgerflow.delivery.receivers import (
    API_KEY_VARIABLE,
    HttpsReceiver,
    ReceiverUnavailableError,
)
from ledgerflow.functions.times import utc_now
from ledgerflow.jobs import housekeeping, load
from ledgerflow.jobs.deliver import DeliveryConfig, probe_and_deliver
from ledgerflow.jobs.differences import apply_differences, derive_feeds
from ledgerflow.jobs.end_to_end import load_capture_deliver
from ledgerflow.jobs.extract import (
    Export,
    RowCountError,
    Source,
    extract,
    extract_and_backfill,
)
from ledgerflow.jobs.state import (
    register_log_if_missing,
    register_staging_if_missing,
    read_staging_tables,
)
from ledgerflow.model.entities import DEFAULT_RULES, DUE_DATES, ENTITIES, Rules
from ledgerflow.plans.catalog import PLANS, summary
from ledgerflow.reports.status import compute_table_statistics
from ledgerflow.session import build_session
from ledgerflow.sources.data_folder import MissingColumnsError, read_feeds, read_sources
from ledgerflow.sources.jdbc import DATABASE_TABLES, Database
from ledgerflow.sources.store import Store
from ledgerflow.streaming import (
    acknowledgements,
    alerts,
    change_rates,
    landing,
    reconciliation,
)
from ledgerflow.streaming.capture import start_capture, start_sync, sync_once
from ledgerflow.streaming.feeds import Subscription

LOGIN_VARIABLES = {"user": "LEDGERFLOW_DB_USER", "password": "LEDGERFLOW_DB_PASSWORD"}

_OPTION_PARSERS = {
    int: int,
    float: float,
    str | None: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
}
_WATCHES = ("alerts", "change-rates", "reconciliation", "marking", "landing")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    try:
        args.command(args)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))
    except (
        FileNotFoundError,
        MissingColumnsError,
        ReceiverUnavailableError,
        RowCountError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _list_plans(_args: argparse.Namespace) -> None:
    """List the plans available to `run`."""
    for name in PLANS:
        print(f"{name:28}{summary(name)}")


def _run_plan(args: argparse.Namespace) -> None:
    """Run a plan. Plans that modify staging do a dry run on a temporary store unless store_dir is set."""
    plan = PLANS[args.plan]
    options = _parse_plan_options(plan, args)
    result = plan(build_session(), args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _extract(args: argparse.Namespace) -> None:
    """Extract the accounting tables into the data folder, overwriting the previous extract."""
    if args.backfill:
        extract_and_backfill(
            _build_source(args),
            args.data_dir,
            _open_staged_store(args),
            _build_rules(args),
        ).summary.show()
    else:
        extract(_build_source(args), args.data_dir, args.partitions).show()


def _compare(args: argparse.Namespace) -> None:
    """Apply changes since an earlier extract to staging, including deletes; with --feeds, write them as feeds."""
    spark = build_session()
    extracts = read_sources(spark, args.earlier), read_sources(spark, args.data_dir)
    if args.feeds:
        derive_feeds(spark, *extracts, args.feeds, utc_now()).groupBy(
            "feed_name", "operation"
        ).count().show()
    else:
        apply_differences(
            _open_staged_store(args), *extracts, _build_rules(args)
        ).groupBy("entity", "action").count().show()


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild staging with a full load from the accounting tables."""
    store = _open_store(args)
    load.rebuild(store, read_sources(store.spark, args.data_dir), _build_rules(args))
    compute_table_statistics(read_staging_tables(store.latest())).show()


def _backfill(args: argparse.Namespace) -> None:
    """Insert the accounting rows that are missing from staging."""
    store = _open_staged_store(args)
    for report in load.backfill(
        store, read_sources(store.spark, args.data_dir), _build_rules(args)
    ):
        report.show(truncate=80)


def _capture(args: argparse.Namespace) -> None:
    """Merge available changes into staging; with --interval, run continuously."""
    start_capture(
        _open_staged_store(args),
        _build_subscription(args, "capture"),
        _build_rules(args),
    ).awaitTermination()


def _deliver(args: argparse.Namespace) -> None:
    """Run one delivery cycle."""
    delivery_config = _build_delivery_config(args)
    store = _open_staged_store(args)
    register_log_if_missing(store, args.data_dir)
    probe_and_deliver(store, delivery_config, args.now).show(truncate=60)


def _sync(args: argparse.Namespace) -> None:
    """Run the sync service, which captures and then delivers changes at every interval."""
    delivery_config = _build_delivery_config(args)
    delivery_config.receiver.probe()
    store = _open_staged_store(args)
    if args.once:
        sync_once(
            store,
            _build_subscription(args, "capture"),
            delivery_config,
            _build_rules(args),
        )
    else:
        start_sync(
            store,
            _build_subscription(args, "service"),
            delivery_config,
            _build_rules(args),
        ).awaitTermination()


def _watch(args: argparse.Namespace) -> None:
    """Run a monitoring stream on the sync service's live feeds and log; with --interval, run continuously."""
    store = Store(build_session(), args.output)
    checkpoint_dir = args.progress or f"{args.output}/_progress"
    subscription = Subscription(
        args.data_dir,
        checkpoint_dir,
        args.interval,
        args.max_files_per_batch,
        args.store,
    )
    if args.job in ("reconciliation", "marking"):
        register_staging_if_missing(store, args.store or args.data_dir)
    match args.job:
        case "alerts":
            query = alerts.start_alerting(store, subscription, _build_rules(args))
        case "change-rates":
            query = change_rates.start_rate_watch(
                store, subscription, _build_rules(args)
            )
        case "reconciliation":
            query = reconciliation.start_reconciliation(
                store, subscription, _build_rules(args)
            )
        case "marking":
            query = acknowledgements.start_marking(store, subscription)
        case _:
            query = landing.start_landing(
                store.spark, subscription, DUE_DATES, args.output
            )
    query.awaitTermination()


def _show(args: argparse.Namespace) -> None:
    """Print the first rows of a table, or list the store's tables."""
    snapshot = Store(build_session(), args.data_dir).latest()
    tables = {table.name: table for table in snapshot.files}
    if args.table in tables:
        snapshot.read(tables[args.table]).show(truncate=40)
    else:
        print(*sorted(tables), sep="\n")


def _bootstrap(args: argparse.Namespace) -> None:
    """Rebuild staging, replay the stored change feeds and deliver. Rerun to resume after an interruption."""
    delivery_config = _build_delivery_config(args)
    delivery_config.receiver.probe()
    store = _open_store(args)
    register_log_if_missing(store, args.data_dir)
    sources = read_sources(store.spark, args.data_dir)
    feeds = read_feeds(store.spark, args.data_dir)
    load_capture_deliver(
        store,
        sources,
        feeds,
        delivery_config,
        run_name=args.run_name,
        rules=_build_rules(args),
    ).show()


def _compact(args: argparse.Namespace) -> None:
    """Rewrite the store's tables in key order, so that later changes touch fewer files."""
    housekeeping.compact(_open_store(args))


def _list_unused_files(args: argparse.Namespace) -> None:
    """List files that the store's recent versions no longer reference, without deleting them."""
    for path in housekeeping.find_unused_files(_open_store(args), args.keep_versions):
        print(path)


def _build_source(args: argparse.Namespace) -> Source:
    if args.export:
        return Export(build_session(), args.export)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in LOGIN_VARIABLES.items()
        if env_var in os.environ
    }
    staging_tables = {
        entity.staged.name: name
        for entity, name in zip(ENTITIES, args.staging_tables, strict=False)
    }
    return Database(
        build_session(), args.jdbc_url, credentials, DATABASE_TABLES | staging_tables
    )


def _open_store(args: argparse.Namespace) -> Store:
    return Store(build_session(), args.store or args.data_dir)


def _open_staged_store(args: argparse.Namespace) -> Store:
    store = _open_store(args)
    register_staging_if_missing(store, args.data_dir)
    return store


def _build_rules(args: argparse.Namespace) -> Rules:
    with _as_usage_error():
        return Rules(args.account_prefix, args.cutoff, args.currency)


def _build_subscription(args: argparse.Namespace, query_name: str) -> Subscription:
    checkpoint_root = args.progress or f"{args.store or args.data_dir}/progress"
    return Subscription(
        args.data_dir,
        f"{checkpoint_root}/{query_name}",
        args.interval,
        args.max_files_per_batch,
    )


def _build_delivery_config(args: argparse.Namespace) -> DeliveryConfig:
    with _as_usage_error():
        return DeliveryConfig(
            HttpsReceiver(args.url),
            batch_size=args.batch_size,
            whole_backlog=args.whole_backlog,
            delete_after_sync=args.delete_after_sync,
            connections=args.connections,
            currency=args.currency,
        )


@contextmanager
def _as_usage_error() -> Iterator[None]:
    try:
        yield
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_plan_options(plan: Callable, args: argparse.Namespace) -> dict:
    """Parse `--set NAME=VALUE` options into keyword arguments using the plan's type annotations."""
    parameters = inspect.signature(plan).parameters
    parsers = {
        name: _OPTION_PARSERS[p.annotation]
        for name, p in parameters.items()
        if p.annotation in _OPTION_PARSERS
    }
    options = {"rules": _build_rules(args)} if "rules" in parameters else {}
    for setting in args.set:
        name, _, raw_value = setting.partition("=")
        try:
            options[name] = parsers[name](raw_value)
        except (KeyError, ValueError) as error:
            valid_options = ", ".join(parsers) or "nothing"
            raise argparse.ArgumentTypeError(
                f"cannot set {setting!r}; {args.plan} takes {valid_options}"
            ) from error
    return options


def _build_parser() -> argparse.ArgumentParser:
    data, store, rules, stream, delivery, plan = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    data.add_argument(
        "data_dir", help="folder that holds the tables as <table>.parquet"
    )
    store.add_argument(
        "--store", help="where staging is kept (default: the data folder)"
    )
    rules.add_argument(
        "--account-prefix",
        default=DEFAULT_RULES.account_prefix,
        help="start of customer accounts",
    )
    rules.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=DEFAULT_RULES.cutoff,
        help="first day to load",
    )
    rules.add_argument("--currency", default=DEFAULT_RULES.currency)
    stream.add_argument(
        "--progress",
        help="where the stream saves its progress (default: in the store's folder)",
    )
    stream.add_argument(
        "--interval",
        type=float,
        help=f"seconds between batches (for sync: {CYCLE_SECONDS})",
    )
    stream.add_argument("--max-files-per-batch", type=int)
    delivery.add_argument(
        "--url", required=True, help=f"the receiver's address (key: {API_KEY_VARIABLE})"
    )
    delivery.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="rows per request"
    )
    delivery.add_argument(
        "--whole-backlog",
        action="store_true",
        help="post all pending rows, not one batch",
    )
    delivery.add_argument(
        "--delete-after-sync",
        action="store_true",
        help="remove accepted rows from staging",
    )
    delivery.add_argument(
        "--connections", type=int, default=16, help="most requests under way at once"
    )
    plan.add_argument("plan", choices=PLANS, metavar="plan")
    plan.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the plan",
    )
    plan.add_argument(
        "--output", help="new folder for the result (default: print its first rows)"
    )

    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command_name", required=True)

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list_plans)
    add_command("run", _run_plan, plan, data, rules)
    extract_parser = add_command("extract", _extract, data, store, rules)
    source_group = extract_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--jdbc-url", help=f"login: {', '.join(LOGIN_VARIABLES.values())}"
    )
    source_group.add_argument(
        "--export", help="folder into which the accounting system writes its tables"
    )
    extract_parser.add_argument(
        "--backfill",
        action="store_true",
        help="then add the rows that are not staged yet",
    )
    extract_parser.add_argument(
        "--partitions", type=int, default=8, help="connections per table"
    )
    extract_parser.add_argument(
        "--staging-tables",
        nargs=3,
        default=[],
        metavar=("CUSTOMERS", "INVOICES", "DUE_DATES"),
        help="also copy the staging tables that the database has kept so far",
    )
    compare_parser = add_command("compare", _compare, data, store, rules)
    compare_parser.add_argument(
        "--earlier",
        required=True,
        help="data folder that holds the extract before this one",
    )
    compare_parser.add_argument(
        "--feeds", help="data folder whose change feeds are added to"
    )
    add_command("rebuild", _rebuild, data, store, rules)
    add_command("backfill", _backfill, data, store, rules)
    add_command("capture", _capture, data, store, rules, stream)
    deliver_parser = add_command("deliver", _deliver, data, store, delivery)
    deliver_parser.add_argument("--currency", default=DEFAULT_RULES.currency)
    deliver_parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="stamp for accepted rows (default: UTC now)",
    )
    sync_parser = add_command("sync", _sync, data, store, rules, stream, delivery)
    sync_parser.add_argument(
        "--once", action="store_true", help="take one turn and stop"
    )
    bootstrap_parser = add_command(
        "bootstrap", _bootstrap, data, store, rules, delivery
    )
    bootstrap_parser.add_argument(
        "--run-name", default="initial", help="give a new name to start over"
    )
    watch_parser = add_command("watch", _watch, data, store, rules, stream)
    watch_parser.add_argument("--job", required=True, choices=_WATCHES)
    watch_parser.add_argument(
        "--output",
        required=True,
        help="the job's own folder; a store has one writer at a time",
    )
    add_command("show", _show, data).add_argument("table", nargs="?")
    add_command("compact", _compact, data, store)
    add_command("unused", _list_unused_files, data, store).add_argument(
        "--keep-versions", type=int, default=100
    )
    return parser
