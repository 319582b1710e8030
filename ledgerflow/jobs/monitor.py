"""Run one sync cycle and report the outcome of every change from the service's own request log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from ledgerflow.jobs.deliver import DeliveryConfig, run_cycle
from ledgerflow.jobs.merge import merge
from ledgerflow.jobs.state import register_log_if_missing, save_report
from ledgerflow.model.entities import DEFAULT_RULES, Rules
from ledgerflow.model.tables import REQUEST_LOG
from ledgerflow.reports.timeliness import change_outcomes
from ledgerflow.sources.data_folder import read_feeds
from ledgerflow.sources.store import Store


def sync_and_monitor(
    store: Store,
    data_dir: str,
    delivery: DeliveryConfig,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
) -> DataFrame:
    """Merge the feeds in `data_dir`, deliver, and return the outcome of each customer or invoice change.

    The store's request log extends the one in `data_dir`. Outcomes are saved to the `change_outcomes`
    table, and changes not yet accepted by the receiver to `unaccepted_changes`.
    """
    feeds = read_feeds(store.spark, data_dir)
    register_log_if_missing(store, data_dir)
    merge(store, feeds, rules)
    run_cycle(store, delivery, now)
    with store.transaction() as tx:
        outcomes_df = save_report(
            tx, "change_outcomes", change_outcomes(feeds, tx.read(REQUEST_LOG), rules)
        )
        save_report(tx, "unaccepted_changes", outcomes_df.filter(isnull("accepted_at")))
        return outcomes_df
