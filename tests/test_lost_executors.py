"""Plans that assign row numbers or post rows return the same result after repeated loss of shuffle output."""

from ledgerflow.plans import (
    collecting,
    collecting_sql,
    delivering,
    delivering_sql,
    loading,
    loading_sql,
)
from tests.support.losses import assert_recovers_from_executor_loss

PLANS = {
    loading.upsert_invoices: loading_sql.UPSERT_INVOICES,
    delivering.chunk_backlog: delivering_sql.CHUNK_BACKLOG,
    delivering.deliver_backlog: delivering_sql.DELIVER_BACKLOG,
    collecting.customer_statement: collecting_sql.CUSTOMER_STATEMENT,
}


def test_plans_recover_from_shuffle_output_loss(scattered, data_root):
    assert_recovers_from_executor_loss(scattered, str(data_root / "sf0.01"), PLANS)
