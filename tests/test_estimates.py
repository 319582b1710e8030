"""Tests that compare sketch-based estimates with exact results."""

import random

import numpy as np
import pytest

from ledgerflow.model.tables import RESPONSES
from ledgerflow.plans import auditing, collecting
from ledgerflow.plans.common_sql import IS_DUE_DATE
from ledgerflow.reports.estimates import find_heavy_hitter_accounts
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import response, write_data_folder
from tests.support.sql import run_sql


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "realistic":
        return str(data_root / "sf0.1")
    tables = generate_edge_case_tables(seed=2)
    rng = random.Random(2)
    # Add enough requests on a single day to force the quantile sketch to discard values.
    durations = rng.choices(range(10**6), k=30_000)
    tables[RESPONSES] += [
        response(10_000 + n, "invoices", {}, duration_ms=ms)
        for n, ms in enumerate(durations)
    ]
    return write_data_folder(tmp_path_factory.mktemp("awkward"), tables, files=4)


def test_distinct_counts_are_within_five_percent(scattered, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""SELECT period, count(*), count(DISTINCT ct_num), count(DISTINCT ec_piece)
            FROM (SELECT *, unnest([strftime(ec_echeance, '%Y-%m'), strftime(ec_echeance, '%Y'), 'all']) AS period
                  FROM src_entries WHERE {IS_DUE_DATE}) GROUP BY period""",
    )
    result = collecting.approx_active_customers(scattered, data_dir)
    estimates = {period: counts for period, *counts in result.collect()}
    assert estimates == {
        period: [
            row_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
            pytest.approx(invoice_count, rel=0.05, abs=2),
        ]
        for period, row_count, customer_count, invoice_count in (
            row.values() for row in exact_counts.to_pylist()
        )
    }


def test_percentile_rank_error_is_within_half_a_percent(scattered, data_dir):
    from_clause = "FROM api_responses WHERE duration_ms IS NOT NULL"
    daily_durations = run_sql(
        data_dir,
        f"SELECT entity, sent_at::DATE AS day, list(duration_ms) AS ms {from_clause} GROUP BY ALL",
    )
    durations_by_group = {
        (row["entity"], row["day"]): np.array(row["ms"])
        for row in daily_durations.to_pylist()
    }
    for row in auditing.approx_request_latency(scattered, data_dir).collect():
        durations = durations_by_group.pop((row.entity, row.sent_day))
        assert (row.requests, row.max_ms) == (len(durations), durations.max())
        assert row.timeouts == (durations >= 30_000).sum()
        for quantile, estimate in [
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ]:
            assert estimate in durations
            assert (
                (durations < estimate).mean() - 0.005
                <= quantile
                <= (durations <= estimate).mean() + 0.005
            )
    assert not durations_by_group


def assert_finds_heavy_hitters(entries) -> None:
    exact_counts = dict(
        entries.dropna(subset="ct_num").groupBy("ct_num").count().collect()
    )
    total = sum(exact_counts.values())
    heavy_hitters = find_heavy_hitter_accounts(entries).collect()
    reported_keys = {row.ct_num for row in heavy_hitters}
    assert len(reported_keys) == len(heavy_hitters)
    assert {
        key for key, row_count in exact_counts.items() if row_count > 0.002 * total
    } <= reported_keys
    for row in heavy_hitters:
        assert row.total_rows == total
        assert (
            exact_counts[row.ct_num]
            >= 0.001 * total
            >= abs(row.entry_rows - exact_counts[row.ct_num])
        )


def test_finds_heavy_hitter_accounts(scattered, data_dir):
    assert_finds_heavy_hitters(
        scattered.read.parquet(f"{data_dir}/src_entries.parquet")
    )


def test_finds_heavy_hitter_accounts_when_cardinality_exceeds_sketch_capacity(
    scattered,
):
    account_expr = """CASE WHEN id % 495 = 1 THEN 'just heavy' WHEN id % 1010 = 2 THEN 'just light'
                      WHEN id < 1300 THEN 'all in one split' WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END AS ct_num"""
    assert_finds_heavy_hitters(
        scattered.range(600_000, numPartitions=3).selectExpr(account_expr)
    )
