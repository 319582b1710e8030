"""Compare every exact plan with its reference SQL on realistic, edge-case and empty datasets."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from ledgerflow.model.entities import CUSTOMERS, DUE_DATES, INVOICES
from ledgerflow.operators.keyed import semi_join, anti_join
from ledgerflow.plans import loading_sql
from ledgerflow.plans.catalog import PLANS
from tests.support.awkward import generate_edge_case_tables
from tests.support.plans import find_antipatterns, physical_plan
from tests.support.rows import write_data_folder
from tests.support.sql import assert_same_rows, run_sql

DATASETS = ("realistic", "awkward", "empty")
BACKFILLS = {
    "backfill_customers": (CUSTOMERS, loading_sql.BACKFILLED_CUSTOMER_VALUES),
    "backfill_invoices": (INVOICES, loading_sql.BACKFILLED_INVOICE_VALUES),
    "backfill_due_dates": (DUE_DATES, loading_sql.BACKFILLED_DUE_DATE_VALUES),
}
# The accuracy of these plans is tested separately.
APPROXIMATE_PLANS = (
    "approx_active_customers",
    "approx_heavy_accounts",
    "approx_request_latency",
    "late_payment_model",
    "payment_delay_model",
    "collections_forecast",
    "customer_segments",
)
EXACT_PLANS = [name for name in PLANS if name not in (*BACKFILLS, *APPROXIMATE_PLANS)]


class PlanRuns(NamedTuple):
    folders: dict[str, str]
    results: dict[tuple[str, str], Future]
    physical_plans: list[str]


@pytest.fixture(scope="module")
def runs(request, spark, scattered, data_root, tmp_path_factory) -> PlanRuns:
    """Return the results of the selected cases, run concurrently because small jobs spend most of their time waiting."""
    data_dirs = {
        "realistic": str(data_root / "sf0.01"),
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"),
            generate_edge_case_tables(seed=1),
            files=2,
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty"), {}),
    }
    selected_items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in selected_items
    ]
    physical_plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(df: DataFrame) -> DataFrame:
        if df.sparkSession is scattered:
            physical_plans.append(physical_plan(df))
        return df

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        record_plan(writer._df)
        original_write(writer, path)

    def run_plan(name: str, dataset: str):
        return record_plan(
            PLANS[name](
                scattered if dataset == "awkward" else spark, data_dirs[dataset]
            )
        ).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        return PlanRuns(
            data_dirs,
            {case: pool.submit(run_plan, *case) for case in cases},
            physical_plans,
        )


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_reference_sql(runs, name, dataset):
    reference_sql = getattr(
        importlib.import_module(f"{PLANS[name].__module__}_sql"), name.upper()
    )
    result = runs.results[name, dataset].result()
    assert_same_rows(result, run_sql(runs.folders[dataset], reference_sql))
    assert result.num_rows or dataset == "empty"


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", BACKFILLS)
def test_backfill_matches_reference_sql_and_assigns_consecutive_ids(
    runs, name, dataset
):
    entity, reference_sql = BACKFILLS[name]
    inserted = runs.results[name, dataset].result()
    assert_same_rows(
        inserted.drop_columns("id"), run_sql(runs.folders[dataset], reference_sql)
    )
    first_id = run_sql(
        runs.folders[dataset],
        f"SELECT coalesce(max(id), 0) + 1 FROM {entity.staged.name}",
    )[0][0].as_py()
    assert sorted(inserted["id"].to_pylist()) == list(
        range(first_id, first_id + inserted.num_rows)
    )


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
@pytest.mark.parametrize("name", APPROXIMATE_PLANS)
def test_approximate_plan_returns_no_null_or_non_finite_values(runs, name, dataset):
    result = runs.results[name, dataset].result().to_pandas()
    assert result.notna().all(axis=None)
    assert result.select_dtypes("float").abs().lt(float("inf")).all(axis=None)


def test_physical_plans_have_no_scalability_antipatterns(runs):
    assert {
        antipattern: plan
        for plan in runs.physical_plans
        for antipattern in find_antipatterns(plan)
    } == {}


def test_known_antipatterns_are_detected(scattered):
    df = scattered.range(9).selectExpr("id", "id % 3 AS key")
    assert find_antipatterns(physical_plan(df.join(scattered.range(2)))) == [
        "pairs all rows"
    ]
    assert find_antipatterns(
        physical_plan(df.selectExpr("row_number() OVER (ORDER BY id)"))
    ) == ["window over a whole table"]
    assert find_antipatterns(
        physical_plan(semi_join(anti_join(df, df.limit(1), "key"), df, "key"))
    ) == ["lookup that cannot be split"]
