"""Tests that evaluate the models against simple baselines on held-out data and check for target leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, when

from ledgerflow.forecasting.cash import forecast_collections
from ledgerflow.forecasting.delay import predict_delays
from ledgerflow.forecasting.lateness import score_lateness
from ledgerflow.forecasting.segments import segment_customers
from ledgerflow.model.tables import STAGED_CUSTOMERS, STAGED_DUE_DATES, STAGED_INVOICES
from ledgerflow.plans import collecting
from ledgerflow.plans.common_sql import CURRENT_ROWS
from ledgerflow.sources.data_folder import read_tables
from tests.support.rows import due_date, make_df, invoice, values
from tests.support.sql import run_sql

NEW_YEAR = date(2025, 1, 1)
FORECAST_DAY = date(2025, 6, 2)
PERIODS = {
    "train_before": NEW_YEAR,
    "score_from": date(2025, 2, 1),
    "score_until": date(2025, 7, 31),
}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def facts(data_dir) -> pd.DataFrame:
    query = f"""
        WITH {CURRENT_ROWS}
        SELECT *, date_regle - due_date AS days, (status_regle = 1 AND days <= 30) IS NOT TRUE AS late,
               EXISTS (FROM stg_invoices WHERE sage_id = invoice_sage_id AND invoice_date < '{FORECAST_DAY}') AS billed
        FROM current_due_dates"""
    return (
        run_sql(data_dir, query)
        .to_pandas(date_as_object=False)
        .set_index("sage_ecriture_id")
        .sort_index()
    )


def to_indexed_pandas(df, index_col: str = "sage_ecriture_id") -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(index_col).sort_index()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_lateness_auc_beats_customer_late_rate_baseline(spark, data_dir, facts):
    result = to_indexed_pandas(collecting.late_payment_model(spark, data_dir))
    training = facts[facts.due_date < "2025-01-01"]
    holdout = facts[facts.due_date.between("2025-02-01", "2025-07-31")]
    late_rates = training.groupby("customer_sage_id").late.mean()
    baseline = holdout.customer_sage_id.map(late_rates).fillna(training.late.mean())

    assert result.is_late.equals(holdout.late)
    assert result.late_probability.between(0, 1).all()
    assert result.late_probability.mean() == pytest.approx(
        holdout.late.mean(), abs=0.05
    )
    assert roc_auc(holdout.late, result.late_probability) > roc_auc(
        holdout.late, baseline
    )


def test_delay_mae_beats_customer_median_baseline(spark, data_dir, facts):
    result = to_indexed_pandas(collecting.payment_delay_model(spark, data_dir))
    settled = facts[(facts.status_regle == 1) & facts.days.between(-365, 365)]
    training = settled[settled.date_regle < "2025-01-01"]
    holdout = settled[settled.date_regle >= "2025-01-01"]
    medians = training.groupby("customer_sage_id").days.median()
    baseline = holdout.customer_sage_id.map(medians).fillna(training.days.median())

    assert result.days_late.to_dict() == holdout.days.to_dict()
    assert (result.predicted_days - holdout.days).abs().mean() < (
        baseline - holdout.days
    ).abs().mean()


def test_forecast_has_lower_error_than_schedule_baseline(spark, data_dir, facts):
    result = to_indexed_pandas(
        collecting.collections_forecast(spark, data_dir), "week_start"
    )
    start = pd.Timestamp(FORECAST_DAY)
    open_items = facts[facts.billed & ~(facts.date_regle < start)]

    def sum_by_week(date_col: str, amount_col: str) -> list:
        return [
            open_items[amount_col][
                (open_items[date_col] - start).dt.days // 7 == week
            ].sum()
            for week in range(12)
        ]

    assert list(result.index) == list(pd.date_range(start, periods=12, freq="7D").date)
    assert list(result.scheduled) == sum_by_week("due_date", "amount")
    assert list(result.actual) == sum_by_week("date_regle", "montant_regle")
    result = result.astype(float)
    assert (result.forecast - result.actual).abs().sum() <= 0.8 * (
        result.scheduled - result.actual
    ).abs().sum()


def test_segments_are_compact_and_ordered_by_billed_amount(spark, data_dir, facts):
    result = to_indexed_pandas(
        collecting.customer_segments(spark, data_dir), "customer_sage_id"
    )
    by_customer = facts[(facts.amount > 0) & (facts.due_date < "2025-08-01")].groupby(
        "customer_sage_id"
    )
    assert result["items"].to_dict() == by_customer.size().to_dict()
    assert result.billed.to_dict() == by_customer.amount.sum().to_dict()
    assert result.late_items.to_dict() == by_customer.late.sum().to_dict()

    item_counts = result["items"]
    features = np.c_[
        np.log1p(result.billed.astype(float)),
        np.log1p(item_counts),
        result.late_items / item_counts,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), result.segment].sum()
        <= 0.5 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert centroids[0, 0] < centroids[2, 0] < centroids[4, 0]


class TestBlindness:
    """Check for target leakage: changing held-out outcomes must not change a model's predictions."""

    @pytest.fixture
    def tables(self, spark, data_root):
        return read_tables(
            spark,
            str(data_root / "sf0.001"),
            STAGED_CUSTOMERS,
            STAGED_INVOICES,
            STAGED_DUE_DATES,
        )

    @staticmethod
    def paid_later(due_dates, is_holdout, days: int):
        overrides = {
            "date_regle": date_add("date_regle", days),
            "montant_regle": col("amount") * 2,
        }
        updated_columns = {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
        return due_dates.withColumns(updated_columns)

    def test_lateness(self, tables):
        customers, _, due_dates = tables
        perturbed = self.paid_later(due_dates, col("due_date") >= NEW_YEAR, 90)
        before, after = (
            to_indexed_pandas(score_lateness(customers, df, **PERIODS))
            for df in (due_dates, perturbed)
        )
        assert not before.is_late.equals(after.is_late)
        assert list(after.late_probability) == pytest.approx(
            list(before.late_probability)
        )

    def test_delay(self, tables):
        customers, _, due_dates = tables
        perturbed = self.paid_later(due_dates, col("date_regle") >= NEW_YEAR, 9)
        before = to_indexed_pandas(
            predict_delays(customers, due_dates, train_before=NEW_YEAR)
        )
        after = to_indexed_pandas(
            predict_delays(customers, perturbed, train_before=NEW_YEAR)
        )
        assert after.predicted_days.equals(before.predicted_days[after.index])

    def test_cash(self, tables):
        customers, invoices, due_dates = tables
        perturbed = self.paid_later(due_dates, col("date_regle") >= FORECAST_DAY, 20)
        before, after = (
            to_indexed_pandas(
                forecast_collections(customers, invoices, df, start=FORECAST_DAY),
                "week_start",
            )
            for df in (due_dates, perturbed)
        )
        assert not before.actual.equals(after.actual)
        assert list(after.forecast) == pytest.approx(list(before.forecast))


@pytest.mark.parametrize("age", [200, -30])
def test_forecast_covers_receivables_of_any_age_with_matching_payment_history(
    spark, age
):
    def weeks_ago(weeks: int) -> date:
        return FORECAST_DAY - timedelta(weeks=weeks)

    invoices = [
        invoice(1, "F1", invoice_date=weeks_ago(290)),
        invoice(2, "F2", invoice_date=weeks_ago(age + 40)),
    ]
    paid_item = due_date(
        1,
        "F1",
        due_date=weeks_ago(250),
        date_regle=weeks_ago(250 - age),
        montant_regle=100,
    )
    due_dates = make_df(
        spark, STAGED_DUE_DATES, paid_item, due_date(2, "F2", due_date=weeks_ago(age))
    )
    tables = (
        make_df(spark, STAGED_CUSTOMERS),
        make_df(spark, STAGED_INVOICES, *invoices),
        due_dates,
    )
    forecast = values(forecast_collections(*tables, start=FORECAST_DAY), "forecast")
    assert min(forecast) > 0 and sum(forecast) < 100


def test_lateness_handles_single_class_training_data(spark):
    due_dates = make_df(
        spark,
        STAGED_DUE_DATES,
        due_date(1, "F1"),
        due_date(2, "F2", due_date=date(2025, 3, 1)),
    )
    predictions = score_lateness(make_df(spark, STAGED_CUSTOMERS), due_dates, **PERIODS)
    assert values(predictions, "sage_ecriture_id", "late_probability") == [
        (2, pytest.approx(2 / 3))
    ]


def test_identical_customers_share_one_segment(spark):
    due_dates = make_df(
        spark,
        STAGED_DUE_DATES,
        *(due_date(n, "F1", customer_sage_id=f"411{n}") for n in range(3)),
    )
    assert values(segment_customers(due_dates, due_before=NEW_YEAR), "segment") == [
        0,
        0,
        0,
    ]
