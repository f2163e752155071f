"""Tests for ML models, covering holdout accuracy and data leakage."""

from datetime import date, datetime
from random import Random

import numpy as np
import pytest

from shelfwise.plans.forecasting.lead_times import lead_time_forecast
from shelfwise.plans.forecasting.learned_demand import (
    demand_forecast,
    dormancy_risk,
    get_training_cutoffs,
)
from shelfwise.plans.forecasting.seasons import seasonal_clusters
from shelfwise.specs import build_spec_sql
from tests.support.awkward import make_edge_case_tables
from tests.support.rows import line, order, window
from tests.support.tables import (
    build_demand_pivot,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)


def to_pandas_by_item(df):
    return df.toPandas().set_index("item").sort_index()


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic sales with four seasonal patterns and declining demand for every third item."""
    rng, sales = Random(8), []
    for item_id in range(240):
        base_demand = rng.uniform(2, 40)
        end_month = rng.randrange(14, 44) if item_id % 3 == 0 else 99
        for month_index in range(36):
            year, month = divmod(2021 * 12 + 8 + month_index, 12)
            level = (
                base_demand
                * (6 if month // 3 == item_id % 4 else 1)
                * min((end_month - month_index) / 12, 1)
            )
            if level > 0:
                quantity = round(level * rng.uniform(0.8, 1.2), 1)
                sales.append(
                    line(
                        f"{item_id % 4}/{item_id}",
                        f"{year}-{month + 1:02}-05",
                        quantity,
                    )
                )
    edge_cases = [
        line("0/4", "2023-05-01", quantity) for quantity in (None, np.nan, np.inf, -500)
    ]
    edge_cases += [
        line(None, "2023-05-01", 1),
        line("0/4", None, 1),
        line("", "2024-07-01", 1),
    ]
    folder = tmp_path_factory.mktemp("planted")
    return write_inputs(folder, invoice_history=sales, invoice_recent=edge_cases * 2)


@pytest.fixture(params=["medium_dir", "planted_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_demand_forecast_outperforms_reorder_rule(spark, data_dir, tmp_path):
    demand = build_demand_pivot(data_dir)
    demand = demand[demand.iloc[:, :-3].notna().any(axis=1)].fillna(0)
    history = demand.iloc[:, :-3]
    actual = demand.iloc[:, -3:].sum(axis=1)
    average = np.trunc(history.sum(axis=1).round(6)) / (history > 0).sum(
        axis=1
    ).replace(0, np.inf)

    result = to_pandas_by_item(demand_forecast(spark, data_dir, str(tmp_path)))

    assert list(result.index) == list(demand.index)
    np.testing.assert_allclose(result.actual_qty, actual, atol=1e-9)
    np.testing.assert_array_equal(result.rule_qty, 3 * average.round())
    errors = [
        (result[name] - actual).abs().sum() for name in ("forecast_qty", "rule_qty")
    ]
    assert (result.forecast_qty >= 0).all() and errors[0] <= 0.6 * errors[1]
    scores = spark.read.parquet(f"{tmp_path}/scores/demand_forecast").first()
    assert list(scores) == pytest.approx([len(result), *errors, "linear_regression"])


def test_dormant_items_have_higher_risk_scores(spark, data_dir, tmp_path):
    active = build_demand_pivot(data_dir) > 0
    active = active[active.iloc[:, -12:-6].any(axis=1)]

    result = to_pandas_by_item(dormancy_risk(spark, data_dir, str(tmp_path)))

    assert (
        result.recent_active_months.to_dict()
        == active.iloc[:, -12:-6].sum(axis=1).to_dict()
    )
    assert result.went_dormant.to_dict() == (~active.iloc[:, -6:].any(axis=1)).to_dict()
    risk = result.risk.values
    is_dormant = result.went_dormant.values
    auc = (np.sign(risk[is_dormant, None] - risk[~is_dormant]).mean() + 1) / 2
    assert result.risk.between(0, 1).all() and auc >= 0.8
    scores = spark.read.parquet(f"{tmp_path}/scores/dormancy_risk").first()
    assert scores.area_under_roc == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize(
    ("job", "holdout", "outcome", "prediction"),
    [
        (demand_forecast, datetime(2024, 6, 1), "actual_qty", "forecast_qty"),
        (dormancy_risk, datetime(2024, 3, 1), "went_dormant", "risk"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, holdout, outcome, prediction
):
    tables = make_edge_case_tables(seed=1)
    for name in ("invoice_history", "invoice_recent"):
        tables[name] = [
            row for row in tables[name] if (row["invoice_ts"] or holdout) < holdout
        ]
    with_holdout = to_pandas_by_item(job(spark, awkward_dir))
    without_holdout = to_pandas_by_item(job(spark, write_inputs(tmp_path, **tables)))
    assert not with_holdout[outcome].equals(without_holdout[outcome])
    np.testing.assert_allclose(
        with_holdout[prediction],
        without_holdout[prediction],
        atol=1e-6,
        equal_nan=False,
    )


def test_training_cutoffs_scale_with_period_and_fallback_method_is_reported(
    spark, tmp_path
):
    assert get_training_cutoffs(holdout=60, horizon=3) == list(range(18, 58))
    assert get_training_cutoffs(holdout=6, horizon=3) == [1, 2, 3]
    sales = [line("a", "2024-05-01", 2)]
    data_dir = write_inputs(
        tmp_path, window("2024-05-01", "2024-08-31"), invoice_history=sales
    )
    demand_forecast(spark, data_dir, f"{tmp_path}/out")
    scores = spark.read.parquet(f"{tmp_path}/out/scores/demand_forecast")
    assert scores.first().method == "recent_rate"


@pytest.mark.parametrize("start", ["2024-05-01", "2024-02-01", "2023-01-01"])
def test_models_handle_single_item_with_constant_demand(spark, tmp_path, start):
    sales = [
        line("a", f"{year}-{month:02}-01", 2)
        for year in (2023, 2024)
        for month in range(1, 13)
    ]
    data_dir = write_inputs(
        tmp_path, window(start, "2024-08-31"), invoice_history=sales
    )
    assert collect_sorted_rows(demand_forecast(spark, data_dir)) == [
        ("a", 6, 6, pytest.approx(6))
    ]
    assert all(0 <= row.risk <= 0.5 for row in dormancy_risk(spark, data_dir).collect())
    assert all(
        row.distance == 0 for row in seasonal_clusters(spark, data_dir).collect()
    )


@pytest.mark.parametrize(
    ("folder", "share_left"), [("medium_dir", 0.7), ("awkward_dir", 1.0)]
)
def test_seasonal_clusters_are_compact_and_converged(
    spark, request, tmp_path, folder, share_left
):
    data_dir = request.getfixturevalue(folder)
    demand = build_demand_pivot(data_dir).fillna(0).clip(lower=0)
    demand = demand[(demand > 0).sum(axis=1) >= 12]
    totals = (
        demand.T.groupby([month.month for month in demand.columns]).sum().T.round(6)
    )
    profiles = totals.div(totals.sum(axis=1), axis=0)

    result = to_pandas_by_item(seasonal_clusters(spark, data_dir, str(tmp_path)))

    assert result.peak_month.to_dict() == totals.idxmax(axis=1).to_dict()
    centroids = profiles.groupby(result.cluster).mean()
    distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[range(len(result)), result.cluster]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-12)
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (
        result.distance.sum()
        <= share_left * ((profiles - profiles.mean()) ** 2).values.sum()
    )
    scores = spark.read.parquet(f"{tmp_path}/scores/seasonal_clusters")
    cluster_sizes = dict(scores.select("cluster", "items").collect())
    assert cluster_sizes == result.cluster.value_counts().to_dict()


def test_seasonal_clusters_recover_synthetic_seasons(spark, planted_dir):
    pairs = {
        (row.item[0], row.cluster)
        for row in seasonal_clusters(spark, planted_dir).collect()
    }
    assert len(pairs) == len({cluster for _, cluster in pairs}) == 4


def test_lead_time_forecast_outperforms_mean_baseline(spark, medium_dir):
    orders = (
        run_sql(medium_dir, build_spec_sql("dated_orders"))
        .to_pandas()
        .dropna(subset="lead_days")
    )
    is_training = orders.ordered_on < date(2024, 1, 1)
    scored = orders[
        ~is_training & orders.supplier.isin(orders.supplier[is_training].dropna())
    ]

    result = lead_time_forecast(spark, medium_dir).toPandas()

    assert dict(zip(result.uid, result.lead_days)) == dict(
        zip(scored.uid, scored.lead_days)
    )
    np.testing.assert_allclose(
        result.baseline_days, orders.lead_days[is_training].mean()
    )
    mae = (
        result[["forecast_days", "baseline_days"]]
        .sub(result.lead_days, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_days <= 0.5 * mae.baseline_days


def test_holdout_orders_do_not_leak_into_lead_time_forecasts(spark, tmp_path):
    def make_dated_order(uid, supplier, order_date, promised_date):
        return order(
            uid,
            "P1",
            supplier=supplier,
            comment=order_date,
            promised_date=promised_date,
        )

    purchases = [
        make_dated_order("old", "North", "01/12/23", "2023-12-11"),
        make_dated_order("old, unnamed", None, "01/12/23", "2023-12-11"),
        make_dated_order("old, backwards", "South", "01/12/23", "2023-11-01"),
        make_dated_order("quick", "North", "01/01/24", "2024-01-02"),
        make_dated_order("slow", "North", "01/01/24", "2024-04-10"),
        make_dated_order("unknown supplier", "South", "01/01/24", "2024-01-02"),
        make_dated_order("unnamed", None, "01/01/24", "2024-01-02"),
    ]
    result = lead_time_forecast(
        spark, write_inputs(tmp_path, purchase_orders=purchases)
    )
    assert collect_sorted_rows(result) == [
        ("quick", "North", 1, 10, 10),
        ("slow", "North", 100, 10, 10),
    ]
