"""Test ML model accuracy on held-out bookings and behaviour with little or no training data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kickstand import Store, jobs, open_tables
from kickstand.plans.models.pipelines import load_model
from tests.awkward import generate_edge_case_tables
from tests.building import booking, write_source
from tests.comparing import rows


@pytest.fixture(scope="module")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def bookings(sample) -> pd.DataFrame:
    return pd.read_parquet(f"{sample}/fact_rental.parquet")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize(
    "job, least_area",
    [(jobs.lost_booking_model, 0.70), (jobs.incident_risk_model, 0.64)],
)
def test_risk_scores_meet_min_auc_and_are_calibrated(
    spark, sample, out_dir, job, least_area
):
    scored = job(spark, sample, out_dir).toArrow().drop_null().to_pandas()
    labels = scored.iloc[:, 1]
    scores = scored.iloc[:, 2]
    assert area_under_curve(labels, scores) >= least_area
    assert abs(scores.mean() - labels.mean()) <= 0.03
    assert load_model(Store(spark, out_dir)).stages


def test_rate_model_halves_mae_of_mean_baseline(spark, sample, bookings):
    train = bookings.query("booking_date_key < 20250101 and daily_rate > 0")
    scored = jobs.daily_rate_model(spark, sample).toArrow().to_pandas().astype(float)
    mae = (scored.daily_rate - scored.predicted_rate).abs().mean()
    assert mae <= (scored.daily_rate - float(train.daily_rate.mean())).abs().mean() / 2


@pytest.mark.parametrize(
    "job, is_scored",
    [
        (jobs.lost_booking_model, lambda row: True),
        (jobs.incident_risk_model, lambda row: row["status"] == "completed"),
        (jobs.daily_rate_model, lambda row: row["daily_rate"] > 0),
    ],
)
def test_holdout_bookings_are_scored_even_with_unmatched_keys(
    spark, tmp_path, job, is_scored
):
    tables = generate_edge_case_tables(seed=3)
    tables["dim_motorcycle"][0] |= {"engine_cc": -5, "model_year": 32000}
    holdout = [
        row for row in tables["fact_rental"] if row["booking_date_key"] >= 20240301
    ]
    scored = rows(job(spark, write_source(tmp_path, **tables), cutoff=20240301))
    assert sorted(r[0] for r in scored) == sorted(
        r["rental_id"] for r in holdout if is_scored(r)
    )
    assert all(0 <= score < 1000 for _, _, score in scored)


@pytest.mark.parametrize(
    "job, earlier, expected",
    [
        (
            jobs.lost_booking_model,
            [booking(1, status="no_show"), booking(2, status="active")],
            1,
        ),
        (jobs.lost_booking_model, [], 0),
        (jobs.incident_risk_model, [booking(1)], 0),
        (jobs.daily_rate_model, [booking(1, daily_rate=30)], pytest.approx(30)),
        (jobs.daily_rate_model, [], None),
    ],
)
def test_prediction_is_constant_for_empty_or_single_label_training_data(
    spark, tmp_path, job, earlier, expected
):
    source = write_source(
        tmp_path, fact_rental=[*earlier, booking(9, booking_date_key=20250101)]
    )
    assert [(row[0], row[2]) for row in rows(job(spark, source))] == [(9, expected)]


def test_forecast_outperforms_flat_baseline(spark, sample, bookings):
    forecast = jobs.demand_forecast(spark, sample).toArrow().to_pandas()
    months = bookings.pickup_date_key // 100
    has_history = bookings.branch_pickup_id.isin(
        bookings.branch_pickup_id[months < 202501]
    )
    assert len(forecast) == 12 * bookings.branch_pickup_id[has_history].nunique()
    assert (
        forecast.actual_bookings.sum()
        == (has_history & months.between(202501, 202512)).sum()
    )
    assert forecast.baseline_bookings.sum() == pytest.approx(
        months.between(202401, 202412).sum()
    )

    error = (forecast.forecast_bookings - forecast.actual_bookings).abs().sum()
    assert (
        error
        <= 0.8 * (forecast.baseline_bookings - forecast.actual_bookings).abs().sum()
    )


def test_forecast_has_no_future_data_leakage(spark, sample):
    fact_df = open_tables(spark, sample)["fact_rental"]
    history_df = fact_df.where(F.col("pickup_date_key") < 20250101)
    columns = ["branch_pickup_id", "pickup_month", "forecast_bookings"]
    with_future, without_future = (
        sorted(rows(jobs.demand_forecast(spark, {"fact_rental": df}), *columns))
        for df in (fact_df, history_df)
    )
    np.testing.assert_allclose(with_future, without_future)


def test_forecast_extrapolates_yearly_doubling(spark, tmp_path):
    keys = [
        year * 10000 + month * 100 + 1
        for year, pickups in [(2022, 1), (2023, 2), (2024, 4)]
        for month in [*range(1, 13)] * pickups
    ]
    fact_rows = [booking(n, pickup_date_key=key) for n, key in enumerate(keys)]
    forecast_df = jobs.demand_forecast(
        spark, write_source(tmp_path, fact_rental=fact_rows)
    )
    assert rows(forecast_df, "forecast_bookings") == [(pytest.approx(8),)] * 12


def test_forecast_covers_branches_with_only_stale_or_invalid_dates(spark, tmp_path):
    keys = [20190501, 20241399, -7]
    fact_rows = [
        booking(n, branch_pickup_id=n, pickup_date_key=key)
        for n, key in enumerate(keys)
    ]
    forecast = rows(
        jobs.demand_forecast(spark, write_source(tmp_path, fact_rental=fact_rows))
    )
    assert len(forecast) == 36
    assert all(row[2:4] == (0, 0) and 0 <= row[4] < 2 for row in forecast)


def test_customer_clusters_are_compact_and_converged(spark, sample, bookings, out_dir):
    customers = jobs.customer_clusters(spark, sample, out_dir).toArrow().to_pandas()
    customers = customers.set_index("customer_id").sort_index()

    completed = bookings[bookings.status == "completed"].groupby("customer_id")
    latest_dates = pd.to_datetime(completed.booking_date_key.max().astype(str))
    assert (
        customers.recency_days.to_dict()
        == (latest_dates.max() - latest_dates).dt.days.to_dict()
    )
    assert customers.bookings.to_dict() == completed.size().to_dict()
    assert customers.total_spent_eur.to_dict() == completed.total_amount.sum().to_dict()

    logs = np.log1p(customers.drop(columns="segment").astype(float).to_numpy())
    points = (logs - logs.mean(axis=0)) / logs.std(axis=0)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()
    saved_centroids = load_model(Store(spark, out_dir)).stages[-1].clusterCenters()
    np.testing.assert_allclose(saved_centroids, centroids, atol=0.1)


@pytest.mark.parametrize("count", [0, 1, 7])
def test_identical_customers_share_a_segment(spark, tmp_path, count):
    source = write_source(
        tmp_path, fact_rental=[booking(n, customer_id=n) for n in range(count)]
    )
    assert rows(jobs.customer_clusters(spark, source), "segment") == [(0,)] * count
