"""Validate approximate aggregates against exact results and ML models against holdout data."""

import random
from datetime import timedelta

import numpy as np
import pytest

from stridelake.analysis.population import PERCENTILES
from stridelake.learning import heart_rate
from stridelake.learning.forecast import forecast_weekly_km
from stridelake.learning.linear import LinearModel
from stridelake.queries import analysis, learning
from stridelake.sources.warehouse import Warehouse
from tests.compare import run_reference_sql
from tests.sheets import (
    day,
    lap,
    make_logbook,
    make_run_samples,
    rows,
    sample,
    split,
    three_by_800,
    write_tables,
)


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, odd_tables, large) -> str:
    return large if request.param == "large" else odd_tables


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    samples = run_reference_sql("stage_samples", data_dir).to_pandas()
    exact = {}
    for athlete_id, group in samples.groupby("athlete_id"):
        exact[athlete_id, "speed"] = group.speed_m_s[group.speed_m_s > 1]
        exact[athlete_id, "heart_rate"] = group.heart_rate_bpm[
            group.heart_rate_bpm.between(40, 220)
        ]
    result = analysis.approx_sensor_percentiles(spark, data_dir).collect()

    assert {(r.athlete_id, r.measure): r.samples for r in result} == {
        key: len(v) for key, v in exact.items() if len(v)
    }
    for row in result:
        values = exact[row.athlete_id, row.measure].to_numpy()
        for name, quantile in PERCENTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.005) * len(values) - 1


def test_pace_percentile_rank_is_within_one_percent(spark, data_dir):
    runs = (
        run_reference_sql("valid_runs", data_dir).to_pandas().query("moving_time_s > 0")
    )
    result = (
        analysis.approx_pace_standing(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(runs, on="activity_id")
    )

    assert len(result) == len(runs)
    assert np.allclose(
        result.pace_s_per_km, 1000 * result.moving_time_s / result.distance_m
    )
    assert list(result.month_start) == [
        run_date.replace(day=1) for run_date in result.run_date
    ]
    bands = np.array(["short", "medium", "long"])[
        np.digitize(result.distance_m, [5000, 10_000])
    ]
    assert (result.distance_band == bands).all()
    peers = result.groupby(["month_start", "distance_band"]).pace_s_per_km
    size = peers.transform("size")
    assert result.faster_share.between(
        (peers.rank("min") - 1) / size - 0.01, peers.rank("max") / size + 0.01
    ).all()


def test_active_athlete_counts_are_within_five_percent(spark, data_dir):
    runs = run_reference_sql("valid_runs", data_dir).to_pandas()
    result = rows(analysis.approx_active_athletes(spark, data_dir))

    min_date = runs.run_date.min()
    max_date = runs.run_date.max()
    assert [row[0] for row in result] == [
        min_date + timedelta(n) for n in range((max_date - min_date).days + 1)
    ]
    for run_date, run_count, *estimates in result:
        assert run_count == (runs.run_date == run_date).sum()
        for window_days, estimate in zip((7, 28), estimates):
            exact = runs.athlete_id[
                runs.run_date.between(run_date - timedelta(window_days - 1), run_date)
            ].nunique()
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_clusters_are_compact_and_centroids_are_stored(spark, large, tmp_path):
    result = (
        learning.cluster_run_types(spark, large, str(tmp_path)).toArrow().to_pandas()
    )
    points = result[["z_distance", "z_pace", "z_variability"]].to_numpy()
    centroids = np.array(
        [points[result.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert np.allclose(points.mean(axis=0), 0) and np.allclose(points.std(axis=0), 1)
    assert (squared_distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), result.cluster_id].sum()
        <= 0.5 * (points**2).sum()
    )
    stored_centroids = np.array(
        rows(Warehouse(spark, str(tmp_path)).table("run_type_centres"))
    )
    assert np.allclose(stored_centroids[:, 1:], centroids, atol=0.05)


def test_heart_rate_imputation_beats_mean_baseline_on_holdout(spark, large):
    result = learning.impute_heart_rate(spark, large).toArrow().to_pandas()
    holdout = result[result.is_holdout]
    baseline_mae = (
        (holdout.observed_hr - result.observed_hr[~result.is_holdout].mean())
        .abs()
        .mean()
    )

    assert holdout.activity_id.nunique() == holdout.athlete_id.nunique() >= 30
    assert result.predicted_hr.between(40, 220).all()
    assert (
        holdout.observed_hr - holdout.predicted_hr
    ).abs().mean() <= 0.75 * baseline_mae


def test_holdout_heart_rate_does_not_leak_into_model(spark):
    def fit_and_predict(holdout_hr):
        heart_rates = {1: 150, 2: holdout_hr, 3: 255, 4: 130}
        logbook = make_logbook(
            spark,
            run_laps=[
                lap(n, day(n), athlete_id=1 + n // 4, session_avg_hr=hr)
                for n, hr in heart_rates.items()
            ],
            sensor_samples=[
                row
                for run, hr in heart_rates.items()
                for row in make_run_samples(run, three_by_800, 400, hr=hr)
            ],
        )
        with heart_rate.prepare_examples(logbook.samples, logbook.runs) as examples:
            predictions_df = heart_rate.predict_heart_rate(
                examples, heart_rate.fit_heart_rate(examples)
            )
        return rows(
            predictions_df.selectExpr(
                "activity_id", "is_holdout", "elapsed_s", "round(predicted_hr, 6)"
            )
        )

    baseline = fit_and_predict(90)
    assert {run for run, is_holdout, *_ in baseline if is_holdout} == {2}
    assert fit_and_predict(200) == baseline


def test_classifier_meets_accuracy_threshold_on_temporal_holdout(
    spark, large, tmp_path
):
    runs = run_reference_sql("valid_runs", large).to_pandas()
    result = (
        learning.classify_workouts(spark, large, str(tmp_path))
        .toArrow()
        .to_pandas()
        .merge(runs, on="activity_id")
    )
    labelled = result.dropna(subset="chosen_type").sort_values(
        ["run_date", "activity_id"]
    )
    holdout = result[result.is_holdout]

    assert (
        set(holdout.activity_id) == set(labelled.activity_id.tail(len(labelled) // 4))
        and len(holdout) >= 100
    )
    assert result.workout_score.between(0, 1).all()
    assert (holdout.predicted == holdout.chosen_type).mean() >= 0.8
    assert LinearModel.from_frame(
        Warehouse(spark, str(tmp_path)).table("workout_model")
    ).weights


def test_forecast_beats_previous_week_baseline(spark, large):
    result = learning.forecast_weekly_km(spark, large).toArrow().to_pandas()
    load = run_reference_sql("load_feed", large).to_pylist()
    weeks = {
        (row["athlete_id"], row["date_day"] + timedelta(1)): row
        for row in load
        if row["date_day"].weekday() == 6
    }

    assert set(zip(result.athlete_id, result.week_start)) == {
        key for key, row in weeks.items() if row["seq"] >= 28
    }
    for column, offset_days in (("last_week_km", 0), ("actual_km", 7)):
        keys = zip(result.athlete_id, result.week_start + timedelta(offset_days))
        expected = [weeks.get(key, {}).get("acute_7d_km", np.nan) for key in keys]
        assert np.allclose(result[column], expected, equal_nan=True)
    assert (result.predicted_km >= 0).all() and result.actual_km.count() >= 500
    baseline_mae = (result.last_week_km - result.actual_km).abs().mean()
    assert (result.predicted_km - result.actual_km).abs().mean() <= 0.97 * baseline_mae


def test_future_runs_do_not_leak_into_forecast(spark):
    def compute_forecasts(future_seed):
        past_rng = random.Random(0)
        future_rng = random.Random(future_seed)
        laps = [
            lap(
                1000 * athlete_id + n,
                day(n),
                rng.randrange(2000, 20_000),
                athlete_id=athlete_id,
            )
            for athlete_id in range(8)
            for n in range(140)
            if (rng := past_rng if n < 70 else future_rng).random() < 0.3
        ]
        forecast_df = forecast_weekly_km(
            make_logbook(spark, run_laps=laps).training_load_daily
        )
        return rows(
            forecast_df.where(forecast_df.week_start <= day(70)),
            "athlete_id",
            "week_start",
            "predicted_km",
        )

    baseline = compute_forecasts(1)
    assert len(baseline) > 30 and compute_forecasts(2) == baseline


def test_models_handle_insufficient_training_data(spark, tmp_path):
    samples = [sample(1, 0, speed=3), sample(2, 0)]
    splits = [split(1, 1), split(1, 2)]
    raw_dir = write_tables(
        tmp_path, run_laps=[lap(1), lap(2)], sensor_samples=samples, km_splits=splits
    )
    assert rows(learning.cluster_run_types(spark, raw_dir)) == [(1, 0, 0, 0, 0)]
    assert rows(learning.impute_heart_rate(spark, raw_dir), "predicted_hr") == [
        (heart_rate.STEADY_HR,)
    ]
    assert (
        rows(learning.classify_workouts(spark, raw_dir), "is_holdout", "predicted")
        == [(False, "normal")] * 2
    )
    assert rows(learning.forecast_weekly_km(spark, raw_dir)) == []
