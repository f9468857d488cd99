"""Jobs that train, persist and apply the machine learning models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stridelake.learning import endurance, forecast, heart_rate, run_types, workouts
from stridelake.plans.logbook import Logbook
from stridelake.serving.overrides import get_latest_overrides
from stridelake.session import run_concurrently
from stridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def fit_endurance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each athlete's slowdown over distance and predict their times at training effort."""
    return endurance.fit_endurance_curve(Logbook.open(spark, data_dir).activities)


def cluster_run_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster runs into five types by distance, pace and pace variability, writing centroids to `run_type_centres`."""
    logbook = Logbook.open(spark, data_dir)
    features = run_types.build_run_features(logbook.runs, logbook.split_metrics)
    centroids = run_types.fit_centroids(features)
    with Warehouse(spark, out_dir).release() as release:
        release.write("run_type_centres", run_types.centroids_to_df(spark, centroids))
    return run_types.assign_clusters(features, centroids)


def impute_heart_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict heart rate for every sample, and persist the predictions and the fitted model."""
    logbook = Logbook.open(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    with heart_rate.prepare_examples(
        logbook.samples, logbook.runs
    ) as examples, warehouse.release() as release:
        model = heart_rate.fit_heart_rate(examples)
        predictions, *_ = run_concurrently(
            spark,
            lambda: release.write(
                "heart_rate_estimates", heart_rate.predict_heart_rate(examples, model)
            ),
            lambda: release.write("heart_rate_model", model.shared.to_frame(spark)),
            lambda: release.write("heart_rate_offsets", model.offsets),
        )
    error = heart_rate.compute_holdout_error(predictions, model)
    log.info(
        "Heart-rate estimates on held-out runs, in beats per minute: %s", error.asDict()
    )
    return predictions


def classify_workouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each recorded run as workout or non-workout, and write the model to `workout_model`."""
    logbook = Logbook.open(spark, data_dir)
    examples = workouts.build_labelled_runs(
        logbook.samples,
        logbook.runs,
        get_latest_overrides(logbook.raw["run_overrides"]),
    )
    model = workouts.fit_workout_model(examples)
    with Warehouse(spark, out_dir).release() as release:
        release.write("workout_model", model.to_frame(spark))
    predictions = workouts.classify_workouts(examples, model)
    log.info(
        "Workout classifier on held-out runs: %s",
        workouts.compute_holdout_accuracy(predictions).asDict(),
    )
    return predictions


def forecast_weekly_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each athlete's distance for the next week, to give early warning of a spike in training load."""
    forecasts = forecast.forecast_weekly_km(
        Logbook.open(spark, data_dir).training_load_daily
    )
    log.info(
        "Weekly forecasts against repeating last week, in km: %s",
        forecast.evaluate_forecasts(forecasts).asDict(),
    )
    return forecasts
