"""Queries for the dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.config import Settings
from stridelake.plans.logbook import Logbook
from stridelake.serving import feeds, hints, overrides, periods
from stridelake.sources.scratch import materialize


def dataset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's available date range, with the dates of their latest run and food log."""
    return Logbook.open(spark, data_dir).bounds.drop("first_run")


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for the training-load chart."""
    return feeds.load_feed(Logbook.open(spark, data_dir).training_load_daily)


def nutrition_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for the chart of calories and protein against their goals."""
    return feeds.nutrition_feed(Logbook.open(spark, data_dir).daily_nutrition_facts)


def run_feed(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the ordered list of runs for the runs table and the pace chart."""
    book = Logbook.open(spark, data_dir, settings)
    return feeds.run_feed(book.run_facts, book.activities)


def run_detail_feed(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each run's splits, reps and route as ordered arrays for the run explorer."""
    book = Logbook.open(spark, data_dir, settings)
    return feeds.run_detail_feed(
        book.run_split_facts, book.workout_rep_facts, book.route_profile
    )


def delta_encoded_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples of each athlete's recent runs as delta-encoded integer arrays."""
    book = Logbook.open(spark, data_dir)
    recent_runs = materialize(feeds.recent_runs(book.runs))
    return feeds.delta_encode_streams(book.samples_of(recent_runs), recent_runs)


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly totals using each athlete's configured date range, week start and distance unit."""
    book = Logbook.open(spark, data_dir)
    return periods.period_rollup(
        book.day_ledger,
        periods.resolve_periods(book.bounds, book.raw["athlete_settings"]),
    )


def apply_run_overrides(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Apply athletes' run-type overrides: hide reps on runs marked normal and detect them on runs marked as workouts."""
    book = Logbook.open(spark, data_dir, settings)
    return overrides.apply_run_overrides(
        book.smoothed_speed,
        book.runs,
        book.usual_speed,
        book.raw["run_overrides"],
        settings.reps,
    )


def reps_from_hint(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the best-fitting reps for each run with a user-entered hint, such as '4 x 800'."""
    book = Logbook.open(spark, data_dir, settings)
    current_hints = materialize(
        hints.current_hints(book.raw["run_overrides"], book.raw["rep_hints"])
    )
    return hints.reps_from_hint(
        book.samples_of(current_hints), book.runs, current_hints, settings.reps
    )
