"""Analytical queries for trends, personal records and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.analysis import fueling, heart, mileage, population, progress
from stridelake.config import Settings
from stridelake.models import load, nutrition, weekly
from stridelake.plans.logbook import Logbook


def weekly_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run count, distance, longest run and pace for each week an athlete ran, using only lap data."""
    return weekly.weekly_running(Logbook.open(spark, data_dir).daily_runs)


def weekly_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean intake and goal hit rates for each week an athlete logged, using only nutrition data."""
    return weekly.weekly_nutrition(
        nutrition.add_goal_adherence(Logbook.open(spark, data_dir).daily_with_goals)
    )


def load_ramp_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an athlete increased their mileage too quickly."""
    return mileage.load_ramp_episodes(Logbook.open(spark, data_dir).training_load_daily)


def weighted_training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acute and chronic load as exponentially weighted moving averages over each athlete's full history."""
    return load.weighted_training_load(Logbook.open(spark, data_dir).daily_volume)


def run_gap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past gaps between runs where food logging continued, which may be import outages rather than rest."""
    book = Logbook.open(spark, data_dir)
    return mileage.run_gap_history(book.daily_runs, book.dailies)


def duplicate_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs uploaded under multiple ids, which would be double-counted in training load."""
    return mileage.find_duplicate_uploads(Logbook.open(spark, data_dir).runs)


def weekly_hr_zones(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute weekly time in heart-rate zones, based on each athlete's maximum heart rate."""
    book = Logbook.open(spark, data_dir)
    return heart.weekly_hr_zones(
        book.samples, book.runs, book.raw["athlete_settings"], settings.hr_max
    )


def decoupling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's monthly aerobic decoupling as a measure of fitness."""
    book = Logbook.open(spark, data_dir)
    return heart.decoupling_trend(book.sensor_metrics, book.runs)


def best_efforts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest 400 m, kilometre, mile and 5 km within each recorded run, and flag personal records."""
    book = Logbook.open(spark, data_dir)
    return progress.compute_best_efforts(book.samples, book.runs)


def workout_progress(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compare each interval session with the athlete's previous session at the same rep distance."""
    return progress.workout_progress(
        Logbook.open(spark, data_dir, settings).workout_rep_facts
    )


def goal_window_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adherence to each version of an athlete's goals over its validity window."""
    book = Logbook.open(spark, data_dir)
    return fueling.goal_window_adherence(book.goal_history, book.daily_with_goals)


def weekly_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and cumulative calorie surplus or deficit, along with running distance."""
    book = Logbook.open(spark, data_dir)
    return fueling.weekly_energy_balance(book.dailies, book.daily_runs)


def day_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged days whose day type, which determines their goals, does not match the recorded runs."""
    book = Logbook.open(spark, data_dir)
    return fueling.day_type_mismatches(book.dailies, book.daily_volume)


def fueling_vs_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each athlete runs faster than their baseline after a higher-carbohydrate day."""
    book = Logbook.open(spark, data_dir)
    return fueling.fueling_vs_speed(book.usual_speed, book.dailies)


def approx_sensor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed and heart-rate percentiles per athlete, for calibrating paces and zones."""
    return population.compute_sensor_percentiles(Logbook.open(spark, data_dir).samples)


def approx_pace_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's pace percentile rank among all runs of similar distance in the same month."""
    return population.compute_pace_percentile_ranks(Logbook.open(spark, data_dir).runs)


def approx_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, the number of distinct athletes who ran in the trailing 7 and 28 days."""
    return population.estimate_active_athletes(Logbook.open(spark, data_dir).runs)
