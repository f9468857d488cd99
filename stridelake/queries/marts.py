"""Jobs that rebuild a single mart. Each overwrites its mart, runs the quality checks and returns the mart.

Failed checks do not block publishing. They are logged and reported to the `on_report` callback.
"""

from pyspark.sql import DataFrame, SparkSession

from stridelake.config import Settings
from stridelake.plans.build import rebuild_mart
from stridelake.plans.logbook import Logbook
from stridelake.quality.suite import ReportListener, ignore_report
from stridelake.sources.warehouse import Warehouse


def _rebuild_and_read_mart(
    logbook: Logbook, mart: str, out_dir: str | None, on_report: ReportListener
) -> DataFrame:
    on_report(rebuild_mart(logbook, mart, Warehouse(logbook.spark, out_dir)))
    return logbook.model(mart)


def run_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
    on_report: ReportListener = ignore_report,
) -> DataFrame:
    """Build the run mart: totals, pace, heart-rate zones, pacing and workout label for each run."""
    return _rebuild_and_read_mart(
        Logbook.open(spark, data_dir, settings), "run_facts", out_dir, on_report
    )


def run_split_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_report: ReportListener = ignore_report,
) -> DataFrame:
    """Build the split mart: kilometre and mile splits of valid runs, with partial final splits flagged."""
    return _rebuild_and_read_mart(
        Logbook.open(spark, data_dir), "run_split_facts", out_dir, on_report
    )


def route_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_report: ReportListener = ignore_report,
) -> DataFrame:
    """Build the route mart: pace, altitude and heart rate per 100 m segment of each valid recorded run."""
    return _rebuild_and_read_mart(
        Logbook.open(spark, data_dir), "route_profile", out_dir, on_report
    )


def workout_rep_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
    on_report: ReportListener = ignore_report,
) -> DataFrame:
    """Build the rep mart: each detected rep compared with the session's other reps of the same distance."""
    return _rebuild_and_read_mart(
        Logbook.open(spark, data_dir, settings), "workout_rep_facts", out_dir, on_report
    )


def daily_nutrition_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_report: ReportListener = ignore_report,
) -> DataFrame:
    """Build the nutrition mart: daily intake versus targets, with rolling averages and the day's running volume."""
    return _rebuild_and_read_mart(
        Logbook.open(spark, data_dir), "daily_nutrition_facts", out_dir, on_report
    )


def training_load_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_report: ReportListener = ignore_report,
) -> DataFrame:
    """Build the load mart: daily distance, 7-day and 28-day load, and their ratio, which reveals mileage spikes."""
    return _rebuild_and_read_mart(
        Logbook.open(spark, data_dir), "training_load_daily", out_dir, on_report
    )


def weekly_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_report: ReportListener = ignore_report,
) -> DataFrame:
    """Build the weekly mart: running volume and nutrition adherence per athlete and week."""
    return _rebuild_and_read_mart(
        Logbook.open(spark, data_dir), "weekly_summary", out_dir, on_report
    )


def athlete_calendar(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_report: ReportListener = ignore_report,
) -> DataFrame:
    """Build the calendar mart: a date spine per athlete that distinguishes missing run data from rest days."""
    return _rebuild_and_read_mart(
        Logbook.open(spark, data_dir), "athlete_calendar", out_dir, on_report
    )
