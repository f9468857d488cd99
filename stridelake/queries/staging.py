"""Staging jobs that convert raw spreadsheet exports to typed tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.sql import literal, named
from stridelake.models.staging import (
    POSITION_COLUMNS,
    SAMPLE_COLUMNS,
    SPLIT_COLUMNS,
    with_int_seconds,
)
from stridelake.operators.frames import union_by_name
from stridelake.plans.build import stage_tables
from stridelake.plans.logbook import Logbook
from stridelake.quality.violations import format_rejected_rows
from stridelake.session import map_concurrently
from stridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def stage_activities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the lap export as one typed row per run, quarantining laps with a missing ID or date."""
    logbook = Logbook.open(spark, data_dir)
    stage_tables(logbook, ["run_laps"], Warehouse(spark, out_dir))
    return logbook.activities


def stage_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast and deduplicate kilometre and mile splits, keeping the latest version of each and recomputing pace."""
    logbook = Logbook.open(spark, data_dir)
    stage_tables(logbook, ["km_splits", "mile_splits"], Warehouse(spark, out_dir))
    return logbook.splits.selectExpr(*SPLIT_COLUMNS)


def stage_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast and deduplicate sensor samples, keeping the latest version per run and second."""
    logbook = Logbook.open(spark, data_dir)
    stage_tables(logbook, ["sensor_samples"], Warehouse(spark, out_dir))
    return with_int_seconds(logbook.samples).selectExpr(*SAMPLE_COLUMNS)


def stage_dailies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned food log, with one typed row per athlete and day."""
    return Logbook.open(spark, data_dir).dailies


def goal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide targets sheet to one row per athlete, day type and validity window."""
    return Logbook.open(spark, data_dir).goal_history


def daily_with_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged day to the targets effective on that date, warning if any day matches multiple windows."""
    logbook = Logbook.open(spark, data_dir)
    logbook.store(["daily_with_goals"])
    if ambiguous_count := logbook.daily_with_goals.filter(
        "matching_windows > 1"
    ).count():
        log.warning(
            "%d logged days fall in more than one target window; the latest start was used",
            ambiguous_count,
        )
    return logbook.daily_with_goals.drop("matching_windows")


def rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows with an unparseable ID, date or position, and return them with the rejection reason."""
    logbook = Logbook.open(spark, data_dir)

    def quarantine(table: str) -> DataFrame:
        return format_rejected_rows(logbook.quarantine(table, release), table).select(
            *named(subject=literal(table)), "*"
        )

    with Warehouse(spark, out_dir).release() as release:
        return union_by_name(map_concurrently(spark, quarantine, POSITION_COLUMNS))
