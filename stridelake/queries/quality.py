"""Data quality checks and audits. Each `check_*` job returns violations, so an empty result means it passed."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stridelake.config import Settings
from stridelake.models.sensors import session_totals
from stridelake.models.splits import union_splits
from stridelake.plans.build import dry_run_build
from stridelake.plans.logbook import Logbook
from stridelake.quality import audits
from stridelake.quality.catalog import INVARIANTS, find_violations
from stridelake.quality.health import summarise_check_health, latest_usable_logs
from stridelake.quality.suite import ReportListener, ignore_report
from stridelake.sources.parquet import ParquetTables
from stridelake.sources.scratch import materialize
from stridelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the exported splits, samples and logged days."""
    return find_violations(Logbook.open(spark, data_dir), "check_repeated_keys")


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with missing distance, days with missing calories, and day types outside the accepted values."""
    return find_violations(Logbook.open(spark, data_dir), "check_required_values")


def check_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find splits and samples with no matching run."""
    return find_violations(Logbook.open(spark, data_dir), "check_orphan_rows")


def check_source_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range run distances, split paces and heart rates."""
    return find_violations(Logbook.open(spark, data_dir), "check_source_ranges")


def check_mart_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range values in the intermediate models and marts."""
    return find_violations(Logbook.open(spark, data_dir), "check_mart_ranges")


def check_goal_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping target validity windows for the same athlete and day type."""
    return find_violations(Logbook.open(spark, data_dir), "check_goal_overlaps")


def check_split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose kilometre splits do not sum to their distance, indicating missing or duplicate export rows."""
    return find_violations(Logbook.open(spark, data_dir), "check_split_totals")


def check_macro_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose calories are inconsistent with their protein, carbs and fat."""
    return find_violations(Logbook.open(spark, data_dir), "check_macro_calories")


def check_sync_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find athletes whose run data is stale relative to their food log."""
    return find_violations(
        Logbook.open(spark, data_dir, settings), "check_sync_freshness"
    )


def run_check_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
    on_report: ReportListener = ignore_report,
) -> DataFrame:
    """Run all checks on the sources and on marts built in scratch storage, publishing only the build log."""
    report = dry_run_build(
        Logbook.open(spark, data_dir, settings), Warehouse(spark, out_dir)
    )
    on_report(report)
    return report.to_frame(spark).drop("execution_time")


def run_invariant_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_report: ReportListener = ignore_report,
) -> DataFrame:
    """Validate the keys of the staging and intermediate models, and referential integrity between the marts."""
    report = dry_run_build(
        Logbook.open(spark, data_dir), Warehouse(spark, out_dir), INVARIANTS
    )
    on_report(report)
    return report.to_frame(spark).drop("execution_time")


def build_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise check passes, warnings and failures in each athlete's latest usable build log."""
    logs = materialize(latest_usable_logs(ParquetTables(spark, data_dir)["build_logs"]))
    if skipped_count := logs.selectExpr("sum(unusable_logs)").first()[0]:
        log.warning("%d build logs are unusable and were skipped", skipped_count)
    return summarise_check_health(logs)


def clean_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column for valid numbers, blanks, formula errors and unparseable values."""
    return audits.profile_numeric_columns(ParquetTables(spark, data_dir))


def pace_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each athlete's pace text is unparseable or inconsistent with time divided by distance."""
    logbook = Logbook.open(spark, data_dir)
    return audits.pace_text_audit(
        union_splits(logbook.readable("km_splits"), logbook.readable("mile_splits"))
    )


def reconcile_sensor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's reported distance with its samples to detect broken uploads and cropped runs."""
    logbook = Logbook.open(spark, data_dir)
    return audits.reconcile_sensor_totals(
        logbook.activities, session_totals(logbook.samples)
    )


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and mismeasured kilometre splits by comparing with adjacent splits and sensor data."""
    logbook = Logbook.open(spark, data_dir)
    return audits.split_drift(
        logbook.readable("km_splits"), logbook.activities, logbook.samples
    )
