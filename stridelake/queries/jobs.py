"""Multi-step jobs that land, load, build, publish and export data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stridelake.config import Settings
from stridelake.models.staging import POSITION_COLUMNS
from stridelake.plans import onboarding
from stridelake.plans.build import (
    build_marts,
    build_before_and_after,
    built_marts,
    compute_control_totals,
    shared_work,
    write_marts,
)
from stridelake.plans.diff import diff_builds
from stridelake.plans.export import (
    EXPORTED_MARTS,
    audit_export,
    export_dashboard,
    summarise_export,
)
from stridelake.plans.gate import publish_with_quality_gate
from stridelake.plans.logbook import Logbook
from stridelake.quality.audits import profile_text_columns
from stridelake.quality.suite import ATHLETE_HEALTH, ReportListener, ignore_report
from stridelake.session import map_concurrently
from stridelake.sources.csv import read_raw_folders, write_csv
from stridelake.sources.parquet import ParquetTables
from stridelake.sources.scratch import scratch_folder
from stridelake.sources.warehouse import Warehouse


def land_workbook_tabs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land each athlete's workbook as raw CSV files without cleaning, and return the landed lines."""
    return onboarding.land_workbooks(
        ParquetTables(spark, data_dir)["workbook_rows"], Warehouse(spark, out_dir)
    ).lines


def read_raw_csv_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the flat raw tables as folders of gzipped CSV, load them back as text and return their control totals."""
    raw = ParquetTables(spark, data_dir)
    with Warehouse(spark, out_dir).release() as release:
        csv_dir = release.path("raw_csv")
        map_concurrently(
            spark,
            lambda table: write_csv(raw[table], f"{csv_dir}/{table}", compressed=True),
            POSITION_COLUMNS,
        )
    return profile_text_columns(read_raw_folders(spark, csv_dir, POSITION_COLUMNS))


def build_all_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
    on_report: ReportListener = ignore_report,
) -> DataFrame:
    """Build, validate and publish the eight marts, and return their control totals per athlete."""
    book = Logbook.open(spark, data_dir, settings)
    on_report(build_marts(book, Warehouse(spark, out_dir), with_health=False))
    book.create_views()
    return compute_control_totals(book)


def gated_mart_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish each athlete's marts unless an upstream source fails an error-level check."""
    return publish_with_quality_gate(
        Logbook.open(spark, data_dir, settings), Warehouse(spark, out_dir)
    )


def export_dashboard_payload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label: str = "personal",
) -> DataFrame:
    """Build the marts, export the dashboard JSON and return control totals read back from the export."""
    book = Logbook.open(spark, data_dir)
    with shared_work(book):
        write_marts(book, marts=EXPORTED_MARTS)
        export_dir = export_dashboard(book, Warehouse(spark, out_dir), label)
    return audit_export(spark, export_dir)


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label: str = "personal",
    settings: Settings = Settings(),
    on_report: ReportListener = ignore_report,
) -> DataFrame:
    """Build and validate the marts, then export the dashboard with this build's health summary and run overrides."""
    book = Logbook.open(spark, data_dir, settings)
    warehouse = Warehouse(spark, out_dir)
    with built_marts(book, warehouse) as report:
        on_report(report)
        export_dir = export_dashboard(
            book,
            warehouse,
            label,
            warehouse.table(ATHLETE_HEALTH),
            book.raw["run_overrides"],
        )
    return summarise_export(spark, export_dir)


def diff_mart_builds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = datetime(2026, 7, 1),
) -> DataFrame:
    """Report the mart inserts, deletes and updates caused by rows synced from `since` onwards."""
    raw = ParquetTables(spark, data_dir)
    builds_dir = out_dir or scratch_folder(spark, "builds")
    earlier_warehouse = Warehouse(spark, f"{builds_dir}/earlier")
    later_warehouse = Warehouse(spark, f"{builds_dir}/later")
    build_before_and_after(spark, raw, since, earlier_warehouse, later_warehouse)
    return diff_builds(earlier_warehouse, later_warehouse)


def onboard_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Ingest new athletes' workbooks as raw CSV, build the eight marts and return the weekly summary."""
    workbook_rows = ParquetTables(spark, data_dir)["workbook_rows"]
    return onboarding.onboard_workbooks(
        workbook_rows, Warehouse(spark, out_dir), settings
    ).weekly_summary
