"""Jobs that build all marts or rebuild a single mart."""

import logging
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager, nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.sql import literal, literals, named
from stridelake.models.staging import (
    POSITION_COLUMNS,
    stage_samples,
    stage_samples_for_checks,
)
from stridelake.operators.frames import union_by_name
from stridelake.plans.logbook import MARTS, RAW_TO_STAGING, STAGING_KEYS, Logbook
from stridelake.quality.catalog import ALL_CHECKS, Check, get_mart_checks
from stridelake.quality.suite import (
    ATHLETE_HEALTH,
    SuiteReport,
    athlete_health,
    run_checks,
)
from stridelake.session import map_concurrently, run_concurrently
from stridelake.sources.parquet import ParquetTables
from stridelake.sources.schemas import SHEET_TABLES
from stridelake.sources.scratch import ScratchSpace
from stridelake.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

# The expression summed for each mart to reconcile two builds.
CONTROL_TOTALS = {
    "run_facts": "distance_km",
    "run_split_facts": "distance_m",
    "route_profile": "distance_m",
    "workout_rep_facts": "rep_distance_m",
    "daily_nutrition_facts": "calories",
    "training_load_daily": "acute_7d_km",
    "weekly_summary": "run_km",
    "athlete_calendar": "double(has_run_coverage)",
}

# The models between each raw table and the marts. Their rows for a run depend only on that run's rows in the raw table.
PER_RUN_MODELS = {
    "km_splits": ("km_splits", "split_metrics"),
    "mile_splits": ("mile_splits",),
    "sensor_samples": ("sensor_metrics", "efforts", "distance_buckets"),
}


@contextmanager
def shared_work(
    book: Logbook, quarantine_to: Release | None = None, for_checks: bool = True
) -> Iterator[None]:
    """Validate the raw tables, then materialize the models shared by marts and checks within the block.

    Shared models are written to scratch. Staged samples are cached instead, because caching preserves their
    partitioning by run and saves each downstream model a shuffle of the largest table.
    `for_checks` also records which athlete a duplicate sample is attributed to, which no mart needs.
    """

    def materialize_sample_models() -> None:
        stage_fn = stage_samples_for_checks if for_checks else stage_samples
        book.samples = stage_fn(book.raw["sensor_samples"]).persist()
        book.store(["sensor_metrics", "efforts"])

    def materialize_sheet_models() -> None:
        book.store(name for name in STAGING_KEYS if name != "samples")
        book.store(["usual_speed", "daily_runs", "split_metrics"])

    if isinstance(book.raw, ParquetTables):
        map_concurrently(
            book.spark, book.raw.validate, [*SHEET_TABLES, "athlete_settings"]
        )
    quarantine_tasks = (
        [partial(book.quarantine, table, quarantine_to) for table in POSITION_COLUMNS]
        if quarantine_to
        else []
    )
    try:
        run_concurrently(
            book.spark,
            materialize_sample_models,
            materialize_sheet_models,
            *quarantine_tasks,
        )
        yield
    finally:
        book.samples = book.samples.unpersist().drop("least_athlete_id")


def write_marts(
    book: Logbook, release: Release | None = None, marts: Collection[str] = MARTS
) -> None:
    """Write each mart to a release or to scratch as soon as its dependencies are materialized."""

    def write(*names: str) -> None:
        book.store((name for name in names if name in marts), release)

    def write_rep_marts() -> None:
        book.store(["reps"])
        write("run_facts", "workout_rep_facts")

    def write_calendar_marts() -> None:
        write("athlete_calendar", "daily_nutrition_facts", "training_load_daily")
        write("weekly_summary")

    run_concurrently(
        book.spark,
        write_rep_marts,
        write_calendar_marts,
        lambda: write("route_profile", "run_split_facts"),
    )


def build_marts(
    book: Logbook, warehouse: Warehouse, with_health: bool = True
) -> SuiteReport:
    """Run a full build and publish the quarantine tables, all eight marts and the check results as one release.

    Failed checks are recorded and returned but do not block publishing. Afterwards `book` reads the stored marts.
    `with_health` also evaluates the checks per athlete for the dashboard.
    """
    with built_marts(book, warehouse, with_health) as report:
        return report


@contextmanager
def built_marts(
    book: Logbook, warehouse: Warehouse, with_health: bool = True
) -> Iterator[SuiteReport]:
    """Publish a full build on entry and keep its staged samples cached until the block exits."""
    with ExitStack() as stack:
        with warehouse.release() as release, (
            book.keeping_results() if with_health else nullcontext()
        ):
            stack.enter_context(shared_work(book, quarantine_to=release))
            write_marts(book, release)
            report = run_checks(book)
            report.write(book.spark, release)
            if with_health:
                release.write(ATHLETE_HEALTH, athlete_health(book, report))
        yield report


def build_before_and_after(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    since: datetime,
    earlier: Warehouse,
    later: Warehouse,
) -> None:
    """Publish the marts twice: to `earlier` from the rows synced before `since`, and to `later` from all rows.

    Runs with no splits or samples synced since the cutoff reuse the same `PER_RUN_MODELS` rows in both builds.
    """
    before_cutoff = f"synced_at < TIMESTAMP_NTZ '{since}'"

    def find_changed_runs(table: str) -> DataFrame:
        return scratch.materialize(
            raw[table]
            .filter(f"({before_cutoff}) IS NOT TRUE")
            .select("activity_id")
            .distinct()
        )

    def materialize_dependencies(book: Logbook) -> None:
        with shared_work(book, for_checks=False):
            book.store(["distance_buckets"])

    def publish(book: Logbook, warehouse: Warehouse) -> None:
        with warehouse.release() as release:
            write_marts(book, release)

    with ScratchSpace(spark) as scratch:
        if isinstance(raw, ParquetTables):
            map_concurrently(spark, raw.validate, PER_RUN_MODELS)
        changed_runs = dict(
            zip(
                PER_RUN_MODELS,
                map_concurrently(spark, find_changed_runs, PER_RUN_MODELS),
            )
        )
        earlier_raw = {
            table: raw[table].filter(before_cutoff) for table in SHEET_TABLES
        }
        earlier_raw |= {
            table: earlier_raw[table].join(runs_df, "activity_id", "left_semi")
            for table, runs_df in changed_runs.items()
        }
        earlier_book = Logbook(spark, earlier_raw)
        later_book = Logbook(spark, raw)
        map_concurrently(spark, materialize_dependencies, [earlier_book, later_book])
        for table, names in PER_RUN_MODELS.items():
            for name in names:
                unchanged_df = later_book.model(name).join(
                    changed_runs[table], "activity_id", "left_anti"
                )
                setattr(
                    earlier_book,
                    name,
                    union_by_name([earlier_book.model(name), unchanged_df]),
                )
        run_concurrently(
            spark,
            partial(publish, earlier_book, earlier),
            partial(publish, later_book, later),
        )


def dry_run_build(
    book: Logbook, warehouse: Warehouse, checks: Iterable[Check] = ALL_CHECKS
) -> SuiteReport:
    """Build the marts in scratch and run the checks. Only the build log is published."""
    with warehouse.release() as release, shared_work(book):
        write_marts(book)
        report = run_checks(book, checks)
        report.write(book.spark, release)
    return report


def rebuild_mart(book: Logbook, mart: str, warehouse: Warehouse) -> SuiteReport:
    """Replace one mart and run its checks against the written data. Other marts are left unchanged."""
    with warehouse.release() as release:
        book.store([mart], release)
        return run_checks(book, get_mart_checks(mart))


def stage_tables(book: Logbook, tables: list[str], warehouse: Warehouse) -> None:
    """Publish the staging and quarantine tables for the given raw tables, and log duplicate key counts."""

    def stage(table: str) -> None:
        name = RAW_TO_STAGING[table]
        book.store([name], release)
        if "is_repeated" in book.model(name).columns:
            log.info(
                "%s: %d keys came more than once",
                table,
                book.model(name).filter("is_repeated").count(),
            )

    def quarantine(table: str) -> None:
        log.info(
            "%s: %d rows quarantined", table, book.quarantine(table, release).count()
        )

    with warehouse.release() as release:
        run_concurrently(
            book.spark,
            *(partial(step, table) for step in (stage, quarantine) for table in tables),
        )


def compute_control_totals(book: Logbook) -> DataFrame:
    """Return the row count and control total per mart for every athlete in the calendar, including zeros."""
    totals_df = (
        union_by_name(
            book.model(mart).select(
                "athlete_id", *named(mart=literal(mart), amount=amount_expr)
            )
            for mart, amount_expr in CONTROL_TOTALS.items()
        )
        .groupBy("athlete_id", "mart")
        .agg(*named(row_count="count(*)", control_total="sum(amount)"))
    )
    athletes_df = book.athlete_calendar.select("athlete_id").distinct()
    expected_df = athletes_df.select(
        "*", *named(mart=f"explode(array({literals(MARTS)}))")
    )
    return expected_df.join(totals_df, ["athlete_id", "mart"], "left").fillna(0)
