"""Ingestion of new athletes' workbooks: land the typed cells as raw CSV, then build the marts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stridelake.config import Settings
from stridelake.functions.sql import named
from stridelake.plans.build import shared_work, write_marts
from stridelake.plans.logbook import MARTS, Logbook, write_model
from stridelake.session import map_concurrently, run_concurrently
from stridelake.sources.scratch import materialize
from stridelake.sources.warehouse import Release, Warehouse
from stridelake.sources.workbooks import (
    workbook_to_lines,
    read_tab_files,
    write_tab_files,
)

log = logging.getLogger(__name__)

LANDED_FILES = "landed"


@dataclass(frozen=True)
class LandingResult:
    """The landed lines, with the data row count and maximum column count for each tab."""

    lines: DataFrame
    rows_per_tab: dict[str, int]
    widths: dict[str, int]


def _write_landing_files(workbook_df: DataFrame, release: Release) -> LandingResult:
    lines_df = materialize(workbook_to_lines(workbook_df))
    stats_df = lines_df.groupBy("tab").agg(
        *named(rows="count_if(line_no > 0)", width="max(size(cells))")
    )
    folder = release.path(LANDED_FILES)
    _, tab_stats = run_concurrently(
        lines_df.sparkSession,
        lambda: write_tab_files(lines_df, folder),
        stats_df.collect,
    )
    rows_per_tab = {row.tab: row.rows for row in sorted(tab_stats)}
    log.info("Rows landed per tab: %s", rows_per_tab)
    return LandingResult(
        lines_df, rows_per_tab, {row.tab: row.width for row in tab_stats}
    )


def land_workbooks(workbook_df: DataFrame, warehouse: Warehouse) -> LandingResult:
    """Publish the workbooks as CSV files, replacing the previous ones. `landed.json` in the root points to them."""
    with warehouse.release() as release:
        landing = _write_landing_files(workbook_df, release)
    warehouse.point_to(LANDED_FILES)
    return landing


def onboard_workbooks(
    workbook_df: DataFrame, warehouse: Warehouse, settings: Settings = Settings()
) -> Logbook:
    """Land the workbooks, build the incoming athletes' marts from those files only, and publish both in one release.

    Marts are upserted by athlete: existing athletes keep their rows unless they appear in the workbooks. The returned
    Logbook covers only the incoming athletes.
    """
    spark = workbook_df.sparkSession
    existing_marts = [mart for mart in MARTS if warehouse.find(mart)]

    def upsert_mart(mart: str) -> None:
        retained_df = warehouse.table(mart).join(
            landing.lines.filter("line_no = 0"), "athlete_id", "left_anti"
        )
        write_model(release, mart, book.model(mart).unionByName(retained_df))

    with warehouse.release() as release:
        landing = _write_landing_files(workbook_df, release)
        book = Logbook(
            spark,
            read_tab_files(spark, release.path(LANDED_FILES), landing.widths),
            settings,
        )
        with shared_work(book):
            write_marts(book, release, set(MARTS) - set(existing_marts))
            book.store(existing_marts)
        map_concurrently(spark, upsert_mart, existing_marts)
    warehouse.point_to(LANDED_FILES)
    return book
