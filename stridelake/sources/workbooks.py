"""Convert athletes' workbooks from typed cells to CSV files, and load those files as raw tables.

Header names and column order vary by sheet, so rows are represented as arrays of cells and mapped
to their headers in Spark, which supports any number of layouts.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.cells import identifier, moment_text, number_text
from stridelake.functions.sql import literal, literals, named
from stridelake.operators.ordered import BlockOrder, with_row_number
from stridelake.session import map_concurrently
from stridelake.sources import files
from stridelake.sources.csv import READ_OPTIONS, ROWS_PER_FILE, format_csv_line
from stridelake.sources.named_files import write_named_files
from stridelake.sources.parquet import empty_table
from stridelake.sources.schemas import RAW_COLUMNS, SourceLayoutError
from stridelake.sources.scratch import materialize

# Maps each workbook tab to its raw table.
TAB_TABLES = {
    "Laps": "run_laps",
    "KM Splits": "km_splits",
    "Mile Splits": "mile_splits",
    "Streams": "sensor_samples",
    "Dailies": "nutrition_dailies",
    "Goals Table": "nutrition_goals",
}

# File name suffix for each table in a single-athlete export.
EXPORT_FILES = {
    "run_laps": "laps.csv",
    "km_splits": "km_splits.csv",
    "mile_splits": "mile_splits.csv",
    "sensor_samples": "streams.csv",
    "nutrition_dailies": "dailies.csv",
    "nutrition_goals": "goals.csv",
}

# Maps normalized (snake_case) headers to raw column names where the two differ.
HEADING_ALIASES = {
    "name": "lap_name",
    "time": "time_s",
    "distance": "distance_m",
    "date": "log_date",
    "month": "log_month",
}

# Workbooks have no sync history, so all rows get the same timestamp.
DEFAULT_SYNCED_AT = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

SHEET_KEYS = ["athlete_id", "tab"]


def workbook_to_lines(workbook_df: DataFrame) -> DataFrame:
    """Convert each tab to numbered lines of string `cells`, with the header as line 0.

    Values are not cleaned. Only unnamed helper columns and blank rows are dropped.
    """
    text_expr = f"coalesce(cell.txt, {number_text('cell.num')}, {moment_text('cell.moment')}, '')"
    rows_df = workbook_df.filter(
        f"tab IN ({literals(TAB_TABLES)}) AND row_no >= 1"
    ).select(
        *SHEET_KEYS, "row_no", *named(texts=f"transform(cells, cell -> {text_expr})")
    )
    header_positions = "array_compact(transform(texts, (heading, position) -> IF(heading = '', NULL, position)))"
    layouts_df = rows_df.filter("row_no = 1").select(
        *SHEET_KEYS, *named(kept=header_positions)
    )
    lines_df = (
        rows_df.join(layouts_df, SHEET_KEYS)
        .select(
            *SHEET_KEYS,
            "row_no",
            *named(
                cells="transform(kept, position -> coalesce(get(texts, position), ''))"
            ),
        )
        .filter("exists(cells, cell -> cell != '')")
    )
    numbered_df = with_row_number(
        lines_df, SHEET_KEYS, BlockOrder(("row_no",), block_bits=16), "line_no", start=0
    )
    return numbered_df.selectExpr(*SHEET_KEYS, "int(line_no) AS line_no", "cells")


def write_tab_files(
    df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write `tab=.../athlete_id=.../part-N.csv` files, each starting with its sheet's header.

    Large tabs are split into parts, numbered from 0, so that separate tasks can write them.
    """
    csv_df = df.select(
        *SHEET_KEYS,
        "line_no",
        *named(line=format_csv_line("cells"), part=f"line_no DIV {rows_per_file}"),
    )
    extra_parts_df = csv_df.filter(
        f"part > 0 AND line_no % {rows_per_file} = 0"
    ).select(*SHEET_KEYS, "part")
    extra_headers_df = (
        csv_df.filter("line_no = 0").drop("part").join(extra_parts_df, SHEET_KEYS)
    )
    path_expr = (
        "format_string('tab=%s/athlete_id=%d/part-%d.csv', tab, athlete_id, part)"
    )
    write_named_files(
        csv_df.unionByName(extra_headers_df).select("*", *named(file=path_expr)),
        folder,
        ["line_no"],
    )


def read_sheet_lines(
    spark: SparkSession, path: str, width: int, partition_schema: str = ""
) -> DataFrame:
    """Read the data rows of CSV files with up to `width` columns as `cells` arrays.

    Each row includes its file's `headings` and the raw `columns` they map to. `partition_schema` is
    the DDL for any partition columns encoded in the directory names.
    """
    cell_cols = [f"_{index}" for index in range(width)]
    schema = ", ".join(
        filter(None, [*(f"{name} string" for name in cell_cols), partition_schema])
    )
    lines_df = (
        spark.read.options(**READ_OPTIONS)
        .schema(schema)
        .csv(path)
        .select(
            "*",
            *named(cells=f"array({', '.join(cell_cols)})", file="_metadata.file_path"),
        )
        .drop(*cell_cols)
    )
    # One task reads each file, so the file's lowest ID is its header. Materialize to keep the IDs stable.
    lines_df = materialize(
        lines_df.select("*", *named(line_id="monotonically_increasing_id()"))
    )
    headers_df = lines_df.groupBy("file").agg(
        *named(heading_id="min(line_id)", headings="min_by(cells, line_id)")
    )
    layouts_df = headers_df.select(
        "*", *named(columns=_headings_to_column_names("headings"))
    )
    return (
        lines_df.join(layouts_df, "file")
        .filter("line_id != heading_id")
        .drop("file", "line_id", "heading_id")
    )


def _headings_to_column_names(headers: str) -> str:
    aliases = literals(name for pair in HEADING_ALIASES.items() for name in pair)
    normalized = f"transform({headers}, heading -> replace(lower(heading), ' ', '_'))"
    return f"transform({normalized}, name -> coalesce(try_element_at(map({aliases}), name), name))"


def read_tab_files(
    spark: SparkSession, folder: str, widths: Mapping[str, int]
) -> dict[str, DataFrame]:
    """Read the six raw tables from landed files. `widths` maps each landed tab to its maximum column count."""

    def read_tab(tab: str) -> DataFrame:
        if tab not in widths:
            return empty_table(spark, TAB_TABLES[tab])
        lines_df = read_sheet_lines(
            spark, f"{folder}/tab={tab}", widths[tab], "athlete_id bigint"
        )
        return as_raw_table(lines_df, TAB_TABLES[tab])

    return dict(zip(TAB_TABLES.values(), map_concurrently(spark, read_tab, TAB_TABLES)))


def read_sheet_export(
    spark: SparkSession, folder: str, athlete_id: int = 1
) -> dict[str, DataFrame]:
    """Read the raw tables from a single-athlete export: one CSV file per tab, with the original headers.

    Tables without a file are returned empty, so an export with no sensor samples still builds.
    """
    tables = {table: empty_table(spark, table) for table in RAW_COLUMNS}
    names = files.list_names(spark, folder)
    table_files = [
        (table, name)
        for table, suffix in EXPORT_FILES.items()
        for name in names
        if name.endswith(suffix)
    ]
    if not table_files:
        raise SourceLayoutError(
            f"{folder} holds no file that ends in any of {', '.join(EXPORT_FILES.values())}"
        )
    for table, name in table_files:
        path = f"{folder}/{name}"
        lines_df = read_sheet_lines(
            spark, path, width=len(spark.read.options(**READ_OPTIONS).csv(path).columns)
        )
        athlete_lines_df = lines_df.select(
            "*", *named(athlete_id=f"bigint({athlete_id})")
        )
        tables[table] = tables[table].unionByName(as_raw_table(athlete_lines_df, table))
    return tables


def as_raw_table(lines_df: DataFrame, table: str) -> DataFrame:
    """Map cells to a raw table's columns by header. Duplicate headers use the first match; missing columns are null."""

    def get_cell_expr(column: str) -> str:
        return f"get(cells, int(array_position(columns, {literal(column)})) - 1)"

    overrides = {
        "athlete_id": "athlete_id",
        "activity_id": identifier(get_cell_expr("activity_id")),
        "targets": """filter(
            zip_with(headings, cells, (heading, cell) -> struct(heading, cell)),
            (target, position) -> columns[position] != 'day_type')""",
        "synced_at": DEFAULT_SYNCED_AT,
    }
    exprs = {
        column: overrides.get(column) or get_cell_expr(column)
        for column in RAW_COLUMNS[table]
    }
    return lines_df.select(*named(**exprs))
