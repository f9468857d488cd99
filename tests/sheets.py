"""Builders for small raw tables. All athletes, runs and meals in the tests are synthetic."""

from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake import Logbook, Settings
from stridelake.sources.schemas import RAW_COLUMNS, SHEET_TABLES, raw_schema

SYNCED_AT = datetime(2026, 6, 1, 12)
LATER_SYNCED_AT = datetime(2026, 7, 2, 12)


def day(offset: int) -> date:
    """Return the date `offset` days after Monday 2 March 2026."""
    return date(2026, 3, 2) + timedelta(offset)


def _row(table: str, cells: dict) -> dict:
    row = {"athlete_id": 1, "synced_at": SYNCED_AT} | cells
    is_string = {name: dtype == "string" for name, dtype in RAW_COLUMNS[table].items()}
    return {
        name: str(value) if is_string[name] and value is not None else value
        for name, value in row.items()
    }


def lap(
    run: int | None,
    on: object = day(0),
    metres: object = 5000,
    seconds: object = 1500,
    **cells,
) -> dict:
    session_fields = {
        "run_date": on,
        "session_distance_m": metres,
        "session_moving_time_s": seconds,
    }
    return _row("run_laps", {"activity_id": run, "lap": 1, **session_fields, **cells})


def split(
    run: int | None,
    number: object,
    metres: object = 1000,
    seconds: object = 300,
    unit="km",
    **cells,
) -> dict:
    split_fields = {unit: number, "distance_m": metres, "elapsed_time_s": seconds}
    return _row(f"{unit}_splits", {"activity_id": run, **split_fields, **cells})


def sample(
    run: int | None,
    second: object,
    metres: object = None,
    speed: object = None,
    hr=None,
    **cells,
) -> dict:
    sensor_fields = {
        "time_s": second,
        "distance_m": metres,
        "velocity_smooth": speed,
        "heartrate": hr,
    }
    return _row("sensor_samples", {"activity_id": run, **sensor_fields, **cells})


def make_run_samples(
    run: int, speed_at: Callable[[int], float], duration_s=1500, step_s=2, **cells
) -> list[dict]:
    """Generate sensor samples for a run that follows a speed profile exactly."""
    samples, distance_m = [], 0.0
    for second in range(0, duration_s, step_s):
        samples.append(sample(run, second, distance_m, speed_at(second), **cells))
        distance_m += step_s * speed_at(second)
    return samples


def three_by_800(second: int) -> float:
    """Return the speed in a 3 x 800 m workout: 5 min easy, 3 x (160 s at 5 m/s + 90 s jog), then easy again."""
    rep, rep_offset_s = divmod(second - 300, 250)
    return (5.0 if rep_offset_s < 160 else 2.0) if rep in range(3) else 3.0


def logged(
    on: object, calories: object = 2000, day_type: str | None = "Rest", **cells
) -> dict:
    return _row(
        "nutrition_dailies",
        {"log_date": on, "calories": calories, "day_type": day_type, **cells},
    )


def goals(targets: dict, day_type: str | None = "Rest", **cells) -> dict:
    pairs = [
        {"heading": heading, "cell": None if cell is None else str(cell)}
        for heading, cell in targets.items()
    ]
    return _row("nutrition_goals", {"day_type": day_type, "targets": pairs, **cells})


def save(
    override_id: int,
    run: int,
    run_type: str | None,
    hint: str | None = None,
    at: datetime = SYNCED_AT,
) -> dict:
    override_fields = {"run_type": run_type, "rep_hint": hint, "saved_at": at}
    return {
        "override_id": override_id,
        "athlete_id": 1,
        "activity_id": run,
        **override_fields,
    }


def tab(
    athlete_id: int, name: str, *sheet_rows: list, first_row: int = 1
) -> list[dict]:
    """Build workbook rows, inferring each cell's type from its Python value."""
    field_by_type = {str: "txt", int: "num", float: "num", datetime: "moment"}
    return [
        {
            "athlete_id": athlete_id,
            "tab": name,
            "row_no": row_number,
            "cells": [
                None if value is None else {field_by_type[type(value)]: value}
                for value in row
            ],
        }
        for row_number, row in enumerate(sheet_rows, first_row)
    ]


def _to_arrow_table(records: Iterable, ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in records],
        schema,
    )


def frame(spark: SparkSession, records: Iterable, ddl: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(records, ddl), StructType.fromDDL(ddl))


def raw_table(
    spark: SparkSession, table: str, records: Iterable[dict] = ()
) -> DataFrame:
    return frame(spark, records, raw_schema(table))


def make_logbook(
    spark: SparkSession, settings: Settings = Settings(), **tables: list[dict]
) -> Logbook:
    """Build a Logbook from the given rows, leaving all other tables empty."""
    return Logbook(
        spark,
        {
            table: raw_table(spark, table, tables.get(table, ()))
            for table in RAW_COLUMNS
        },
        settings,
    )


def write_file(path: Path, table: str, records: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(records, raw_schema(table)), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write raw Parquet tables to `folder` and return its path. Omitted sheet tables are written empty."""
    for table in {*SHEET_TABLES, *tables}:
        write_file(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    records = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(records, key=lambda row: [(value is None, value) for value in row])
