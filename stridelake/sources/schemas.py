"""Raw table schemas. Spreadsheet cells are ingested as strings and cast in staging."""

from collections.abc import Iterable

from stridelake.functions.sql import quoted


class SourceLayoutError(ValueError):
    """Raised when a raw table has a missing column or a column of the wrong type."""


def _text(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


_ATHLETE_COLUMNS = {"athlete_id": "bigint"}
_RUN_COLUMNS = {**_ATHLETE_COLUMNS, "activity_id": "bigint", "activity_name": "string"}
_SYNC_COLUMNS = {"synced_at": "timestamp_ntz"}

# Run-level columns, denormalized onto each lap and split.
_SESSION_COLUMNS = _text(
    "run_date session_distance_m session_moving_time_s session_elapsed_time_s session_elev_gain_m "
    "session_avg_hr session_max_hr"
)


def _splits(unit: str) -> dict[str, str]:
    split_columns = _text(
        f"{unit} distance_m elapsed_time_s pace pace_min_{unit} grade_adj_pace avg_hr avg_grade_pct "
        "elev_gain_m elev_loss_m"
    )
    return {**_RUN_COLUMNS, **_SESSION_COLUMNS, **split_columns, **_SYNC_COLUMNS}


# Column names and types of each raw table, in export order.
RAW_COLUMNS: dict[str, dict[str, str]] = {
    "run_laps": {
        **_RUN_COLUMNS,
        **_SESSION_COLUMNS,
        **_text(
            "lap lap_name elapsed_time_s moving_time_s distance_m avg_speed_ms max_speed_ms avg_heartrate "
            "max_heartrate avg_cadence avg_watts total_elevation_gain_m"
        ),
        **_SYNC_COLUMNS,
    },
    "km_splits": _splits("km"),
    "mile_splits": _splits("mile"),
    "sensor_samples": {
        **_RUN_COLUMNS,
        **_text("time_s distance_m heartrate altitude velocity_smooth cadence watts"),
        **_SYNC_COLUMNS,
    },
    "nutrition_dailies": {
        **_ATHLETE_COLUMNS,
        **_text(
            "log_date log_month lookback day_type protein_goal carbs_goal fat_goal calories_goal "
            "protein_3da_goal carbs_3da_goal fat_3da_goal calories_3da_goal protein carbs fat calories "
            "protein_3da carbs_3da fat_3da calories_3da maintenance_calories maintenance_calories_3da "
            "today_calories today_protein today_carbs today_fat"
        ),
        **_SYNC_COLUMNS,
    },
    "nutrition_goals": {
        **_ATHLETE_COLUMNS,
        "day_type": "string",
        "targets": "array<struct<heading:string,cell:string>>",
        **_SYNC_COLUMNS,
    },
    "run_overrides": {
        "override_id": "bigint",
        **_ATHLETE_COLUMNS,
        "activity_id": "bigint",
        **_text("run_type rep_hint"),
        "saved_at": "timestamp_ntz",
    },
    "rep_hints": {
        "hint_id": "bigint",
        **_ATHLETE_COLUMNS,
        "activity_id": "bigint",
        "rep_hint": "string",
        "saved_at": "timestamp_ntz",
    },
    "athlete_settings": {
        **_ATHLETE_COLUMNS,
        "hr_max": "int",
        "freshness_warn_days": "int",
        **_text("distance_unit week_starts_on range_preset"),
        "range_from": "date",
        "range_to": "date",
    },
    "workbook_rows": {
        **_ATHLETE_COLUMNS,
        "tab": "string",
        "row_no": "int",
        "cells": "array<struct<txt:string,num:double,moment:timestamp_ntz>>",
    },
    "build_logs": {
        "build_id": "bigint",
        **_ATHLETE_COLUMNS,
        "finished_at": "timestamp_ntz",
        "body": "string",
    },
}

# Tables sourced from an athlete's spreadsheet. These are the only inputs the marts require.
SHEET_TABLES = (
    "run_laps",
    "km_splits",
    "mile_splits",
    "sensor_samples",
    "nutrition_dailies",
    "nutrition_goals",
)


def raw_schema(table: str, columns: Iterable[str] | None = None) -> str:
    """Return a raw table's schema as DDL, optionally for the given `columns`. Undeclared columns are strings."""
    types = RAW_COLUMNS[table]
    return ", ".join(
        f"{quoted(name)} {types.get(name, 'string')}" for name in columns or types
    )


def text_columns(table: str) -> list[str]:
    """Return the names of a raw table's string columns."""
    return [name for name, dtype in RAW_COLUMNS[table].items() if dtype == "string"]


def require_columns(table: str, actual_columns: Iterable[str], location: str) -> None:
    """Raise if any declared column of the raw table is missing from the `actual_columns` at `location`."""
    present = set(actual_columns)
    missing = [name for name in RAW_COLUMNS[table] if name not in present]
    if missing:
        raise SourceLayoutError(
            f"{table} at {location} lacks the columns {', '.join(missing)}"
        )
