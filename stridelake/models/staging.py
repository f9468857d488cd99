"""Parse raw sheet text into typed rows and deduplicate them by key.

Each table is staged in two steps: `readable_*` parses every row with a valid key, and `latest_*`
selects one version per key. Deduplication is idempotent and unaffected by row order or repeated
rows, so the incremental and streaming jobs can reuse it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from stridelake.functions.cells import number, pace_seconds, sheet_date, whole_number
from stridelake.functions.sql import literal, named, ascending_nulls_last
from stridelake.functions.units import pace
from stridelake.operators.dedupe import first_per_group, first_per_step
from stridelake.operators.skew import max_hot_key_count

# Mappings from each staged measure to its source column in the sheet.
RUN_MEASURES = {
    "distance_m": "session_distance_m",
    "moving_time_s": "session_moving_time_s",
    "elapsed_time_s": "session_elapsed_time_s",
    "elev_gain_m": "session_elev_gain_m",
    "avg_hr": "session_avg_hr",
    "max_hr": "session_max_hr",
}
SPLIT_MEASURES = {
    name: name
    for name in (
        "distance_m",
        "elapsed_time_s",
        "avg_hr",
        "avg_grade_pct",
        "elev_gain_m",
        "elev_loss_m",
    )
}
SAMPLE_MEASURES = {
    "distance_m": "distance_m",
    "heart_rate_bpm": "heartrate",
    "altitude_m": "altitude",
    "speed_m_s": "velocity_smooth",
}
DAILY_MEASURES = {
    "protein_g": "protein",
    "carbs_g": "carbs",
    "fat_g": "fat",
    "calories": "calories",
    "maintenance_calories": "maintenance_calories",
}

ACTIVITY_COLUMNS = (
    "athlete_id",
    "activity_id",
    "activity_name",
    "run_date",
    *RUN_MEASURES,
    "is_manual_entry",
)
SPLIT_COLUMNS = (
    "athlete_id",
    "activity_id",
    "split_unit",
    "split_number",
    "distance_m",
    "elapsed_time_s",
    "pace_s_per_unit",
    "grade_adj_pace_s_per_unit",
    "avg_hr",
    "avg_grade_pct",
    "elev_gain_m",
    "elev_loss_m",
)
SAMPLE_COLUMNS = ("athlete_id", "activity_id", "elapsed_s", *SAMPLE_MEASURES)
DAILY_COLUMNS = ("athlete_id", "log_date", "day_type", *DAILY_MEASURES)

# Raw source table for each split unit.
SPLIT_TABLES = {"km": "km_splits", "mi": "mile_splits"}

# Lap name that marks a manually entered run.
MANUAL_ENTRY = "Manual entry"

# Skew threshold. This is over two days of samples, so a run that exceeds it is heavily duplicated.
MAX_RUN_ROWS = 200_000


@dataclass(frozen=True)
class PositionColumn:
    """The raw column holding a row's date, elapsed time or split number. Rows without a valid value are rejected."""

    cell: str
    reader: Callable[[str], str]
    reason: str

    @property
    def value(self) -> str:
        """SQL expression that parses the column."""
        return self.reader(self.cell)


POSITION_COLUMNS = {
    "run_laps": PositionColumn("run_date", sheet_date, "bad_date"),
    "km_splits": PositionColumn("km", whole_number, "bad_number"),
    "mile_splits": PositionColumn("mile", whole_number, "bad_number"),
    "sensor_samples": PositionColumn("time_s", whole_number, "bad_number"),
    "nutrition_dailies": PositionColumn("log_date", sheet_date, "bad_date"),
}


def _numeric_exprs(measures: dict[str, str]) -> dict[str, str]:
    return {name: number(source_col) for name, source_col in measures.items()}


def _latest_first(*tie_breakers: str) -> list[str]:
    return ["synced_at DESC", *ascending_nulls_last(*tie_breakers)]


_SAMPLE_ORDER = _latest_first("athlete_id", *SAMPLE_MEASURES)


def get_rejected_rows(raw: DataFrame, table: str) -> DataFrame:
    """Return the full raw rows that staging rejects, with a `reason`. Invalid measures never cause rejection."""
    position = POSITION_COLUMNS[table]
    missing_activity_id = (
        "activity_id IS NULL" if "activity_id" in raw.columns else "false"
    )
    reason = f"IF({missing_activity_id}, 'no_activity_id', {literal(position.reason)})"
    return raw.filter(f"{missing_activity_id} OR {position.value} IS NULL").select(
        "*", *named(reason=reason)
    )


def readable_laps(raw: DataFrame) -> DataFrame:
    """Parse laps that have an activity ID and a valid date. The measures are session-level, not lap-level."""
    parsed_cols = named(
        run_date=POSITION_COLUMNS["run_laps"].value,
        **_numeric_exprs(RUN_MEASURES),
        is_manual_entry=f"lap_name <=> {literal(MANUAL_ENTRY)}",
        lap=number("lap"),
    )
    return raw.select(
        "athlete_id", "activity_id", "activity_name", *parsed_cols, "synced_at"
    ).filter("activity_id IS NOT NULL AND run_date IS NOT NULL")


def latest_laps(laps: DataFrame) -> DataFrame:
    """Return the latest version of each run's lowest-numbered lap."""
    order_by = [*ascending_nulls_last("lap"), *_latest_first(*ACTIVITY_COLUMNS)]
    return first_per_group(laps, ["activity_id"], order_by)


def stage_activities(raw: DataFrame) -> DataFrame:
    """Parse and deduplicate laps to one row per run."""
    return latest_laps(readable_laps(raw)).selectExpr(*ACTIVITY_COLUMNS)


def readable_splits(raw: DataFrame, unit: str) -> DataFrame:
    """Parse the splits for one unit. Pace is recomputed because the sheet's value goes stale after edits."""
    parsed_cols = named(
        split_unit=literal(unit),
        split_number=POSITION_COLUMNS[SPLIT_TABLES[unit]].value,
        **_numeric_exprs(SPLIT_MEASURES),
        grade_adj_pace_s_per_unit=pace_seconds("grade_adj_pace"),
        sheet_pace_s_per_unit=pace_seconds("pace"),
    )
    return (
        raw.select("athlete_id", "activity_id", *parsed_cols, "synced_at")
        .filter("activity_id IS NOT NULL AND split_number IS NOT NULL")
        .select("*", *named(pace_s_per_unit=pace("elapsed_time_s", "distance_m", unit)))
    )


def latest_splits(splits: DataFrame, flooded: bool = True) -> DataFrame:
    """Return the latest version of each split for one unit. If `flooded`, prune duplicates first to limit skew."""
    order_by = _latest_first(*SPLIT_COLUMNS)
    candidates = (
        first_per_group(splits, ["activity_id", "split_number"], order_by, rows=2)
        if flooded
        else splits
    )
    return first_per_step(candidates, ["activity_id"], "split_number", order_by)


def stage_splits(raw: DataFrame, unit: str) -> DataFrame:
    """Parse and deduplicate to one row per run and split. `is_repeated` flags splits that had duplicates."""
    return latest_splits(readable_splits(raw, unit), has_oversized_run(raw)).selectExpr(
        *SPLIT_COLUMNS, "is_repeated"
    )


def parse_samples(raw: DataFrame) -> DataFrame:
    """Parse samples with an activity ID, keeping implausible values. An invalid time gives a null `elapsed_s`."""
    # Seconds fit in an int, but a bigint prevents overflow in gaps and window bounds.
    parsed_cols = named(
        elapsed_s=f"bigint({POSITION_COLUMNS['sensor_samples'].value})",
        **_numeric_exprs(SAMPLE_MEASURES),
    )
    return raw.filter("activity_id IS NOT NULL").select(
        "athlete_id", "activity_id", *parsed_cols, "synced_at"
    )


def readable_samples(raw: DataFrame) -> DataFrame:
    """Parse samples and drop those with a null `elapsed_s`."""
    return parse_samples(raw).filter("elapsed_s IS NOT NULL")


def has_oversized_run(samples: DataFrame, max_run_rows: int = MAX_RUN_ROWS) -> bool:
    """Check whether any run has too many samples or splits (raw or parsed) for one task. Reads only `activity_id`."""
    return (
        max_hot_key_count(
            samples.filter("activity_id IS NOT NULL"), ["activity_id"], max_run_rows
        )
        > 0
    )


def latest_samples(samples: DataFrame, flooded: bool) -> DataFrame:
    """Return the latest sample for each run and second.

    This is by far the largest table, so it is partitioned by run, letting every per-run model reuse the shuffle.
    If a run is too large for one task (`flooded`), duplicates are pruned and rows are partitioned by run and second.
    """
    if not flooded:
        return first_per_step(samples, ["activity_id"], "elapsed_s", _SAMPLE_ORDER)
    keys = ["activity_id", "elapsed_s"]
    return first_per_step(
        first_per_group(samples, keys, _SAMPLE_ORDER, rows=2),
        keys,
        "elapsed_s",
        _SAMPLE_ORDER,
    )


def stage_samples(raw: DataFrame, max_run_rows: int = MAX_RUN_ROWS) -> DataFrame:
    """Parse and deduplicate to one row per run and second, including `synced_at` and `is_repeated`."""
    return latest_samples(parse_samples(raw), has_oversized_run(raw, max_run_rows))


def stage_samples_for_checks(raw: DataFrame) -> DataFrame:
    """Stage samples with `least_athlete_id`, the minimum athlete ID per run and second, used to attribute duplicates.

    The column is omitted if any run is oversized, because pruning its duplicates could drop that ID.
    """
    parsed_samples = parse_samples(raw)
    if has_oversized_run(raw):
        return latest_samples(parsed_samples, flooded=True)
    return first_per_step(
        parsed_samples,
        ["activity_id"],
        "elapsed_s",
        _SAMPLE_ORDER,
        least_athlete_id="min(athlete_id)",
    )


def with_int_seconds(samples: DataFrame) -> DataFrame:
    """Cast `elapsed_s` back to a 32-bit int for external consumers."""
    return samples.withColumn("elapsed_s", samples["elapsed_s"].cast("int"))


def readable_dailies(raw: DataFrame) -> DataFrame:
    """Parse food-log rows, dropping those without a valid date, such as stray headers and formula rows."""
    log_date = named(log_date=POSITION_COLUMNS["nutrition_dailies"].value)
    return raw.select(
        "athlete_id",
        *log_date,
        "day_type",
        *named(**_numeric_exprs(DAILY_MEASURES)),
        "synced_at",
    ).filter("log_date IS NOT NULL")


def latest_dailies(dailies: DataFrame, per_sync: bool = False) -> DataFrame:
    """Return the latest record per athlete and day or, with `per_sync`, one record per athlete, day and sync."""
    keys = ["athlete_id", "log_date", *(["synced_at"] if per_sync else [])]
    return first_per_group(dailies, keys, _latest_first("day_type", *DAILY_MEASURES))


def stage_dailies(raw: DataFrame) -> DataFrame:
    """Parse and deduplicate to one row per athlete and logged day."""
    return latest_dailies(readable_dailies(raw)).selectExpr(*DAILY_COLUMNS)


# Parser (the first staging step) for each raw table that has a position column.
TABLE_PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "run_laps": readable_laps,
    "km_splits": partial(readable_splits, unit="km"),
    "mile_splits": partial(readable_splits, unit="mi"),
    "sensor_samples": readable_samples,
    "nutrition_dailies": readable_dailies,
}
