"""Weekly roll-ups based on each athlete's dashboard settings."""

from pyspark.sql import DataFrame

from stridelake.functions.sql import literal, literals, named
from stridelake.functions.units import METRES_PER_UNIT, unit_metres, week_start
from stridelake.models.weekly import NUTRITION_MEASURES, RUNNING_MEASURES

# Date-range presets for a trailing N-day window ending on the latest date with data.
TRAILING_PRESETS = ("7", "14", "30", "60")


def resolve_periods(date_bounds: DataFrame, athlete_settings: DataFrame) -> DataFrame:
    """Resolve each athlete's date range, week start and unit, using all days, Monday and km if unset or unknown."""
    first_day = f"""CASE
        WHEN range_preset IN ({literals(TRAILING_PRESETS)}) THEN date_sub(date_max, int(range_preset) - 1)
        WHEN range_preset = 'custom' THEN range_from END"""
    return date_bounds.join(athlete_settings, "athlete_id", "left").select(
        "athlete_id",
        *named(
            first_day=f"coalesce({first_day}, date_min)",
            last_day="coalesce(IF(range_preset = 'custom', range_to, NULL), date_max)",
            starts_on_sunday="week_starts_on <=> 'sunday'",
            unit="IF(distance_unit = 'mi', 'mi', 'km')",
        ),
    )


def period_rollup(daily_df: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate running and nutrition measures by week, using each athlete's date range and distance unit."""
    km_per_unit = f"({unit_metres('unit')} / {literal(METRES_PER_UNIT['km'])})"
    return (
        daily_df.join(periods, "athlete_id")
        .filter("date_day BETWEEN first_day AND last_day")
        .groupBy(
            "athlete_id",
            *named(week_start=week_start("date_day", "starts_on_sunday")),
            "unit",
        )
        .agg(*named(**RUNNING_MEASURES, **NUTRITION_MEASURES))
        .selectExpr(
            "athlete_id",
            "week_start",
            "unit",
            "runs",
            f"run_km / {km_per_unit} AS run_distance",
            f"long_run_km / {km_per_unit} AS long_run_distance",
            f"avg_pace_s_per_km * {km_per_unit} AS avg_pace_s_per_unit",
            *NUTRITION_MEASURES,
        )
    )
