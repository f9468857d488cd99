"""Per-athlete date ranges and the calendar mart."""

from pyspark.sql import DataFrame

from stridelake.functions.sql import named
from stridelake.functions.units import month_start, week_start
from stridelake.operators.frames import union_by_name


def dataset_bounds(activities: DataFrame, daily_logs: DataFrame) -> DataFrame:
    """Return each athlete's overall date range, first and latest run dates, and latest log date."""
    dates = union_by_name(
        [
            activities.select("athlete_id", "run_date"),
            daily_logs.select("athlete_id", "log_date"),
        ]
    )
    return dates.groupBy("athlete_id").agg(
        *named(
            date_min="least(min(run_date), min(log_date))",
            date_max="greatest(max(run_date), max(log_date))",
            first_run="min(run_date)",
            latest_run="max(run_date)",
            latest_log="max(log_date)",
        )
    )


def build_date_spine(bounds: DataFrame) -> DataFrame:
    """Generate one row per `date_day` from `date_min` to `date_max`, inclusive."""
    return bounds.select("*", *named(date_day="explode(sequence(date_min, date_max))"))


def add_calendar_attributes(spine: DataFrame) -> DataFrame:
    """Add the week start (Monday), month start, English day name and weekend flag."""
    return spine.select(
        "*",
        *named(
            week_start=week_start("date_day"),
            month_start=month_start("date_day"),
            day_name="date_format(date_day, 'EEEE')",
            is_weekend="weekday(date_day) >= 5",
        ),
    )


def add_coverage_flag(spine: DataFrame) -> DataFrame:
    """Add `has_run_coverage` to distinguish rest days from missing run data. Null for athletes with no runs."""
    return spine.select(
        "*", *named(has_run_coverage="date_day BETWEEN first_run AND latest_run")
    )


def athlete_calendar(bounds: DataFrame) -> DataFrame:
    """Build the calendar mart: one row per athlete and day, with no date gaps."""
    return add_coverage_flag(
        add_calendar_attributes(build_date_spine(bounds))
    ).selectExpr(
        "athlete_id",
        "date_day",
        "week_start",
        "month_start",
        "day_name",
        "is_weekend",
        "has_run_coverage",
    )
