"""Weekly running volume and nutrition adherence."""

from pyspark.sql import DataFrame

from stridelake.functions.numbers import true_fraction
from stridelake.functions.sql import named
from stridelake.functions.units import week_start
from stridelake.operators.frames import union_by_name

# Aggregates over daily run totals.
RUNNING_MEASURES = {
    "runs": "coalesce(sum(runs), 0)",
    "run_km": "coalesce(sum(run_dam), 0) / 100",
    "long_run_km": "max(long_run_km)",
    "avg_pace_s_per_km": "try_divide(sum(moving_time_s), sum(run_dam) / 100)",
}

# Aggregates over logged days that have a goal.
NUTRITION_MEASURES = {
    "days_logged": "nullif(count(goal_id), 0)",
    "avg_calories": "avg(calories)",
    "avg_protein_g": "avg(protein_g)",
    "protein_goal_hit_rate": true_fraction("hit_protein_goal", among="goal_id"),
    "calorie_goal_hit_rate": true_fraction("hit_calorie_goal", among="goal_id"),
}


def filter_days_with_goal(nutrition: DataFrame) -> DataFrame:
    """Filter daily adherence rows to those with a goal and select the columns the nutrition measures need."""
    return nutrition.filter("goal_id IS NOT NULL").selectExpr(
        "athlete_id",
        "log_date AS date_day",
        "goal_id",
        "calories",
        "protein_g",
        "hit_protein_goal",
        "hit_calorie_goal",
    )


def day_ledger(
    calendar: DataFrame, daily_runs: DataFrame, nutrition: DataFrame
) -> DataFrame:
    """Union calendar days, run totals and logged days so that a single aggregation rolls up all three."""
    return union_by_name(
        [
            calendar.select("athlete_id", "date_day"),
            daily_runs,
            filter_days_with_goal(nutrition),
        ]
    )


def _aggregate_by_week(days: DataFrame, measures: dict[str, str]) -> DataFrame:
    return days.groupBy("athlete_id", *named(week_start=week_start("date_day"))).agg(
        *named(**measures)
    )


def weekly_running(daily_runs: DataFrame) -> DataFrame:
    """Compute run count, distance, longest run and pace for each week with a valid run."""
    return _aggregate_by_week(daily_runs.filter("runs > 0"), RUNNING_MEASURES)


def weekly_nutrition(nutrition: DataFrame) -> DataFrame:
    """Compute mean intake and goal hit rates for each week with a logged day that has a goal."""
    return _aggregate_by_week(filter_days_with_goal(nutrition), NUTRITION_MEASURES)


def weekly_summary(daily_records: DataFrame) -> DataFrame:
    """Build the weekly mart: running and nutrition measures for every calendar week, including empty weeks."""
    return _aggregate_by_week(daily_records, RUNNING_MEASURES | NUTRITION_MEASURES)
