"""Nutrition intake compared with goals, maintenance calories and running activity."""

from pyspark.sql import DataFrame

from stridelake.config import NO_RUN_DAY_TYPES, RUN_DAY_TYPES
from stridelake.functions.numbers import at_least
from stridelake.functions.sql import CUMULATIVE_FRAME, literals, named, over
from stridelake.functions.units import week_start
from stridelake.models.nutrition import add_goal_adherence
from stridelake.models.weekly import (
    NUTRITION_MEASURES,
    filter_days_with_goal,
    weekly_running,
)


def goal_window_adherence(history: DataFrame, days_with_goals: DataFrame) -> DataFrame:
    """Compute adherence to each goal version over its validity window, including versions with no logged days."""
    goal_keys = ["athlete_id", "goal_id"]
    adherence = (
        filter_days_with_goal(add_goal_adherence(days_with_goals))
        .groupBy(*goal_keys)
        .agg(*named(**NUTRITION_MEASURES))
    )
    return (
        history.select(*goal_keys, "valid_from", "valid_to", "calories_goal")
        .join(adherence, goal_keys, "left")
        .fillna({"days_logged": 0})
    )


def weekly_energy_balance(dailies: DataFrame, daily_runs: DataFrame) -> DataFrame:
    """Compute weekly and cumulative calorie surplus over maintenance (negative for a deficit), with run distance."""
    week_keys = ["athlete_id", "week_start"]
    return (
        dailies.filter("calories IS NOT NULL AND maintenance_calories IS NOT NULL")
        .groupBy("athlete_id", *named(week_start=week_start("log_date")))
        .agg(
            *named(
                day_count="count(*)",
                calories="sum(calories)",
                maintenance_calories="sum(maintenance_calories)",
                balance="sum(calories) - sum(maintenance_calories)",
            )
        )
        .select(
            "*",
            *named(
                cumulative_balance=f"sum(balance) {over(['athlete_id'], ['week_start'], CUMULATIVE_FRAME)}"
            ),
        )
        .join(
            weekly_running(daily_runs).select(*week_keys, "run_km"), week_keys, "left"
        )
        .fillna({"run_km": 0.0})
    )


def day_type_mismatches(dailies: DataFrame, daily_volume: DataFrame) -> DataFrame:
    """Find logged days whose day type conflicts with the recorded runs. Only days in `daily_volume` are checked."""
    problem_expr = f"""CASE
        WHEN runs = 0 AND day_type IN ({literals(RUN_DAY_TYPES)}) THEN 'run_missing'
        WHEN runs > 0 AND day_type IN ({literals(NO_RUN_DAY_TYPES)}) THEN 'run_unplanned' END"""
    return (
        dailies.join(
            daily_volume.withColumnRenamed("date_day", "log_date"),
            ["athlete_id", "log_date"],
        )
        .select(
            "athlete_id", "log_date", "day_type", "runs", *named(problem=problem_expr)
        )
        .filter("problem IS NOT NULL")
    )


def fueling_vs_speed(
    usual_speed: DataFrame, dailies: DataFrame, min_pairs: int = 5
) -> DataFrame:
    """Correlate each athlete's run speed, relative to their usual speed, with the previous day's carb intake."""
    prior_day_carbs = dailies.filter("carbs_g IS NOT NULL").selectExpr(
        "athlete_id", "date_add(log_date, 1) AS run_date", "carbs_g"
    )
    is_constant = " OR ".join(
        at_least(f"min({column})", f"max({column})")
        for column in ("carbs_g", "relative_speed")
    )
    pearson_expr = "try_divide(covar_pop(carbs_g, relative_speed), stddev_pop(carbs_g) * stddev_pop(relative_speed))"
    return (
        usual_speed.filter("baseline_speed IS NOT NULL")
        .select(
            "athlete_id",
            "run_date",
            *named(relative_speed="try_divide(baseline_speed, usual_speed)"),
        )
        .join(prior_day_carbs, ["athlete_id", "run_date"])
        .groupBy("athlete_id")
        .agg(
            *named(
                pairs="count(*)",
                avg_carbs_g="avg(carbs_g)",
                avg_relative_speed="avg(relative_speed)",
                correlation=f"IF({is_constant}, NULL, {pearson_expr})",
            )
        )
        .filter(f"pairs >= {min_pairs}")
    )
