"""The nutrition mart: daily intake compared with that day's targets."""

from pyspark.sql import DataFrame

from stridelake.functions.numbers import at_least, within_relative_tolerance
from stridelake.functions.sql import literal, named, over
from stridelake.models.goals import GOAL_HEADINGS

# Kilocalories per gram of each macronutrient.
KCAL_PER_GRAM = {"protein_g": 4, "carbs_g": 4, "fat_g": 9}

ROLLING_DAYS = 3


def add_goal_adherence(
    daily_logs: DataFrame,
    min_protein_ratio: float = 0.95,
    calorie_tolerance: float = 0.10,
) -> DataFrame:
    """Add intake minus goal and adherence flags. Protein has only a lower bound; calories must be within tolerance."""
    return daily_logs.select(
        "*",
        *named(
            calories_vs_goal="calories - calories_goal",
            protein_g_vs_goal="protein_g - protein_g_goal",
            hit_protein_goal=at_least(
                "protein_g", f"{literal(min_protein_ratio)} * protein_g_goal"
            ),
            hit_calorie_goal=within_relative_tolerance(
                "calories", "calories_goal", calorie_tolerance
            ),
        ),
    )


def add_macro_calories(daily_logs: DataFrame) -> DataFrame:
    """Add `calories_from_macros`, calculated from the logged grams of each macronutrient."""
    calories_expr = " + ".join(
        f"{kcal} * {macro}" for macro, kcal in KCAL_PER_GRAM.items()
    )
    return daily_logs.select("*", *named(calories_from_macros=calories_expr))


def add_rolling_intake(daily_logs: DataFrame, n_days: int = ROLLING_DAYS) -> DataFrame:
    """Add mean calories and protein over the last `n_days` calendar days, excluding unlogged days."""
    rolling_window = over(
        ["athlete_id"],
        ["log_date"],
        f"RANGE BETWEEN {n_days - 1} PRECEDING AND CURRENT ROW",
    )
    avg_exprs = {
        f"{column}_{n_days}d_avg": f"avg({column}) {rolling_window}"
        for column in ("calories", "protein_g")
    }
    return daily_logs.select("*", *named(**avg_exprs))


def attach_daily_runs(daily_logs: DataFrame, daily_runs: DataFrame) -> DataFrame:
    """Add the count and distance of valid runs to each logged day, defaulting to 0."""
    run_totals = daily_runs.selectExpr(
        "athlete_id", "date_day AS log_date", "runs", "run_dam"
    )
    return daily_logs.join(run_totals, ["athlete_id", "log_date"], "left").select(
        *daily_logs.columns,
        *named(runs="coalesce(runs, 0)", run_km="coalesce(run_dam, 0) / 100"),
    )


def daily_nutrition_facts(
    logs_with_goals: DataFrame, daily_runs: DataFrame
) -> DataFrame:
    """Return one row per athlete and logged day with goal adherence, rolling averages and run totals."""
    daily_logs = add_rolling_intake(
        add_macro_calories(add_goal_adherence(logs_with_goals))
    )
    return attach_daily_runs(daily_logs, daily_runs).selectExpr(
        "athlete_id",
        "log_date",
        "day_type",
        "calories",
        *KCAL_PER_GRAM,
        "maintenance_calories",
        "goal_id",
        *GOAL_HEADINGS,
        "calories_vs_goal",
        "protein_g_vs_goal",
        "hit_protein_goal",
        "hit_calorie_goal",
        "calories_from_macros",
        "calories_3d_avg",
        "protein_g_3d_avg",
        "runs",
        "run_km",
    )
