"""Data feeds for the dashboard's charts and tables. `seq` defines the row order for each athlete."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stridelake.functions.numbers import nearest_integer, round_with_tolerance
from stridelake.functions.sql import named, over
from stridelake.models.load import ACUTE_DAYS, CHRONIC_DAYS, daily_window
from stridelake.models.runs import RUN_ORDER
from stridelake.models.sensors import run_window
from stridelake.operators.ordered import with_row_number
from stridelake.operators.skew import join_aggregate

# Field expressions for the run explorer's three lists, rounded to display precision.
SPLIT_FIELDS = {
    "split_unit": "split_unit",
    "distance_m": "distance_m",
    "elapsed_time_s": "elapsed_time_s",
    "grade_adj_pace_s_per_unit": "grade_adj_pace_s_per_unit",
    "avg_hr": "avg_hr",
    "elev_gain_m": "elev_gain_m",
    "elev_loss_m": "elev_loss_m",
    "is_partial_split": "is_partial_split",
}
REP_FIELDS = {
    "rep_distance_m": "rep_distance_m",
    "rep_time_s": "rep_time_s",
    "rep_time_vs_avg_s": "rep_time_vs_avg_s",
    "avg_hr": "round(avg_hr)",
    "recovery_time_s": "recovery_time_s",
    "recovery_distance_m": "recovery_distance_m",
    "is_fastest_rep": "is_fastest_rep",
    "gps_distance_m": "IF(nominal_distance_m IS NULL, NULL, round(gps_distance_m))",
    "start_elapsed_s": "start_elapsed_s",
    "start_distance_m": "round(start_distance_m)",
}
ROUTE_FIELDS = {
    "distance_m": "round(distance_m)",
    "pace_s_per_km": round_with_tolerance("pace_s_per_km", 1),
    "altitude_m": round_with_tolerance("altitude_m", 1),
    "avg_hr": "round(avg_hr)",
}

RUN_KEYS = ["athlete_id", "activity_id"]


def load_feed(training_load: DataFrame) -> DataFrame:
    """Build the training load chart feed. Chronic load is a weekly average, and is null when the ratio is null."""
    weekly_expr = f"IF(acute_chronic_ratio IS NULL, NULL, chronic_28d_km / ({CHRONIC_DAYS} / {ACUTE_DAYS}))"
    return training_load.selectExpr(
        "athlete_id",
        f"row_number() {daily_window()} AS seq",
        "date_day",
        "run_km",
        "acute_7d_km",
        f"{weekly_expr} AS chronic_weekly_km",
        "acute_chronic_ratio",
    )


def nutrition_feed(nutrition_facts: DataFrame) -> DataFrame:
    """Build the intake chart feed, comparing calories and protein with their goals."""
    return nutrition_facts.selectExpr(
        "athlete_id",
        f"row_number() {over(['athlete_id'], ['log_date'])} AS seq",
        "log_date",
        "day_type",
        "calories",
        "calories_goal",
        "protein_g",
        "protein_g_goal",
        "hit_calorie_goal",
        "hit_protein_goal",
    )


def run_feed(run_facts: DataFrame, activities: DataFrame | None = None) -> DataFrame:
    """Build the runs feed, including invalid runs. Activity IDs are strings, as JavaScript loses 64-bit precision.

    Row numbering needs only IDs and dates, so pass `activities` when the run mart is not materialized.
    """
    run_dates = (run_facts if activities is None else activities).select(
        *RUN_KEYS, "run_date"
    )
    row_numbers = with_row_number(run_dates, ["athlete_id"], RUN_ORDER, "seq").select(
        "activity_id", "seq"
    )
    return run_facts.join(row_numbers, "activity_id").selectExpr(
        "athlete_id",
        "int(seq) AS seq",
        "string(activity_id) AS activity_id",
        "run_date",
        "activity_name",
        "distance_km * 1000 AS distance_m",
        "moving_time_s",
        "elapsed_time_s",
        "elev_gain_m",
        "avg_hr",
        "max_hr",
        "aerobic_decoupling_pct",
        "is_negative_split",
        "is_valid_run",
        "is_manual_entry",
        "workout_label",
    )


def nest_by_activity(
    mart: DataFrame, order_by: Sequence[str], fields: Mapping[str, str], output_col: str
) -> DataFrame:
    """Aggregate a mart to one row per run, collecting `fields` into a sorted array of structs."""
    item_expr = f"struct({', '.join(f'{expression} AS {field}' for field, expression in fields.items())})"
    # Build the struct in a projection to use codegen; inside `collect_list` it would be interpreted row by row.
    structs_df = mart.select(
        *RUN_KEYS, *named(placed=f"struct({', '.join(order_by)}, {item_expr} AS item)")
    )
    return structs_df.groupBy(*RUN_KEYS).agg(
        *named(**{output_col: "sort_array(collect_list(placed)).item"})
    )


def run_details(
    split_facts: DataFrame, rep_facts: DataFrame, route_profile: DataFrame
) -> dict[str, DataFrame]:
    """Return the run explorer's detail DataFrames keyed by name, each with one row per run that has data."""
    return {
        "splits": nest_by_activity(
            split_facts, ["split_unit", "split_number"], SPLIT_FIELDS, "splits"
        ),
        "reps": nest_by_activity(rep_facts, ["rep_number"], REP_FIELDS, "reps"),
        "profile": nest_by_activity(
            route_profile, ["segment_index"], ROUTE_FIELDS, "profile"
        ),
    }


def run_detail_feed(
    split_facts: DataFrame, rep_facts: DataFrame, route_profile: DataFrame
) -> DataFrame:
    """Full outer join `splits`, `reps` and route `profile` into one row per run, filling nulls with empty arrays."""
    details = run_details(split_facts, rep_facts, route_profile)
    joined = (
        details["splits"]
        .join(details["reps"], RUN_KEYS, "full")
        .join(details["profile"], RUN_KEYS, "full")
    )
    return joined.select(
        *RUN_KEYS, *named(**{name: f"coalesce({name}, array())" for name in details})
    )


def recent_runs(runs: DataFrame, days: int = 45) -> DataFrame:
    """Return the keys of valid, recorded runs within `days` of the athlete's latest run of any kind."""
    latest_dates = runs.groupBy("athlete_id").agg(*named(latest_run="max(run_date)"))
    return (
        join_aggregate(runs, latest_dates, ["athlete_id"])
        .filter(
            f"is_valid_run AND NOT is_manual_entry AND datediff(latest_run, run_date) <= {days}"
        )
        .select(*RUN_KEYS)
    )


def delta_encode_streams(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Encode each given run's samples as three integer arrays: time deltas, distance deltas and speeds.

    Distances are rounded before differencing, so a cumulative sum reconstructs them without drift.
    """
    return (
        samples.filter("distance_m IS NOT NULL AND speed_m_s IS NOT NULL")
        .select("*", *named(decimetres=nearest_integer("distance_m * 10")))
        .select(
            "activity_id",
            "elapsed_s",
            *named(
                delta_s=f"bigint(elapsed_s) - lag(elapsed_s, 1, 0) {run_window()}",
                delta_dm=f"try_subtract(decimetres, lag(decimetres, 1, 0) {run_window()})",
                speed_cm_s=nearest_integer("speed_m_s * 100"),
            ),
        )
        .groupBy("activity_id")
        .agg(
            *named(
                steps="sort_array(collect_list(struct(elapsed_s, delta_s, delta_dm, speed_cm_s)))"
            )
        )
        .join(runs, "activity_id")
        .selectExpr(*RUN_KEYS, "steps.delta_s", "steps.delta_dm", "steps.speed_cm_s")
    )
