"""Run-level measures and the run mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stridelake.functions.sql import literal, named
from stridelake.functions.units import METRES_PER_UNIT, pace
from stridelake.models.sensors import ZONE_COLUMNS
from stridelake.operators.medians import with_trailing_median
from stridelake.operators.ordered import BlockOrder

# Chronological sort order of an athlete's runs.
RUN_ORDER = BlockOrder(("run_date", "activity_id"))

BASELINE_SPEED_DAYS = 60


def add_run_measures(activities: DataFrame, min_valid_m: float = 200) -> DataFrame:
    """Add distance and pace in both units, and flag accidental starts instead of dropping them."""
    return activities.select(
        "*",
        *named(
            distance_km=f"round(distance_m / {literal(METRES_PER_UNIT['km'])}, 2)",
            distance_mi=f"round(distance_m / {literal(METRES_PER_UNIT['mi'])}, 2)",
            avg_pace_s_per_km=pace("moving_time_s", "distance_m", "km"),
            avg_pace_s_per_mi=pace("moving_time_s", "distance_m", "mi"),
            is_valid_run=f"distance_m >= {min_valid_m}",
        ),
    )


def filter_valid_runs(
    df: DataFrame, runs: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Filter `df` to valid runs, adding or replacing the `carry` columns with those from `runs`."""
    valid_runs = runs.filter("is_valid_run").select("activity_id", *carry)
    return (
        df.drop(*carry).join(valid_runs, "activity_id")
        if carry
        else df.join(valid_runs, "activity_id", "left_semi")
    )


def daily_runs(runs: DataFrame) -> DataFrame:
    """Aggregate valid runs by athlete and day. Days with only invalid runs still get a row.

    Distance is stored as `run_dam`, in whole decametres (hundredths of a kilometre), so that sums are exact.
    """
    valid_filter = "FILTER (WHERE is_valid_run)"
    return runs.groupBy("athlete_id", *named(date_day="run_date")).agg(
        *named(
            runs=f"count(*) {valid_filter}",
            run_dam=f"coalesce(sum(rint(distance_km * 100)) {valid_filter}, 0)",
            long_run_km=f"max(distance_km) {valid_filter}",
            moving_time_s=f"sum(moving_time_s) {valid_filter}",
        )
    )


def with_baseline_speed(
    activities: DataFrame, min_distance_m: float = 1600
) -> DataFrame:
    """Add `baseline_speed`: the average speed of recorded runs long enough to reflect fitness, otherwise null."""
    is_baseline_run = (
        f"distance_m >= {min_distance_m} AND moving_time_s > 0 AND NOT is_manual_entry"
    )
    return activities.select(
        "*",
        *named(
            baseline_speed=f"IF({is_baseline_run}, distance_m / moving_time_s, NULL)"
        ),
    )


def usual_speed(
    activities: DataFrame,
    days: int = BASELINE_SPEED_DAYS,
    min_distance_m: float = 1600,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute the athlete's median baseline speed over the trailing `days` for each run, including that run.

    Pass the raw laps as `sized_by` to detect skewed athletes without running staging first.
    """
    speeds = with_baseline_speed(activities, min_distance_m).select(
        "athlete_id", "activity_id", "run_date", "baseline_speed"
    )
    medians = with_trailing_median(
        speeds, "athlete_id", "run_date", "baseline_speed", days, sized_by=sized_by
    )
    return medians.withColumnsRenamed(
        {"observations": "baseline_runs", "median": "usual_speed"}
    )


def run_facts(
    runs: DataFrame,
    split_metrics: DataFrame,
    sensor_metrics: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Build the run mart: every run with its pacing, heart-rate metrics and workout label, where available."""
    return (
        runs.join(sensor_metrics, "activity_id", "left")
        .join(split_metrics, "activity_id", "left")
        .join(labels, "activity_id", "left")
        .selectExpr(
            "athlete_id",
            "activity_id",
            "activity_name",
            "run_date",
            "distance_km",
            "distance_mi",
            "moving_time_s",
            "elapsed_time_s",
            "avg_pace_s_per_km",
            "avg_pace_s_per_mi",
            "elev_gain_m",
            "coalesce(avg_hr, avg_hr_time_weighted) AS avg_hr",
            "max_hr",
            "is_manual_entry",
            "hr_coverage_pct",
            *ZONE_COLUMNS,
            "aerobic_decoupling_pct",
            "full_km_splits",
            "fastest_km_pace_s",
            "km_pace_stddev_s",
            "is_negative_split",
            "workout_rep_count IS NOT NULL AS is_interval_workout",
            "workout_rep_count",
            "workout_label",
            "is_valid_run",
        )
    )
