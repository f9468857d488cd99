"""Training history anomalies: load spikes, import gaps and duplicate runs."""

from pyspark.sql import DataFrame

from stridelake.config import DEFAULT_FRESHNESS_DAYS, RUN_DAY_TYPES
from stridelake.functions.sql import literal, literals, named, over
from stridelake.models.load import daily_window
from stridelake.operators.frames import union_by_name
from stridelake.operators.linkage import group_by_ratio
from stridelake.operators.skew import join_aggregate
from stridelake.operators.timeseries import sessionize


def load_ramp_episodes(training_load: DataFrame, max_ratio: float = 1.3) -> DataFrame:
    """Find periods of consecutive days on which the acute-to-chronic load ratio exceeded `max_ratio`."""
    ramp_days = training_load.select(
        "*",
        *named(
            day_number="unix_date(date_day)",
            is_last_day=f"lead(date_day) {daily_window()} IS NULL",
        ),
    ).filter(f"acute_chronic_ratio > {literal(max_ratio)}")
    return (
        sessionize(ramp_days, ["athlete_id"], "day_number", 1, "episode")
        .groupBy("athlete_id", "episode")
        .agg(
            *named(
                start_date="min(date_day)",
                end_date="max(date_day)",
                day_count="count(*)",
                peak_ratio="max(acute_chronic_ratio)",
                run_km="round(sum(run_km), 2)",
                is_ongoing="bool_or(is_last_day)",
            )
        )
        .drop("episode")
    )


def run_gap_history(
    daily_runs: DataFrame,
    dailies: DataFrame,
    min_gap_days: int = DEFAULT_FRESHNESS_DAYS,
) -> DataFrame:
    """Find gaps of more than `min_gap_days` between runs during which nutrition was still logged.

    Days logged as run days inside a gap suggest an import outage rather than rest.
    """
    daily_events = union_by_name(
        [
            daily_runs.selectExpr("athlete_id", "date_day", "date_day AS run_date"),
            dailies.selectExpr("athlete_id", "log_date AS date_day", "day_type"),
        ]
    )
    athlete_window = over(["athlete_id"], ["date_day", "run_date NULLS LAST"])
    return (
        daily_events.select(
            "*",
            *named(
                last_run=f"lag(run_date) IGNORE NULLS {athlete_window}",
                next_run=f"lead(run_date) IGNORE NULLS {athlete_window}",
            ),
        )
        .filter("run_date IS NULL AND date_day > last_run")
        .groupBy(
            "athlete_id",
            "last_run",
            "next_run",
            *named(gap_days="datediff(next_run, last_run)"),
        )
        .agg(
            *named(
                logged_days="count(*)",
                planned_run_days=f"count_if(day_type IN ({literals(RUN_DAY_TYPES)}))",
            )
        )
        .filter(f"gap_days > {min_gap_days}")
    )


def find_duplicate_uploads(runs: DataFrame, max_ratio: float = 1.01) -> DataFrame:
    """Find runs uploaded under multiple ids: same athlete and day, nearly the same distance and moving time.

    The smallest id in each group is canonical; the others are flagged `is_duplicate`.
    """
    day_keys = ["athlete_id", "run_date"]
    timed_runs = runs.filter("is_valid_run AND moving_time_s > 0").select(
        *day_keys, "activity_id", "distance_m", "moving_time_s"
    )
    multi_run_days = timed_runs.groupBy(*day_keys).count().filter("count > 1")
    grouped_runs = group_by_ratio(
        join_aggregate(timed_runs, multi_run_days, day_keys, "left_semi"),
        day_keys,
        "activity_id",
        ("distance_m", "moving_time_s"),
        max_ratio,
    )
    duplicate_groups = (
        grouped_runs.groupBy("group_id")
        .agg(*named(group_size="count(*)"))
        .filter("group_size > 1")
    )
    return join_aggregate(grouped_runs, duplicate_groups, ["group_id"]).selectExpr(
        "athlete_id",
        "activity_id",
        "run_date",
        "group_id",
        "group_size",
        "activity_id != group_id AS is_duplicate",
    )
