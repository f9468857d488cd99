"""Weekly and monthly heart-rate trends."""

from pyspark.sql import DataFrame

from stridelake.config import DEFAULT_HR_MAX
from stridelake.functions.numbers import true_fraction
from stridelake.functions.sql import literal, named, over
from stridelake.functions.units import month_start, week_start
from stridelake.models.runs import filter_valid_runs
from stridelake.models.sensors import (
    TIME_IN_ZONES,
    with_hr_zone,
    seconds_where,
    with_sample_duration,
)
from stridelake.operators.medians import grouped_median
from stridelake.sources.scratch import materialize


def weekly_hr_zones(
    samples: DataFrame,
    runs: DataFrame,
    athlete_settings: DataFrame,
    default_hr_max: int = DEFAULT_HR_MAX,
) -> DataFrame:
    """Compute weekly seconds in each heart-rate zone, using the athlete's own maximum heart rate if set."""
    athlete_hr_max = athlete_settings.filter("hr_max > 0").selectExpr(
        "athlete_id", "hr_max AS own_hr_max"
    )
    enriched_runs = runs.join(athlete_hr_max, "athlete_id", "left").select(
        "*",
        *named(
            week_start=week_start("run_date"),
            hr_max=f"coalesce(own_hr_max, {default_hr_max})",
        ),
    )
    week_keys = ["athlete_id", "week_start", "hr_max"]
    duration_aggs = {**TIME_IN_ZONES, "no_hr_s": seconds_where("hr_zone IS NULL")}
    return (
        with_hr_zone(
            filter_valid_runs(
                with_sample_duration(samples), enriched_runs, carry=week_keys
            ),
            "hr_max",
        )
        .groupBy(*week_keys, "activity_id")
        .agg(*named(**duration_aggs))
        .groupBy(*week_keys)
        .agg(
            *named(
                runs="count(*)",
                **{column: f"sum({column})" for column in duration_aggs},
            )
        )
    )


def decoupling_trend(
    sensor_metrics: DataFrame, runs: DataFrame, threshold: float = 0.05
) -> DataFrame:
    """Compute monthly median aerobic decoupling and the fraction of runs with decoupling below `threshold`."""
    month_keys = ["athlete_id", "month_start"]
    run_decoupling = materialize(
        filter_valid_runs(
            sensor_metrics.filter("aerobic_decoupling_pct IS NOT NULL"),
            runs,
            ["athlete_id", "run_date"],
        ).select(
            "athlete_id",
            *named(
                month_start=month_start("run_date"), decoupling="aerobic_decoupling_pct"
            ),
        )
    )
    good_shares = run_decoupling.groupBy(*month_keys).agg(
        *named(good_share=true_fraction(f"decoupling < {literal(threshold)}"))
    )
    return (
        grouped_median(run_decoupling, month_keys, "decoupling")
        .join(good_shares, month_keys)
        .selectExpr(
            *month_keys,
            "observations AS runs",
            "median AS median_decoupling",
            "good_share",
            f"lag(median) {over(['athlete_id'], ['month_start'])} AS previous_median",
        )
    )
