"""Approximate statistics for groups too large to sort, using sketches merged across partitions."""

from pyspark.sql import DataFrame

from stridelake.config import PLAUSIBLE_HR, RepRules
from stridelake.functions.sql import literal, literals, named
from stridelake.functions.units import month_start
from stridelake.models.calendar import build_date_spine
from stridelake.models.load import ACUTE_DAYS, CHRONIC_DAYS
from stridelake.operators.skew import broadcast_if_small
from stridelake.sources.scratch import materialize

PERCENTILES = {"p25": 0.25, "p50": 0.50, "p90": 0.90, "p99": 0.99}

# The quantile sketch's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# Number of evenly spaced pace quantiles per peer group. Ranking a run against them adds half a step of error.
PACE_QUANTILE_STEPS = 200

# Broadcast the pace quantiles for up to this many peer groups: 16 MB, or nearly 300 years of monthly groups.
MAX_BROADCAST_GROUPS = 10_000

# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def compute_sensor_percentiles(
    samples: DataFrame, rules: RepRules = RepRules()
) -> DataFrame:
    """Estimate each athlete's percentiles of moving speed and plausible heart rate over all their samples."""
    min_hr, max_hr = PLAUSIBLE_HR
    measures = {
        "speed": f"IF(speed_m_s > {literal(rules.moving_speed_m_s)}, speed_m_s, NULL)",
        "heart_rate": f"IF(heart_rate_bpm BETWEEN {min_hr} AND {max_hr}, heart_rate_bpm, NULL)",
    }
    summary_structs = ", ".join(
        f"""struct({literal(measure)} AS measure, count({value}) AS samples,
            percentile_approx({value}, array({literals(PERCENTILES.values())}), {PERCENTILE_ACCURACY}) AS estimates)"""
        for measure, value in measures.items()
    )
    percentile_exprs = {
        name: f"estimates[{index}]" for index, name in enumerate(PERCENTILES)
    }
    return (
        samples.groupBy("athlete_id")
        .agg(*named(summaries=f"array({summary_structs})"))
        .selectExpr("athlete_id", "inline(summaries)")
        .filter("samples > 0")
        .select("athlete_id", "measure", "samples", *named(**percentile_exprs))
    )


def compute_pace_percentile_ranks(
    runs: DataFrame, short_cutoff_m: int = 5000, medium_cutoff_m: int = 10_000
) -> DataFrame:
    """For each run, estimate the fraction of all runs in the same month and distance band that were faster."""
    peer_keys = ["month_start", "distance_band"]
    band_expr = f"IF(distance_m < {short_cutoff_m}, 'short', IF(distance_m < {medium_cutoff_m}, 'medium', 'long'))"
    timed_runs = runs.filter("is_valid_run AND moving_time_s > 0").select(
        "athlete_id",
        "activity_id",
        *named(
            month_start=month_start("run_date"),
            distance_band=band_expr,
            pace_s_per_km="avg_pace_s_per_km",
        ),
    )
    probabilities = literals(
        (step + 0.5) / PACE_QUANTILE_STEPS for step in range(PACE_QUANTILE_STEPS)
    )
    quantiles_expr = f"percentile_approx(pace_s_per_km, array({probabilities}), {PERCENTILE_ACCURACY})"
    peer_quantiles = materialize(
        timed_runs.groupBy(*peer_keys).agg(*named(ladder=quantiles_expr))
    )
    return timed_runs.join(
        broadcast_if_small(peer_quantiles, MAX_BROADCAST_GROUPS), peer_keys
    ).select(
        *timed_runs.columns,
        *named(
            faster_share=f"size(filter(ladder, step -> step < pace_s_per_km)) / {PACE_QUANTILE_STEPS}"
        ),
    )


def estimate_active_athletes(
    runs: DataFrame, acute_days: int = ACUTE_DAYS, chronic_days: int = CHRONIC_DAYS
) -> DataFrame:
    """For each day, count valid runs and estimate the distinct athletes who ran in each trailing window.

    Runs are pre-aggregated to one HLL sketch per day, so only the sketches are exploded across windows.
    """
    valid_runs = runs.filter("is_valid_run")
    athlete_count_aggs = {
        f"athletes_{days}d": f"hll_sketch_estimate(hll_union_agg(athletes) FILTER (WHERE age < {days}))"
        for days in (acute_days, chronic_days)
    }
    rolling_counts = (
        valid_runs.groupBy("run_date")
        .agg(
            *named(
                runs="count(*)",
                athletes=f"hll_sketch_agg(athlete_id, {HLL_LG_CONFIG_K})",
            )
        )
        .select(
            "*",
            *named(age=f"explode(sequence(0, {max(acute_days, chronic_days) - 1}))"),
        )
        .groupBy(*named(date_day="date_add(run_date, age)"))
        .agg(*named(runs="sum(runs) FILTER (WHERE age = 0)", **athlete_count_aggs))
    )
    date_spine = build_date_spine(
        valid_runs.agg(*named(date_min="min(run_date)", date_max="max(run_date)"))
    ).select("date_day")
    return date_spine.join(rolling_counts, "date_day", "left").fillna(0)
