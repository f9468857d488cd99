"""Per-run summaries of the sensor samples.

Watches sample at irregular intervals, so durations and heart-rate time are weighted by the gap to the next sample.
"""

from pyspark.sql import DataFrame

from stridelake.config import DEFAULT_HR_MAX, PLAUSIBLE_HR, ZONE_BOUNDS_PCT
from stridelake.functions.numbers import clamp, weighted_mean
from stridelake.functions.sql import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    literal,
    named,
    over,
)
from stridelake.operators.timeseries import sessionize, with_sample_weights

ZONES = range(1, len(ZONE_BOUNDS_PCT) + 2)
ZONE_COLUMNS = tuple(f"hr_zone_{zone}_s" for zone in ZONES)

# Above this speed an athlete counts as moving.
MIN_MOVING_SPEED_M_S = 0.5

# Maximum plausible running speed. A distance delta that implies a higher speed is a GPS glitch.
MAX_SPEED_M_S = 12.0


def run_window(frame: str = "") -> str:
    """Return a SQL window clause partitioned by run and ordered by elapsed time."""
    return over(["activity_id"], ["elapsed_s"], frame)


def seconds_where(condition: str) -> str:
    """Return a SQL aggregate that sums `sample_s` over samples matching `condition`, or 0 if none match."""
    return f"sum(IF({condition}, sample_s, 0))"


# Aggregates for the seconds in each heart-rate zone. Requires the `hr_zone` and `sample_s` columns.
TIME_IN_ZONES = {
    column: seconds_where(f"hr_zone = {zone}")
    for zone, column in zip(ZONES, ZONE_COLUMNS)
}


def with_sample_duration(samples: DataFrame) -> DataFrame:
    """Add `sample_s`, each sample's duration in seconds. A pause is attributed to the preceding sample."""
    return with_sample_weights(samples, ["activity_id"], "elapsed_s")


def with_hr_zone(samples: DataFrame, hr_max: int | str = DEFAULT_HR_MAX) -> DataFrame:
    """Add `hr_zone`, from 1 to 5, or null if heart rate is missing. `hr_max` is a number or a column name."""
    cases = " ".join(
        f"WHEN heart_rate_bpm < double({hr_max}) * {percent} / 100 THEN {zone}"
        for zone, percent in zip(ZONES, ZONE_BOUNDS_PCT)
    )
    return samples.select(
        "*",
        *named(
            hr_zone=f"CASE {cases} WHEN heart_rate_bpm IS NOT NULL THEN {ZONES[-1]} END"
        ),
    )


def sensor_metrics(
    samples: DataFrame,
    hr_max: int = DEFAULT_HR_MAX,
    min_speed_m_s: float = MIN_MOVING_SPEED_M_S,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Compute duration, heart-rate coverage, time in zones and aerobic decoupling for each recorded run.

    Decoupling is the relative drop in the speed to heart rate ratio from the first half to the second. It is
    unreliable with sparse heart-rate data, so it is null below `min_coverage`. The `_pct` columns are fractions.
    """
    is_moving = f"speed_m_s > {min_speed_m_s}"
    efficiency = "avg(try_divide(speed_m_s, heart_rate_bpm))"
    decoupling = "try_divide(early_efficiency - late_efficiency, early_efficiency)"
    flagged_samples = with_sample_duration(samples).select(
        "*",
        *named(
            is_late=f"elapsed_s >= max(elapsed_s) {run_window(UNBOUNDED_FRAME)} / 2"
        ),
    )
    return (
        with_hr_zone(flagged_samples, hr_max)
        .groupBy("activity_id")
        .agg(
            *named(
                sample_count="count(*)",
                stream_duration_s="sum(sample_s)",
                stream_moving_s=seconds_where(is_moving),
                hr_coverage_pct=f"{seconds_where('heart_rate_bpm IS NOT NULL')} / sum(sample_s)",
                avg_hr_time_weighted=weighted_mean("heart_rate_bpm", "sample_s"),
                **TIME_IN_ZONES,
                early_efficiency=f"{efficiency} FILTER (WHERE {is_moving} AND NOT is_late)",
                late_efficiency=f"{efficiency} FILTER (WHERE {is_moving} AND is_late)",
            )
        )
        .select(
            "*",
            *named(
                aerobic_decoupling_pct=f"IF(hr_coverage_pct >= {min_coverage}, {decoupling}, NULL)"
            ),
        )
        .drop("early_efficiency", "late_efficiency")
    )


def session_totals(
    samples: DataFrame,
    min_speed_m_s: float = MIN_MOVING_SPEED_M_S,
    period_s: int | None = None,
) -> DataFrame:
    """Compute each run's totals from its samples alone. If given, `period_s` sets a fixed duration per sample."""
    weighted = (
        with_sample_duration(samples)
        if period_s is None
        else samples.select("*", *named(sample_s=str(period_s)))
    )
    return (
        weighted.select(
            "*",
            *named(climb_m=f"altitude_m - lag(altitude_m) IGNORE NULLS {run_window()}"),
        )
        .groupBy("activity_id")
        .agg(
            *named(
                distance_m="max_by(distance_m, elapsed_s) FILTER (WHERE distance_m IS NOT NULL)",
                elapsed_time_s="int(max(elapsed_s))",
                moving_time_s=seconds_where(f"speed_m_s > {min_speed_m_s}"),
                avg_hr="round(avg(heart_rate_bpm), 1)",
                max_hr="max(heart_rate_bpm)",
                elev_gain_m="round(sum(greatest(climb_m, 0)), 1)",
            )
        )
    )


def high_hr_episodes(
    samples: DataFrame,
    hr_max: int = DEFAULT_HR_MAX,
    max_gap_s: int = 8,
    min_duration_s: int = 30,
) -> DataFrame:
    """Find sustained episodes in the top heart-rate zone, excluding implausible sensor spikes."""
    high_hr_samples = with_hr_zone(samples, hr_max).filter(
        f"hr_zone = {ZONES[-1]} AND heart_rate_bpm <= {PLAUSIBLE_HR[1]}"
    )
    return (
        sessionize(high_hr_samples, ["activity_id"], "elapsed_s", max_gap_s, "episode")
        .groupBy("activity_id", "episode")
        .agg(
            *named(
                start_s="int(min(elapsed_s))",
                end_s="int(max(elapsed_s))",
                samples="count(*)",
                avg_hr="avg(heart_rate_bpm)",
                max_hr="max(heart_rate_bpm)",
            )
        )
        .filter(f"bigint(end_s) - start_s >= {min_duration_s}")
        .drop("episode")
    )


def with_monotonic_distance(samples: DataFrame) -> DataFrame:
    """Compute `track_m`, a non-decreasing cumulative distance. Implausible deltas are estimated from speed."""
    step_s = f"elapsed_s - lag(elapsed_s) {run_window()}"
    step_m = f"distance_m - lag(distance_m) {run_window()}"
    is_plausible = f"step_m BETWEEN 0 AND {literal(MAX_SPEED_M_S)} * step_s"
    corrected_step_m = f"coalesce(IF({is_plausible}, step_m, {clamp('speed_m_s', 0.0, MAX_SPEED_M_S)} * step_s), 0)"
    return (
        samples.filter("distance_m IS NOT NULL")
        .select("*", *named(step_s=step_s, step_m=step_m))
        .select(
            "activity_id",
            "elapsed_s",
            *named(track_m=f"sum({corrected_step_m}) {run_window(CUMULATIVE_FRAME)}"),
        )
    )
