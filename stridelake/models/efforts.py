"""Detect efforts (the fast segments of a run) from speed alone.

The pipeline smooths speed, computes a per-run threshold, sessionizes fast samples into efforts, averages
raw speed in and around each effort, and interpolates its boundaries. Every step is a window or
aggregation within a run, so the pipeline scans the samples once and adds no joins or shuffles.
"""

from pyspark.sql import Column, DataFrame

from stridelake.config import RepRules
from stridelake.functions.numbers import at_least, interpolate, quantile_of_sorted
from stridelake.functions.sql import UNBOUNDED_FRAME, literal, literals, named, over
from stridelake.models.sensors import run_window
from stridelake.operators.timeseries import sessionize

EFFORT_KEYS = ("activity_id", "effort_id")

# The effort context includes nearby samples, so restrict heart rate to the effort's own fast samples.
_HEART_RATE_AGGS = {
    "avg_hr": "avg(heart_rate_bpm) FILTER (WHERE is_own)",
    "max_hr": "max(heart_rate_bpm) FILTER (WHERE is_own)",
}


def smooth_speed(samples: DataFrame, rules: RepRules = RepRules()) -> DataFrame:
    """Drop samples with null speed or distance and add `smooth_speed`, a centred, time-based moving average."""
    half_window_s = rules.smooth_half_window_s
    centred_window = run_window(
        f"RANGE BETWEEN {half_window_s} PRECEDING AND {half_window_s} FOLLOWING"
    )
    return samples.filter(
        "speed_m_s IS NOT NULL AND distance_m IS NOT NULL"
    ).selectExpr(
        "activity_id",
        "elapsed_s",
        "distance_m",
        "heart_rate_bpm",
        "speed_m_s",
        f"avg(speed_m_s) {centred_window} AS smooth_speed",
    )


def _moving_speed(rules: RepRules) -> str:
    return f"IF({at_least(literal(rules.moving_speed_m_s), 'smooth_speed')}, NULL, smooth_speed)"


def _threshold_columns(
    easy_speed: str, fast_speed: str, rules: RepRules
) -> list[Column]:
    return named(
        easy_speed=easy_speed,
        fast_speed=fast_speed,
        threshold_speed=f"({easy_speed} + {fast_speed}) / 2",
        has_contrast=f"coalesce({at_least(fast_speed, f'{literal(rules.min_contrast)} * {easy_speed}')}, false)",
    )


def compute_speed_thresholds(
    smoothed: DataFrame, rules: RepRules = RepRules()
) -> DataFrame:
    """Compute each run's easy and fast speeds, their midpoint, and whether they differ enough for a workout."""
    easy, fast = (
        quantile_of_sorted("speeds", quantile)
        for quantile in (rules.easy_quantile, rules.fast_quantile)
    )
    return (
        smoothed.groupBy("activity_id")
        .agg(*named(speeds=f"sort_array(collect_list({_moving_speed(rules)}))"))
        .select(
            "activity_id",
            *named(moving_samples="bigint(size(speeds))"),
            *_threshold_columns(easy, fast, rules),
        )
    )


def flag_fast_samples(smoothed: DataFrame, rules: RepRules = RepRules()) -> DataFrame:
    """Add per-run thresholds, using a window to avoid a join, and set `is_fast` at or above the midpoint."""
    probabilities = literals([rules.easy_quantile, rules.fast_quantile])
    quantiles = f"percentile({_moving_speed(rules)}, array({probabilities})) {run_window(UNBOUNDED_FRAME)}"
    return (
        smoothed.select("*", *named(quantiles=quantiles))
        .select(
            *smoothed.columns,
            *_threshold_columns("quantiles[0]", "quantiles[1]", rules),
        )
        .select(
            "*",
            *named(
                is_fast=f"coalesce({at_least('smooth_speed', 'threshold_speed')}, false)"
            ),
        )
    )


def number_efforts(
    flagged: DataFrame, rules: RepRules = RepRules(), output_col: str = "effort_id"
) -> DataFrame:
    """Sessionize fast samples into numbered efforts. A brief drop in speed does not end an effort."""
    return sessionize(
        flagged,
        ["activity_id"],
        "elapsed_s",
        rules.merge_gap_s,
        output_col,
        member="is_fast",
    )


def build_effort_context(flagged: DataFrame, rules: RepRules = RepRules()) -> DataFrame:
    """Return one row per effort and sample in or near it, with the effort's time range and mean raw speeds.

    `is_own` flags the effort's own fast samples. A sample near two efforts is duplicated for both.
    """
    effort_window = over(EFFORT_KEYS)

    def mean_speed(start: str, end: str) -> str:
        return f"avg(IF(elapsed_s BETWEEN {start} AND {end}, speed_m_s, NULL)) {effort_window}"

    trim_s = rules.core_trim_s
    min_offset_s = rules.beside_from_s
    max_offset_s = rules.beside_to_s
    core_speed = mean_speed(f"first_fast_s + {trim_s}", f"last_fast_s - {trim_s}")
    return (
        _assign_samples_to_efforts(flagged, rules)
        .select(
            "*",
            *named(
                first_fast_s=f"min(IF(is_own, elapsed_s, NULL)) {effort_window}",
                last_fast_s=f"max(IF(is_own, elapsed_s, NULL)) {effort_window}",
            ),
        )
        .select(
            "*",
            *named(
                rep_speed=f"coalesce({core_speed}, {mean_speed('first_fast_s', 'last_fast_s')})",
                before_speed=mean_speed(
                    f"first_fast_s - {max_offset_s}", f"first_fast_s - {min_offset_s}"
                ),
                after_speed=mean_speed(
                    f"last_fast_s + {min_offset_s}", f"last_fast_s + {max_offset_s}"
                ),
            ),
        )
    )


def _assign_samples_to_efforts(flagged: DataFrame, rules: RepRules) -> DataFrame:
    """Explode each sample into one row per nearby effort, avoiding a join from efforts back to samples.

    Effort IDs increase with time, so nearby efforts form a contiguous ID range bounded by running maxima.
    The range may start one effort early; downstream steps filter by time and ignore the extra row.
    """
    radius_s = max(rules.beside_to_s, rules.edge_search_s)
    lookback_window = run_window(
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {radius_s + 1} PRECEDING"
    )
    lookahead_window = run_window(
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {radius_s} FOLLOWING"
    )
    has_ended = f"elapsed_s - max(IF(is_fast, elapsed_s, NULL)) {lookback_window} > {radius_s + rules.merge_gap_s}"
    lag_lead_exprs = {
        f"{prefix}_{suffix}": f"{function}({column}) {run_window()}"
        for prefix, function in (("previous", "lag"), ("next", "lead"))
        for suffix, column in (
            ("s", "elapsed_s"),
            ("m", "distance_m"),
            ("speed", "speed_m_s"),
        )
    }
    return (
        number_efforts(flagged, rules, "own_effort")
        .select(
            "*",
            *named(
                first_in_reach=f"coalesce(max(own_effort) {lookback_window} + int({has_ended}), 1)",
                last_in_reach=f"max(own_effort) {lookahead_window}",
                **lag_lead_exprs,
            ),
        )
        .filter("first_in_reach <= last_in_reach")
        .select(
            "*", *named(effort_id="explode(sequence(first_in_reach, last_in_reach))")
        )
        .select("*", *named(is_own="own_effort <=> effort_id"))
    )


def summarize_efforts(context: DataFrame) -> DataFrame:
    """Aggregate to one row per effort: time range, heart rate, and mean speed during, before and after it."""
    return context.groupBy(*EFFORT_KEYS).agg(
        *named(
            first_fast_s="int(first(first_fast_s))",
            last_fast_s="int(first(last_fast_s))",
            **_HEART_RATE_AGGS,
            rep_speed="first(rep_speed)",
            before_speed="first(before_speed)",
            after_speed="first(after_speed)",
        )
    )


def interpolate_effort_boundaries(
    context: DataFrame, rules: RepRules = RepRules()
) -> DataFrame:
    """Return one row per effort with its start and end time and distance, interpolated between samples.

    The per-run threshold would truncate a rep whenever recoveries are slower than easy pace. Instead, each
    boundary is where raw speed crosses the midpoint of the effort's speed and the speed on that side.
    """
    crossings = context.select(
        "*",
        *named(
            start_level="(coalesce(before_speed, rep_speed) + rep_speed) / 2",
            end_level="(coalesce(after_speed, rep_speed) + rep_speed) / 2",
        ),
    ).select(
        "*",
        *named(
            rises="previous_speed < start_level AND speed_m_s >= start_level",
            rise_s=interpolate(
                "start_level",
                ("previous_speed", "previous_s"),
                ("speed_m_s", "elapsed_s"),
            ),
            falls="speed_m_s >= end_level AND next_speed < end_level",
            fall_s=interpolate(
                "end_level", ("speed_m_s", "elapsed_s"), ("next_speed", "next_s")
            ),
        ),
    )
    rise_m = interpolate(
        "rise_s", ("previous_s", "previous_m"), ("elapsed_s", "distance_m")
    )
    fall_m = interpolate("fall_s", ("elapsed_s", "distance_m"), ("next_s", "next_m"))

    def find_nearest_crossing(
        condition: str, boundary_col: str, value: str, fallback: str
    ) -> str:
        # Offset the boundary by 0.25 s so that ties between equidistant samples resolve to the earlier one.
        is_candidate = (
            f"{condition} AND abs(elapsed_s - {boundary_col}) <= {rules.edge_search_s}"
        )
        crossing = f"min_by({value}, abs(elapsed_s - {boundary_col} + 0.25D)) FILTER (WHERE {is_candidate})"
        return f"coalesce({crossing}, max({fallback}) FILTER (WHERE elapsed_s = {boundary_col}))"

    return crossings.groupBy(*EFFORT_KEYS).agg(
        *named(
            start_s=find_nearest_crossing(
                "rises", "first_fast_s", "rise_s", "elapsed_s"
            ),
            end_s=find_nearest_crossing("falls", "last_fast_s", "fall_s", "elapsed_s"),
            start_distance_m=find_nearest_crossing(
                "rises", "first_fast_s", rise_m, "distance_m"
            ),
            end_distance_m=find_nearest_crossing(
                "falls", "last_fast_s", fall_m, "distance_m"
            ),
            **_HEART_RATE_AGGS,
            has_contrast="first(has_contrast)",
        )
    )


def find_efforts(
    samples: DataFrame, rules: RepRules = RepRules(), needs_contrast: bool = True
) -> DataFrame:
    """Run the full detection pipeline, from staged samples to efforts with interpolated boundaries."""
    flagged = flag_fast_samples(smooth_speed(samples, rules), rules)
    return interpolate_effort_boundaries(
        build_effort_context(
            flagged.filter("has_contrast") if needs_contrast else flagged, rules
        ),
        rules,
    )
