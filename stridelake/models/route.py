"""Segment sensor samples by distance to build the route mart and derive splits for runs exported without them."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from stridelake.functions.numbers import TOLERANCE
from stridelake.functions.sql import named, over
from stridelake.functions.units import METRES_PER_UNIT, pace, pace_text, unit_metres
from stridelake.models.runs import filter_valid_runs
from stridelake.operators.arrays import Series, apply_per_series


def distance_buckets(samples: DataFrame, segment_m: float = 100) -> DataFrame:
    """Return end distance, end time, mean altitude and mean heart rate per run and non-empty `segment_m` bucket."""
    return (
        samples.filter("distance_m IS NOT NULL")
        .groupBy(
            "activity_id", *named(segment_index=f"floor(distance_m / {segment_m})")
        )
        .agg(
            *named(
                distance_m="max(distance_m)",
                end_s="max(elapsed_s)",
                altitude_m="avg(altitude_m)",
                avg_hr="avg(heart_rate_bpm)",
            )
        )
    )


def route_profile(buckets: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the route mart: pace, altitude and heart rate along each valid run, downsampled for plotting.

    Each segment is measured from the end of the previous one, even if that one is dropped for having zero length.
    """
    segment_window = over(["activity_id"], ["segment_index"])
    segments = buckets.select(
        "*",
        *named(
            length_m=f"distance_m - lag(distance_m, 1, 0) {segment_window}",
            duration_s=f"end_s - lag(end_s, 1, 0) {segment_window}",
        ),
    )
    return filter_valid_runs(
        segments.filter("length_m > 0"), runs, carry=["athlete_id"]
    ).selectExpr(
        "athlete_id",
        "activity_id",
        "segment_index",
        "distance_m",
        f"{pace('duration_s', 'length_m')} AS pace_s_per_km",
        "altitude_m",
        "avg_hr",
    )


def find_split_ends(completed_units: np.ndarray) -> list[int]:
    """Return the indices of samples that end a split, given the whole distance units completed at each sample.

    Each split boundary depends on the previous one, which a window function cannot express. The loop visits
    groups of consecutive samples with equal `completed_units` and closes pending splits, one per sample.
    """
    last_index = len(completed_units) - 1
    if last_index < 1:
        return []
    end_indices: list[int] = []
    for start, stop in pairwise(
        [1, *(np.flatnonzero(np.diff(completed_units[1:])) + 2), last_index + 1]
    ):
        n_pending = int(completed_units[start]) - len(end_indices)
        end_indices.extend(range(start, stop)[: max(n_pending, 0)])
    return (
        end_indices if end_indices[-1:] == [last_index] else [*end_indices, last_index]
    )


def _compute_run_splits(run: Series, units: Sequence[str]) -> Iterator[tuple]:
    seconds = run["elapsed_s"]
    metres = run["distance_m"]
    heart_rates = run["heart_rate_bpm"]
    for unit in units:
        end_indices = find_split_ends(
            np.floor((metres + TOLERANCE) / METRES_PER_UNIT[unit])
        )
        for split_number, (start, end) in enumerate(pairwise([0, *end_indices]), 1):
            readings = heart_rates[start : end + 1]
            readings = readings[~np.isnan(readings)]
            mean_hr = readings.mean() if len(readings) else None
            yield unit, split_number, metres[end] - metres[start], int(
                seconds[end]
            ) - int(seconds[start]), mean_hr


def build_splits_from_samples(
    samples: DataFrame, units: Sequence[str] = tuple(METRES_PER_UNIT)
) -> DataFrame:
    """Derive splits from samples. Split n ends at the first sample after its start that is at or past n units.

    A sample ends at most one split, so after a jump in distance each subsequent sample closes one pending
    split until none remain. Splits with non-positive length are dropped without renumbering the rest.
    """
    splits = apply_per_series(
        samples.filter("distance_m IS NOT NULL").select(
            "activity_id", "elapsed_s", "distance_m", "heart_rate_bpm"
        ),
        "activity_id",
        "elapsed_s",
        partial(_compute_run_splits, units=units),
        "split_unit string, split_number int, length_m double, elapsed_time_s bigint, mean_hr double",
    )
    metres_per_unit = unit_metres("split_unit")
    # Use whole millimetres so both operands are exact and floating-point error cannot floor a pace one second too low.
    floored_pace = f"floor(elapsed_time_s * rint({metres_per_unit} * 1000) / rint(distance_m * 1000))"
    return (
        splits.select("*", *named(distance_m="round(length_m, 1)"))
        .filter("distance_m > 0")
        .select(
            "activity_id",
            "split_unit",
            "split_number",
            "distance_m",
            "elapsed_time_s",
            *named(
                pace_s_per_unit=f"elapsed_time_s / distance_m * {metres_per_unit}",
                pace_text=pace_text(floored_pace),
                avg_hr="round(mean_hr, 1)",
            ),
        )
    )
