"""Performance trends: best efforts within runs and interval session progress."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from stridelake.functions.numbers import nearest_integer
from stridelake.functions.sql import named
from stridelake.models.runs import RUN_ORDER, filter_valid_runs
from stridelake.operators.arrays import Series, apply_per_series
from stridelake.operators.ordered import with_prefix_aggregate
from stridelake.sources.scratch import materialize

BEST_EFFORT_DISTANCES_M = (400, 1000, 1609, 5000)


def find_first_gain_indices(values: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """For each gain and index, return the first later index with at least that increase, or `len(values)` if none.

    Values are not monotonic, so binary search does not apply. Instead, use binary lifting over a sparse
    table of range maxima, skipping each range whose maximum is still below the target.
    """
    length = len(values)
    indices = np.arange(length + 1)
    range_max = [np.append(values, np.inf)]
    while (stride := 1 << (len(range_max) - 1)) < length:
        range_max.append(
            np.maximum(
                range_max[-1], range_max[-1][np.minimum(indices + stride, length)]
            )
        )
    end_indices = np.tile(indices[1:], (len(gains), 1))
    for level in reversed(range(len(range_max))):
        end_indices += (
            range_max[level][end_indices] - values < gains[:, None]
        ) << level
    return end_indices


def _find_fastest_segments(
    run: Series, targets_m: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    elapsed_s = run["elapsed_s"]
    end_indices = find_first_gain_indices(run["decimetres"], 10 * np.array(targets_m))
    for target_m, durations in zip(
        targets_m, np.append(elapsed_s, np.inf)[end_indices] - elapsed_s
    ):
        start_index = durations.argmin()
        if np.isfinite(durations[start_index]):
            yield target_m, int(durations[start_index]), int(elapsed_s[start_index])


def compute_best_efforts(
    samples: DataFrame,
    runs: DataFrame,
    targets_m: Sequence[int] = BEST_EFFORT_DISTANCES_M,
) -> DataFrame:
    """Compute each valid run's fastest time over each target distance, without interpolating between samples.

    `is_record` flags a time faster than all of the athlete's earlier times at that distance.
    """
    # If the product overflows BIGINT, it is already a whole number and needs no rounding.
    decimetres_expr = (
        f"coalesce(double({nearest_integer('distance_m * 10')}), distance_m * 10)"
    )
    distance_samples = samples.filter("distance_m IS NOT NULL").select(
        "activity_id", "elapsed_s", *named(decimetres=decimetres_expr)
    )
    fastest_segments = apply_per_series(
        distance_samples,
        "activity_id",
        "elapsed_s",
        partial(_find_fastest_segments, targets_m=targets_m),
        "target_m int, best_time_s bigint, start_elapsed_s int",
    )
    best_efforts = materialize(
        filter_valid_runs(fastest_segments, runs, carry=["athlete_id", "run_date"])
    )
    return with_prefix_aggregate(
        best_efforts,
        ["athlete_id", "target_m"],
        RUN_ORDER,
        "min",
        "best_time_s",
        "record_s",
    ).selectExpr(
        "athlete_id",
        "activity_id",
        "run_date",
        "target_m",
        "best_time_s",
        "start_elapsed_s",
        "coalesce(best_time_s < record_s, true) AS is_record",
    )


def workout_progress(rep_facts: DataFrame) -> DataFrame:
    """Aggregate reps by session and standard distance, and attach the athlete's previous session at that distance."""
    sessions = materialize(
        rep_facts.filter("nominal_distance_m IS NOT NULL")
        .groupBy("athlete_id", "activity_id", "run_date", "nominal_distance_m")
        .agg(
            *named(
                reps="count(*)",
                avg_rep_time_s="avg(rep_time_s)",
                best_rep_time_s="min(rep_time_s)",
                first_rep_time_s="min_by(rep_time_s, rep_number)",
                last_rep_time_s="max_by(rep_time_s, rep_number)",
            )
        )
    )
    session_struct = "struct(run_date, activity_id, avg_rep_time_s)"
    partition_keys = ["athlete_id", "nominal_distance_m"]
    return with_prefix_aggregate(
        sessions, partition_keys, RUN_ORDER, "max", session_struct, "previous"
    ).select(
        *sessions.columns,
        *named(
            previous_activity_id="previous.activity_id",
            previous_avg_rep_time_s="previous.avg_rep_time_s",
        ),
    )
