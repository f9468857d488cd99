"""Locate a run's reps from an athlete-provided hint, such as '4 x 800'.

A hint specifies the number, length and order of the reps, but not their positions. The reps are matched to
the segments of those lengths, in order and separated by a recovery gap, that minimise total time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from stridelake.config import RepRules
from stridelake.functions.sql import literal, named, over
from stridelake.functions.units import METRES_PER_UNIT, pace
from stridelake.models.sensors import with_monotonic_distance
from stridelake.operators.arrays import Series, apply_per_series
from stridelake.operators.dedupe import first_per_group
from stridelake.operators.frames import union_by_name
from stridelake.serving.overrides import get_latest_overrides

# Matches one set in a lowercased hint: an optional count and multiplication sign, a length and an optional unit.
HINT_SET_PATTERN = (
    r"^ ?(?:([1-9]\d{0,2}) ?[x×*] ?)?(\d{1,2},\d{3}|\d{1,5}(?:\.\d+)?) ?"
    r"(kms?|k|miles?|mi|yards?|yds?|metres?|meters?|m)?(?: (?:reps?|easy|steady|hard|fast))* ?$"
)
# Matches repeated rounds of parenthesised sets, such as '2 x (4 x 400)'.
HINT_ROUNDS_PATTERN = r"^ ?([1-9]\d?) ?[x×*] ?\(([^()]*)\) ?$"

METRES_PER_YARD = 0.9144

# Unitless lengths default to metres. Values below this are ambiguous (kilometres, miles or minutes) and are rejected.
MIN_UNITLESS_DISTANCE_M = 30


def current_hints(overrides: DataFrame, explorer_hints: DataFrame) -> DataFrame:
    """Return the active `rep_hint` for each run, whether saved with an override or entered in the run explorer.

    The latest record takes precedence. An empty explorer hint clears the hint, as does any non-'workout' override
    saved without one. `is_normal` indicates that the run's current override is 'normal'.
    """
    has_hint = "trim(rep_hint) != ''"
    override_hints = overrides.filter(
        f"{has_hint} OR run_type IS DISTINCT FROM 'workout'"
    )
    order_by = ["saved_at DESC", "hint_id DESC", "override_id DESC"]
    return (
        first_per_group(
            union_by_name([override_hints, explorer_hints]), ["activity_id"], order_by
        )
        .filter(has_hint)
        .join(get_latest_overrides(overrides), "activity_id", "left")
        .select(
            "athlete_id",
            "activity_id",
            "rep_hint",
            *named(is_normal="chosen_type <=> 'normal'"),
        )
    )


def parse_hints(hints: DataFrame) -> DataFrame:
    """Parse `rep_hint`, adding `lengths_m` (one per parsed rep) and `unread_sets` (the count of unparseable sets)."""

    def extract(column: str, pattern: str, group: int) -> str:
        return f"regexp_extract({column}, {literal(pattern)}, {group})"

    normalised_hint = r"lower(regexp_replace(rep_hint, r'\s+', ' '))"
    rounds = f"flatten(array_repeat(split({extract('term', HINT_ROUNDS_PATTERN, 2)}, '[+]'), int({extract('term', HINT_ROUNDS_PATTERN, 1)})))"
    sets = f"""flatten(transform(
        split({normalised_hint}, '[+](?![^(]*[)])'), term -> IF(term RLIKE {literal(HINT_ROUNDS_PATTERN)}, {rounds}, array(term))))"""

    count, length, unit = (
        extract("spelled", HINT_SET_PATTERN, group) for group in (1, 2, 3)
    )
    length_value = f"try_cast(replace({length}, ',') AS DOUBLE)"
    length_m = f"""{length_value} * CASE
        WHEN {unit} LIKE 'mi%' THEN {literal(METRES_PER_UNIT['mi'])}
        WHEN {unit} LIKE 'k%' THEN {literal(METRES_PER_UNIT['km'])}
        WHEN {unit} LIKE 'y%' THEN {literal(METRES_PER_YARD)}
        WHEN {unit} != '' OR {length_value} >= {MIN_UNITLESS_DISTANCE_M} THEN 1 END"""
    rep_lengths = f"IF({length_m} > 0, array_repeat({length_m}, coalesce(try_cast({count} AS INT), 1)), NULL)"
    return hints.select(
        "*", *named(sets=f"transform({sets}, spelled -> {rep_lengths})")
    ).select(
        *hints.columns,
        *named(
            lengths_m="flatten(array_compact(sets))",
            unread_sets="size(sets) - size(array_compact(sets))",
        ),
    )


def find_fastest_placement(
    elapsed_s: np.ndarray, distance_m: np.ndarray, lengths: list[float], pause_s: float
) -> list[tuple[float, float]]:
    """Return the rep start and end times that minimise total time, or an empty list if the reps do not fit.

    Reps start on a sample and their end times are interpolated. Uses dynamic programming backwards from the
    last rep: `suffix_min[i]` is the minimum total time for the remaining reps, starting at sample i or later.
    """
    if sum(lengths) > distance_m[-1] - distance_m[0]:
        return []
    suffix_min = np.zeros(len(elapsed_s) + 1)
    candidates = []
    for length in reversed(lengths):
        end_times = np.interp(distance_m + length, distance_m, elapsed_s, right=np.inf)
        next_indices = np.searchsorted(elapsed_s, end_times + pause_s, side="right")
        total_times = end_times - elapsed_s + suffix_min[next_indices]
        candidates.append((total_times, end_times, next_indices))
        suffix_min = np.append(np.minimum.accumulate(total_times[::-1])[::-1], np.inf)
    if np.isinf(suffix_min[0]):
        return []

    intervals, earliest_idx = [], 0
    for total_times, end_times, next_indices in reversed(candidates):
        start_idx = earliest_idx + total_times[earliest_idx:].argmin()
        intervals.append((float(elapsed_s[start_idx]), float(end_times[start_idx])))
        earliest_idx = next_indices[start_idx]
    return intervals


def _place_reps(
    run: Series, pause_s: float
) -> Iterator[tuple[int, float, float, float]]:
    # The hint is passed as one extra row with a null time, which sorts first, to avoid copying it to every sample.
    lengths = list(run["lengths_m"][0])
    elapsed_s = run["elapsed_s"][1:]
    distance_m = run["track_m"][1:]
    intervals = (
        find_fastest_placement(elapsed_s, distance_m, lengths, pause_s)
        if len(elapsed_s)
        else []
    )
    for rep_number, (length, (start, end)) in enumerate(zip(lengths, intervals), 1):
        yield rep_number, length, start, end


def reps_from_hint(
    samples: DataFrame, runs: DataFrame, hints: DataFrame, rules: RepRules = RepRules()
) -> DataFrame:
    """Return one row per rep for each hint from `current_hints`, or one row whose `status` explains why it has none.

    Reps are placed only for fully parsed hints.
    `speed_vs_run` is rep speed divided by the run's average. A value near 1 suggests the hint does not match the run.
    """
    run_lookup = runs.selectExpr(
        "activity_id", "athlete_id AS owner", "is_valid_run", "avg_pace_s_per_km"
    )
    hints = parse_hints(hints).join(run_lookup, "activity_id", "left")
    valid_hints = hints.filter(
        "is_valid_run AND NOT is_normal AND unread_sets = 0"
    ).select("activity_id", "lengths_m")
    tracks = with_monotonic_distance(
        samples.join(valid_hints, "activity_id", "left_semi")
    )
    placed_reps = apply_per_series(
        tracks.unionByName(valid_hints, allowMissingColumns=True),
        "activity_id",
        "elapsed_s",
        partial(_place_reps, pause_s=rules.merge_gap_s),
        "rep_number int, length_m double, start_s double, end_s double",
    ).select(
        "*",
        *named(
            pace_s_per_km=pace("end_s - start_s", "length_m"),
            recovery_s=f"start_s - lag(end_s) {over(['activity_id'], ['rep_number'])}",
        ),
    )
    status = """CASE
        WHEN rep_number IS NOT NULL THEN 'placed'
        WHEN is_normal THEN 'chosen_normal'
        WHEN size(lengths_m) = 0 THEN 'unreadable_hint'
        WHEN unread_sets > 0 THEN 'partly_read_hint'
        WHEN is_valid_run THEN 'too_few_samples'
        ELSE 'no_valid_run' END"""
    return hints.join(placed_reps, "activity_id", "left").selectExpr(
        "coalesce(owner, athlete_id) AS athlete_id",
        "activity_id",
        "rep_hint",
        f"{status} AS status",
        "rep_number",
        "start_s AS start_elapsed_s",
        "round(end_s - start_s, 1) AS rep_time_s",
        "round(length_m) AS rep_distance_m",
        "pace_s_per_km",
        "round(recovery_s, 1) AS recovery_time_s",
        "try_divide(avg_pace_s_per_km, pace_s_per_km) AS speed_vs_run",
    )
