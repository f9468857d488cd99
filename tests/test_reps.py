"""Tests for rep detection, overrides, hints and best efforts on synthetic runs with known ground truth."""

import math
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stridelake.analysis.progress import find_first_gain_indices
from stridelake.models.reps import (
    compare_reps,
    detect_reps,
    snap_distance,
    workout_labels,
)
from stridelake.serving.hints import (
    current_hints,
    find_fastest_placement,
    parse_hints,
    reps_from_hint,
)
from stridelake.serving.overrides import apply_run_overrides
from tests.sheets import (
    LATER_SYNCED_AT,
    SYNCED_AT,
    frame,
    lap,
    make_logbook,
    raw_table,
    make_run_samples,
    rows,
    save,
    three_by_800,
)

INTERVALS, STEADY, PROGRESSION, WALK_BREAKS, GLITCHY, UNRECORDED = range(1, 7)


@pytest.fixture(scope="module")
def book(spark):
    glitchy_samples = make_run_samples(
        GLITCHY,
        lambda second: 4.0 if 400 <= second < 500 or 700 <= second < 900 else 3.4,
    )
    glitchy_samples[50]["distance_m"], glitchy_samples[600]["distance_m"] = "0", "9999"
    samples = [
        *make_run_samples(INTERVALS, three_by_800),
        *make_run_samples(STEADY, lambda second: 3 + 0.25 * math.sin(second / 90)),
        *make_run_samples(PROGRESSION, lambda second: 3 if second < 1000 else 4.5),
        *make_run_samples(WALK_BREAKS, lambda second: 3 if second % 180 < 120 else 1.2),
        *glitchy_samples,
    ]
    return make_logbook(
        spark,
        run_laps=[
            lap(activity_id, metres=4500, seconds=1500) for activity_id in range(1, 7)
        ],
        sensor_samples=samples,
    )


def test_detects_reps_only_in_interval_session(book):
    columns = (
        "activity_id",
        "rep_number",
        "nominal_distance_m",
        "rep_time_s",
        "recovery_time_s",
        "start_elapsed_s",
    )
    assert rows(book.reps, *columns, "gps_distance_m") == [
        (INTERVALS, 1, 800, 160.0, None, 299.0, 798.0),
        (INTERVALS, 2, 800, 160.0, 90.0, 549.0, 797.0),
        (INTERVALS, 3, 800, 160.0, 90.0, 799.0, 797.0),
    ]


def test_every_long_effort_is_a_rep_when_filters_are_disabled(book):
    rep_counts = dict(
        detect_reps(book.samples, book.activities, gates=False)
        .groupBy("activity_id")
        .count()
        .collect()
    )
    assert rep_counts == {
        INTERVALS: 3,
        STEADY: 3,
        PROGRESSION: 1,
        WALK_BREAKS: 9,
        GLITCHY: 2,
    }


def test_overrides_hide_and_force_reps(spark, book):
    override_records = [
        save(1, INTERVALS, "normal"),
        save(2, PROGRESSION, "workout"),
        save(3, WALK_BREAKS, None, at=LATER_SYNCED_AT),
        save(4, WALK_BREAKS, "workout"),
    ]
    overrides_df = raw_table(spark, "run_overrides", override_records)
    reps_df = apply_run_overrides(
        book.smoothed_speed, book.runs, book.usual_speed, overrides_df
    )
    assert rows(reps_df, "activity_id", "origin") == [(PROGRESSION, "forced")]


def test_snap_distance_uses_relative_tolerance(spark):
    efforts_df = frame(
        spark,
        [(metres,) for metres in (0, 727, 728, 879, 881, 1560)],
        "gps_distance_m double",
    )
    assert [nominal for _, nominal in rows(snap_distance(efforts_df))] == [
        None,
        None,
        800,
        800,
        None,
        1609,
    ]


def test_groups_non_consecutive_reps_into_sets(spark):
    reps_df = frame(
        spark,
        [(1, 1, 400, 80.1), (1, 2, 800, 170), (1, 3, 400, 80.2)],
        "activity_id bigint, rep_number int, rep_distance_m double, rep_time_s double",
    )
    assert rows(workout_labels(reps_df), "workout_rep_count", "workout_label") == [
        (3, "2 x 400 m + 1 x 800 m")
    ]
    comparisons = rows(
        compare_reps(reps_df), "rep_number", "rep_time_vs_avg_s", "is_fastest_rep"
    )
    assert comparisons == [(1, -0.1, True), (2, 0, True), (3, 0.1, False)]


def test_parses_hint_formats(spark):
    # Maps each hint to (parsed rep lengths, number of unparsed sets).
    expected = {
        "2 x 400": ([400, 400], 0),
        " 2X600m hard  ": ([600, 600], 0),
        "2 × 1k": ([1000, 1000], 0),
        "1.5K + 1,200+500": ([1500, 1200, 500], 0),
        "4 x 400 + 1 mile": ([400] * 4 + [1609.344], 0),
        "2 x (4 x 400)": ([400] * 8, 0),
        "1k + 2 x (400 m + 2 x 200 m)": ([1000, *[400, 200, 200] * 2], 0),
        "8 x 440 yd": ([440 * 0.9144] * 8, 0),
        "10 x 40": ([40] * 10, 0),
        "3 x 400 + 2 x 3 min": ([400] * 3, 1),
        "5 x 600 +": ([600] * 5, 1),
        **dict.fromkeys(
            ["5 x 1.5", "5 x 3 min", "8 x 30s", "4 x 2:30", "400-800", "hill reps?"],
            ([], 1),
        ),
        **dict.fromkeys(["0 x 400", "3 x 0", "3 x 0m", "1000 x 400"], ([], 1)),
    }
    parsed_df = parse_hints(
        frame(spark, [(hint,) for hint in expected], "rep_hint string")
    )
    assert {
        hint: (lengths, unparsed_count)
        for hint, lengths, unparsed_count in parsed_df.collect()
    } == expected


def test_newer_records_replace_or_clear_hints(spark):
    def make_hint(activity_id, hint, at=LATER_SYNCED_AT):
        return {
            "hint_id": activity_id,
            "athlete_id": 1,
            "activity_id": activity_id,
            "rep_hint": hint,
            "saved_at": at,
        }

    override_records = [
        save(activity_id, activity_id, "workout", "2 x 400")
        for activity_id in range(1, 7)
    ]
    override_records += [
        save(11, 1, "normal", at=LATER_SYNCED_AT),
        save(12, 2, None, at=LATER_SYNCED_AT),
        save(13, 3, "workout", at=LATER_SYNCED_AT),
    ]
    hints = [
        make_hint(4, None),
        make_hint(5, "3 x 400"),
        make_hint(6, "older", at=SYNCED_AT - timedelta(1)),
        make_hint(7, "1k"),
    ]
    current_hints_df = current_hints(
        raw_table(spark, "run_overrides", override_records),
        raw_table(spark, "rep_hints", hints),
    )
    assert rows(current_hints_df, "activity_id", "rep_hint") == [
        (3, "2 x 400"),
        (5, "3 x 400"),
        (6, "2 x 400"),
        (7, "1k"),
    ]


def test_no_reps_are_placed_for_partially_parsed_hint_or_normal_run(spark, book):
    override_records = [
        save(1, INTERVALS, "workout", "3 x 800 + 2 x 3 min"),
        save(2, STEADY, "normal", "2 x 400"),
    ]
    current_hints_df = current_hints(
        raw_table(spark, "run_overrides", override_records),
        raw_table(spark, "rep_hints"),
    )
    reps_df = reps_from_hint(book.samples, book.runs, current_hints_df)
    assert rows(reps_df, "activity_id", "status") == [
        (INTERVALS, "partly_read_hint"),
        (STEADY, "chosen_normal"),
    ]


def test_hints_locate_true_reps_and_report_status_for_every_hinted_run(spark, book):
    hints = {
        INTERVALS: "3 x 800",
        GLITCHY: "1 x 400 + 1 x 800",
        STEADY: "ladder",
        PROGRESSION: "9 x 1k",
    }
    hints |= {UNRECORDED: "2 x 200", 77: "2 x 200"}
    override_records = [
        save(activity_id, activity_id, "workout", hint)
        for activity_id, hint in hints.items()
    ]
    override_records.append(save(0, INTERVALS, "workout", "1 x 200"))
    current_hints_df = current_hints(
        raw_table(spark, "run_overrides", override_records),
        raw_table(spark, "rep_hints"),
    )
    reps_df = reps_from_hint(book.samples, book.runs, current_hints_df)
    assert rows(
        reps_df,
        "activity_id",
        "status",
        "start_elapsed_s",
        "rep_time_s",
        "recovery_time_s",
    ) == [
        (INTERVALS, "placed", 300, 160, None),
        (INTERVALS, "placed", 550, 160, 90),
        (INTERVALS, "placed", 800, 160, 90),
        (STEADY, "unreadable_hint", None, None, None),
        (PROGRESSION, "too_few_samples", None, None, None),
        (GLITCHY, "placed", 400, 100, None),
        (GLITCHY, "placed", 700, 200, 200),
        (UNRECORDED, "too_few_samples", None, None, None),
        (77, "no_valid_run", None, None, None),
    ]


@given(
    st.lists(st.integers(1, 9), min_size=1, max_size=12),
    st.lists(st.integers(1, 15), min_size=1, max_size=3),
)
def test_fastest_placement_matches_brute_force(steps, lengths):
    seconds = 2.0 * np.arange(len(steps))
    metres = np.cumsum(steps, dtype=float)
    total_times = []
    for starts in product(range(len(steps)), repeat=len(lengths)):
        ends = [
            np.interp(metres[i] + length, metres, seconds, right=np.inf)
            for i, length in zip(starts, lengths)
        ]
        if all(seconds[i] > end + 1 for end, i in zip(ends, starts[1:])):
            total_times.append(sum(ends) - seconds[list(starts)].sum())
    placement = find_fastest_placement(seconds, metres, lengths, pause_s=1)
    assert (sum(end - start for start, end in placement) or np.inf) == pytest.approx(
        min(total_times, default=np.inf)
    )


@given(
    st.lists(st.integers(-20, 60), min_size=1, max_size=70),
    st.lists(st.integers(1, 50), min_size=1, max_size=3),
)
def test_first_gain_indices_match_linear_scan(values, gains):
    end = len(values)
    expected = [
        [
            next((j for j in range(i + 1, end) if values[j] - values[i] >= gain), end)
            for i in range(end)
        ]
        for gain in gains
    ]
    assert (
        find_first_gain_indices(np.array(values, dtype=float), np.array(gains)).tolist()
        == expected
    )
