"""Test the analysis and audit jobs on small inputs with hand-calculated expected results."""

from datetime import date

import numpy as np
import pytest
from pytest import approx

from stridelake.cli import available_jobs
from tests.sheets import (
    LATER_SYNCED_AT,
    day,
    goals,
    lap,
    logged,
    make_run_samples,
    rows,
    sample,
    split,
    three_by_800,
    write_tables,
)

TARGETS = goals(
    {
        "Calories (3/2/26 - 3/4/26)": 2000,
        "Protein (g) (3/2/26 - 3/4/26)": 100,
        "Calories (3/5/26 - present)": 3000,
    }
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs the named job on the given rows."""
    return lambda job_name, **tables: available_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_route_segments_are_measured_from_previous_segment_end(run):
    track = [(0, 0, 100), (20, 80, 120), (50, 180, None), (110, 330, 150)]
    samples = [
        sample(run_id, second, metres, hr=hr)
        for run_id in (1, 2)
        for second, metres, hr in track
    ]
    profile_df = run(
        "route_profile", run_laps=[lap(1), lap(2, metres=150)], sensor_samples=samples
    )
    assert rows(
        profile_df,
        "activity_id",
        "segment_index",
        "distance_m",
        "pace_s_per_km",
        "avg_hr",
    ) == [
        (1, 0, 80, 250, 110),
        (1, 1, 180, 300, None),
        (1, 3, 330, 400, 150),
    ]


def test_period_rollup_applies_date_range_week_start_and_unit_settings(run):
    settings = {
        "athlete_id": 1,
        "distance_unit": "mi",
        "week_starts_on": "sunday",
        "range_preset": "7",
    }
    laps = [
        lap(1, day(1)),
        lap(2, day(2), 4000, 1200),
        lap(3, day(5), 6000, 1800),
        lap(4, day(8), 2000, 500),
    ]
    result_df = run("period_rollup", run_laps=laps, athlete_settings=[settings])
    assert rows(
        result_df, "week_start", "runs", "run_distance", "avg_pace_s_per_unit"
    ) == [
        (day(-1), 2, approx(6.213712), approx(482.8032)),
        (day(6), 1, approx(1.242742), approx(402.336)),
    ]


def test_load_ramp_lasts_while_long_run_is_in_acute_window(run):
    # 1 km a day except for one 8 km run: 14 km in the 7-day window versus 35 km in the 28-day window.
    laps = [lap(n, day(n), 8000 if n == 30 else 1000) for n in range(40)]
    assert rows(run("load_ramp_episodes", run_laps=laps)) == [
        (1, day(30), day(36), 7, 1.6, 14, False)
    ]


def test_gap_history_includes_only_long_gaps_with_nutrition_logs(run):
    laps = [lap(n, day(n)) for n in (0, 7, 15, 40)]
    dailies = [
        logged(day(3)),
        logged(day(7)),
        logged(day(8), day_type="Run Only"),
        logged(day(14)),
        logged(day(60)),
    ]
    assert rows(run("run_gap_history", run_laps=laps, nutrition_dailies=dailies)) == [
        (1, day(7), day(15), 8, 2, 1)
    ]


def test_weekly_hr_zones_use_athlete_hr_max(run):
    samples = [
        sample(1, second, hr=hr)
        for second, hr in [(0, 119), (2, 120), (5, None), (9, 179), (14, 180)]
    ]
    settings = [{"athlete_id": 1, "hr_max": 200}]
    result_df = run(
        "weekly_hr_zones",
        run_laps=[lap(1, day(6))],
        sensor_samples=samples,
        athlete_settings=settings,
    )
    assert rows(result_df) == [(1, day(0), 200, 1, 2, 3, 0, 5, 1, 4)]


def test_decoupling_trend_aggregates_by_month(run):
    # At constant speed, a heart rate change from a to b gives a decoupling of 1 - a / b.
    runs = {1: (day(0), 150, 150), 2: (day(1), 120, 150), 3: (day(70), 135, 150)}
    samples = [
        sample(n, t, speed=3, hr=hr_by_half[t // 2])
        for n, (_, *hr_by_half) in runs.items()
        for t in range(4)
    ]
    result_df = run(
        "decoupling_trend",
        run_laps=[lap(n, run_date) for n, (run_date, *_) in runs.items()],
        sensor_samples=samples,
    )
    assert rows(result_df) == [
        (1, date(2026, 3, 1), 2, approx(0.1), 0.5, None),
        (1, date(2026, 5, 1), 1, approx(0.1), 0, approx(0.1)),
    ]


def test_workout_progress_compares_with_previous_session_by_date(run):
    laps = [lap(1, day(7), 4500, 1500), lap(2, day(0), 4500, 1500)]
    samples = make_run_samples(1, three_by_800) + make_run_samples(
        2, lambda second: three_by_800(second) if second < 800 else 3.0
    )
    result_df = run("workout_progress", run_laps=laps, sensor_samples=samples)
    assert rows(
        result_df,
        "activity_id",
        "reps",
        "avg_rep_time_s",
        "previous_activity_id",
        "previous_avg_rep_time_s",
    ) == [
        (1, 3, 160, 2, 160),
        (2, 2, 160, None, None),
    ]


def test_adherence_is_aggregated_per_goal_window(run):
    dailies = [
        logged(day(0), 2200, protein=95),
        logged(day(2), 1700),
        logged(day(1), day_type="Run Only"),
    ]
    assert rows(
        run(
            "goal_window_adherence",
            nutrition_dailies=dailies,
            nutrition_goals=[TARGETS],
        )
    ) == [
        (1, "Rest|2026-03-02", day(0), day(3), 2000, 2, 1950, 95, 0.5, 0.5),
        (1, "Rest|2026-03-05", day(3), None, 3000, 0, None, None, None, None),
    ]


def test_streaming_adherence_uses_latest_record_and_goal_effective_on_log_date(run):
    dailies = [
        logged(day(2), 2100, protein=94, synced_at=LATER_SYNCED_AT),
        logged(day(2), 1, protein=100),
        logged(day(3), 2100),
    ]
    result_df = run(
        "stream_goal_adherence", nutrition_dailies=dailies, nutrition_goals=[TARGETS]
    )
    assert rows(
        result_df, "log_date", "calories_goal", "hit_protein_goal", "hit_calorie_goal"
    ) == [
        (day(2), 2000, False, True),
        (day(3), 3000, None, False),
    ]


def test_energy_balance_accumulates_across_weeks(run):
    intake = [(0, 2000, 2500), (1, 2400, 2500), (2, 9000, None), (14, 2700, 2500)]
    dailies = [
        logged(day(n), calories, maintenance_calories=maintenance)
        for n, calories, maintenance in intake
    ]
    result_df = run(
        "weekly_energy_balance",
        nutrition_dailies=dailies,
        run_laps=[lap(1, day(6), 5005), lap(2, day(7))],
    )
    assert rows(result_df) == [
        (1, day(0), 2, 4400, 5000, -600, -600, 5.01),
        (1, day(14), 1, 2700, 2500, 200, -400, 0),
    ]


def test_day_types_are_validated_only_within_run_history(run):
    laps = [lap(1, day(0)), lap(2, day(1), 100), lap(3, day(3))]
    day_types = ["Rest", "Run Only", "run only", "Lift + Run", "Run Only"]
    dailies = [
        logged(day(n), day_type=day_type) for n, day_type in enumerate(day_types)
    ]
    assert rows(
        run("day_type_mismatches", run_laps=laps, nutrition_dailies=dailies)
    ) == [
        (1, day(0), "Rest", 1, "run_unplanned"),
        (1, day(1), "Run Only", 0, "run_missing"),
    ]


def test_speed_is_joined_to_previous_day_carbs(run):
    # Four runs at baseline speed after 200 g of carbs, and one 25% faster after 450 g.
    laps = [lap(n, day(2 * n), seconds=1200 if n == 4 else 1500) for n in range(5)]
    dailies = [logged(day(2 * n - 1), carbs=450 if n == 4 else 200) for n in range(5)]
    result_df = run(
        "fueling_vs_speed",
        run_laps=laps,
        nutrition_dailies=[*dailies, logged(day(8), carbs=0)],
    )
    assert rows(result_df) == [(1, 5, 250, approx(1.05), approx(1))]


def test_endurance_curve_recovers_power_law_parameters(run):
    laps = [lap(km, metres=1000 * km, seconds=240 * km**1.1) for km in (2, 3, 5, 8, 20)]
    result_df = run(
        "fit_endurance_curve", run_laps=[*laps, lap(99, metres=1000, seconds=9)]
    )
    assert rows(result_df) == [
        (1, 5, approx(1.1), approx(240), approx(1409.543), approx(3021.421))
    ]


def test_pace_audit_compares_text_with_recomputed_pace(run):
    splits = [
        split(1, number, pace=text)
        for number, text in enumerate(["5.00", "5.06", "5.1", "5:00", None])
    ]
    result_df = run(
        "pace_text_audit", km_splits=[*splits, split(1, 9, metres=0, pace="5.00")]
    )
    assert rows(result_df) == [(1, "km", 6, 2, 3, 1, 10)]


def test_reconciles_sensor_totals_with_reported_totals(run):
    samples = [
        sample(n, 60, metres) for n, metres in enumerate([5100, 4899, 5101, None, 5000])
    ]
    result_df = run(
        "reconcile_sensor_totals",
        run_laps=list(map(lap, range(4))),
        sensor_samples=samples,
    )
    expected_verdicts = ["match", "samples_short", "samples_long", "unknown"]
    assert rows(result_df, "activity_id", "verdict") == list(
        enumerate(expected_verdicts)
    )


def test_split_drift_flags_exactly_the_faulty_splits(run):
    # Five 1 km splits, the second at half the speed of the others.
    split_times_s = {1: 250, 2: 500, 3: 250, 4: 250, 5: 250}
    splits_by_run = {
        1: [*split_times_s],
        2: [1, 3, 4, 5],
        3: [1, 2, 3, 3, 4, 5],
        4: [1, 2, 4, 5],
        5: [2, 3],
        6: [*split_times_s],
    }
    splits = [
        split(n, number, seconds=split_times_s[number])
        for n, numbers in splits_by_run.items()
        for number in numbers
    ]
    # Simulate a partial upload: the last run's samples end in its third kilometre.
    samples = [
        row
        for n in splits_by_run
        for row in make_run_samples(
            n, lambda t: 2.0 if 250 <= t < 750 else 4.0, 900 if n == 6 else 1502
        )
    ]
    result_df = run(
        "split_drift",
        run_laps=list(map(lap, splits_by_run)),
        km_splits=[*splits, split(4, 3, 1200, 250)],
        sensor_samples=samples,
    )
    assert rows(
        result_df.filter("fault IS NOT NULL"),
        "activity_id",
        "split_number",
        "last_split_number",
        "fault",
    ) == [
        (2, 2, 2, "missing"),
        (3, 3, 3, "repeated"),
        (4, 3, 3, "mismeasured"),
        (5, 1, 1, "missing"),
        (5, 4, 5, "missing"),
    ]
    drifts = rows(
        result_df.filter("activity_id IN (4, 6)"),
        "activity_id",
        "split_number",
        "drift_m",
    )
    assert [drift for *_, drift in drifts] == approx(
        [0, 0, 200, 0, 0, 0, 0, None, None, None]
    )


def test_weighted_load_matches_ewma_recurrence_over_1800_years(run):
    # The first run's year is mistyped.
    load_df = run(
        "weighted_training_load", run_laps=[lap(1, "0226-03-02"), lap(2, day(0))]
    )
    actual = load_df.toArrow().sort_by("date_day")
    expected_chronic_km = [0.0]
    for km in actual["run_km"].to_pylist():
        expected_chronic_km.append(2 / 29 * km + 27 / 29 * expected_chronic_km[-1])
    assert actual.num_rows == (day(0) - date(226, 3, 2)).days + 1
    assert np.allclose(
        actual["chronic_km"], expected_chronic_km[1:], rtol=1e-9, atol=1e-300
    )
    assert actual["weighted_ratio"].null_count == 27
