"""Tests for the data models, using small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from stridelake import Settings
from stridelake.models.route import build_splits_from_samples
from stridelake.models.sensors import ZONE_COLUMNS, session_totals
from stridelake.models.staging import stage_samples
from stridelake.sources.parquet import ParquetTables
from tests.compare import assert_same_rows
from tests.sheets import (
    LATER_SYNCED_AT,
    day,
    goals,
    lap,
    make_logbook,
    logged,
    rows,
    sample,
    split,
)


def test_activity_uses_latest_version_of_lowest_numbered_lap(spark):
    laps = [
        lap(1, lap="10", activity_name="tenth"),
        lap(1, lap="x", activity_name="unnumbered", synced_at=LATER_SYNCED_AT),
        lap(1, lap="2", activity_name="before renaming"),
        lap(
            1,
            lap="2.0",
            activity_name="renamed",
            synced_at=LATER_SYNCED_AT,
            lap_name="Manual entry",
            distance_m=1,
        ),
        lap(1, "3/9/26", lap="1", activity_name="unreadable"),
    ]
    activities_df = make_logbook(spark, run_laps=laps).activities
    assert rows(activities_df, "activity_name", "distance_m", "is_manual_entry") == [
        ("renamed", 5000, True)
    ]


def test_run_validity_pace_and_distance_rounding(spark):
    laps = [
        lap(run, metres=metres, seconds=60)
        for run, metres in enumerate([0, 199.9, 200, 1005, None])
    ]
    runs_df = make_logbook(spark, run_laps=laps).runs
    assert rows(
        runs_df, "distance_m", "distance_km", "is_valid_run", "avg_pace_s_per_km"
    ) == [
        (0, 0, False, None),
        (199.9, 0.2, False, pytest.approx(300.15, abs=0.01)),
        (200, 0.2, True, 300),
        (1005, 1.01, True, pytest.approx(59.7, abs=0.01)),
        (None, None, None, None),
    ]


def test_skew_handling_does_not_change_staged_samples(spark, odd_tables):
    raw_df = ParquetTables(spark, odd_tables)["sensor_samples"]
    assert_same_rows(
        stage_samples(raw_df.repartition(5), max_run_rows=10).toArrow(),
        stage_samples(raw_df).toArrow(),
    )


@pytest.mark.parametrize("current", ["Calories", "Calories (8/19/26 - present)"])
def test_goals_join_by_effective_date_in_both_sheet_layouts(spark, current):
    logbook = make_logbook(
        spark,
        nutrition_goals=[
            goals(
                {
                    "Calories (5/1/26 - 8/18/26)": 1650,
                    current: 1550,
                    "Maintenance Calories": 2275,
                }
            )
        ],
        nutrition_dailies=[
            logged(log_date, 1600)
            for log_date in ("2026-04-20", "2026-08-18", "2026-08-19")
        ],
    )
    assert rows(logbook.daily_with_goals, "log_date", "goal_id", "calories_goal") == [
        (date(2026, 4, 20), None, None),
        (date(2026, 8, 18), "Rest|2026-05-01", 1650),
        (date(2026, 8, 19), "Rest|2026-08-19", 1550),
    ]


def test_goal_bounds_are_inclusive_and_rolling_averages_skip_unlogged_days(spark):
    intake = [(-5, 1000, 0), (0, 1800, 132.9), (2, 2200, 133), (5, 2201, 300)]
    logbook = make_logbook(
        spark,
        nutrition_goals=[
            goals(
                {
                    "Calories (3/1/26 - present)": 2000,
                    "Protein (g) (3/1/26 - present)": 140,
                }
            )
        ],
        nutrition_dailies=[
            logged(day(offset), calories, protein=protein)
            for offset, calories, protein in intake
        ],
        run_laps=[lap(1, day(2), 1004), lap(2, day(2), 1004), lap(3, day(2), 150)],
    )
    columns = (
        "log_date",
        "hit_calorie_goal",
        "hit_protein_goal",
        "calories_3d_avg",
        "runs",
        "run_km",
    )
    assert rows(logbook.daily_nutrition_facts, *columns) == [
        (day(-5), None, None, 1000, 0, 0),
        (day(0), True, False, 1800, 0, 0),
        (day(2), True, True, 2000, 2, 2.0),
        (day(5), False, True, 2201, 0, 0),
    ]


def test_zone_bounds_scale_with_max_heart_rate(spark):
    samples = [
        sample(1, t, hr=hr)
        for t, hr in [(0, 113), (1, 114), (3, 133), (6, 152), (10, 171), (15, None)]
    ]
    default_df = make_logbook(spark, sensor_samples=samples).sensor_metrics
    assert rows(default_df, *ZONE_COLUMNS, "stream_duration_s", "hr_coverage_pct") == [
        (1, 2, 3, 4, 5, 16, 15 / 16)
    ]
    higher_max_df = make_logbook(
        spark, Settings(hr_max=200), sensor_samples=samples
    ).sensor_metrics
    assert rows(higher_max_df, *ZONE_COLUMNS) == [(3, 3, 4, 5, 0)]


def test_decoupling_requires_minimum_heart_rate_coverage(spark):
    drift_samples = [sample(1, t, speed=3, hr=120 if t < 5 else 150) for t in range(10)]
    sparse_samples = [
        sample(2, t, speed=3, hr=None if t in (1, 2, 8) else 120) for t in range(10)
    ]
    metrics_df = make_logbook(
        spark, sensor_samples=drift_samples + sparse_samples
    ).sensor_metrics
    assert rows(metrics_df, "activity_id", "aerobic_decoupling_pct") == [
        (1, pytest.approx(0.2)),
        (2, None),
    ]


def test_middle_split_is_in_second_half_when_count_is_odd(spark):
    splits = [
        split(1, number, seconds=pace) for number, pace in enumerate([300, 310, 280], 1)
    ]
    splits += [split(1, 4, 989), split(2, 1)]
    columns = (
        "first_half_pace_s_per_km",
        "second_half_pace_s_per_km",
        "is_negative_split",
    )
    assert rows(make_logbook(spark, km_splits=splits).split_metrics, *columns) == [
        (300, 295, True),
        (None, 300, None),
    ]


def test_only_short_final_split_is_partial(spark):
    splits = [
        split(1, 1, 400),
        split(1, 2, 949),
        split(2, 1, 950),
        split(3, 1, None),
        split(4, 1, 10),
    ]
    logbook = make_logbook(spark, run_laps=[lap(1), lap(2), lap(3)], km_splits=splits)
    assert rows(logbook.run_split_facts, "distance_m", "is_partial_split") == [
        (400, False),
        (949, True),
        (950, False),
        (None, None),
    ]


def test_load_ratio_starts_on_day_28_and_is_computed_per_athlete(spark):
    laps = [lap(n, day(n), 1000) for n in range(28)] + [
        lap(99, day(27), 40_000, athlete_id=2)
    ]
    load_df = make_logbook(spark, run_laps=laps).training_load_daily.filter(
        "athlete_id = 1"
    )
    assert rows(load_df, "chronic_28d_km", "acute_7d_km", "acute_chronic_ratio")[
        -2:
    ] == [(27, 7, None), (28, 7, 1)]


def test_calendar_distinguishes_missing_run_data_from_rest_days(spark):
    logbook = make_logbook(
        spark,
        run_laps=[lap(1, day(3)), lap(2, day(5), 50)],
        nutrition_dailies=[logged(day(6)), logged(day(7), athlete_id=2)],
    )
    assert rows(
        logbook.athlete_calendar,
        "date_day",
        "week_start",
        "day_name",
        "is_weekend",
        "has_run_coverage",
    ) == [
        (day(3), day(0), "Thursday", False, True),
        (day(4), day(0), "Friday", False, True),
        (day(5), day(0), "Saturday", True, True),
        (day(6), day(0), "Sunday", True, False),
        (day(7), day(7), "Monday", False, None),
    ]


def test_each_sample_ends_at_most_one_split_after_distance_jump(spark):
    track = [
        (0, 0),
        (304, 1000),
        (310, 4200),
        (320, 4200),
        (330, 4230),
        (340, 4260),
        (400, 4430),
    ]
    samples_df = make_logbook(
        spark, sensor_samples=[sample(1, t, metres) for t, metres in track]
    ).samples
    assert rows(
        build_splits_from_samples(samples_df, ["km"]),
        "split_number",
        "distance_m",
        "elapsed_time_s",
        "pace_text",
    ) == [
        (1, 1000, 304, "5.04"),
        (2, 3200, 6, "0.01"),
        (4, 30, 10, "5.33"),
        (5, 200, 70, "5.50"),
    ]


def test_session_totals_use_sample_intervals_or_fixed_period(spark):
    raw_samples = [
        sample(1, 0, 0, 3, altitude=5),
        sample(1, 5, 15, 0.5),
        sample(1, 9, None, 3, altitude=7.5),
    ]
    samples_df = make_logbook(spark, sensor_samples=raw_samples).samples
    assert rows(session_totals(samples_df)) == [(1, 15, 9, 6, None, None, 2.5)]
    assert rows(session_totals(samples_df, period_s=2), "moving_time_s") == [(4,)]


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="hr_max"):
        Settings(hr_max=0)
