"""Tests that a dashboard refresh runs each expensive step only once."""

from dataclasses import replace

from stridelake.quality.catalog import ALL_CHECKS
from stridelake.quality.suite import athlete_health, run_checks
from stridelake.queries.jobs import refresh_dashboard
from tests.sessions import recorded_stages, session_settings
from tests.sheets import (
    lap,
    make_logbook,
    make_run_samples,
    rows,
    split,
    three_by_800,
    write_tables,
)


def test_export_reuses_samples_staged_by_build(spark, tmp_path):
    samples = [
        row
        for activity_id in range(4)
        for row in make_run_samples(activity_id, three_by_800, step_s=1, hr=150)
    ]
    raw_path = write_tables(
        tmp_path,
        run_laps=list(map(lap, range(4))),
        sensor_samples=samples + samples[:5],
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_stages(spark) as stages:
        (dashboard_row,) = refresh_dashboard(spark, raw_path).collect()
    assert [tuple(workout) for workout in dashboard_row.workouts] == [
        (str(activity_id), "3 x 800 m", 3) for activity_id in range(4)
    ]
    assert sum(stage.shuffleWriteRecords() > len(samples) / 2 for stage in stages) == 1


def test_check_runs_once_for_both_log_and_athlete_health(spark):
    find_calls = []
    orphan_check = next(
        check
        for check in ALL_CHECKS
        if (check.name, check.subject) == ("check_orphan_rows", "km_splits")
    )
    checks = [
        replace(
            orphan_check,
            find=lambda book: find_calls.append(book) or orphan_check.find(book),
        )
    ]
    book = make_logbook(
        spark,
        run_laps=[lap(1), lap(2, athlete_id=2)],
        km_splits=[split(1, 1), split(9, 1)],
    )
    with book.keeping_results():
        health_df = athlete_health(book, run_checks(book, checks), checks)
        assert rows(health_df, "athlete_id", "passed", "failed") == [
            (1, 0, 1),
            (2, 1, 0),
        ]
    assert len(find_calls) == 1
    assert checks[0].offences(book).count() == 1
