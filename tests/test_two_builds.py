"""Tests for comparing a point-in-time build of the marts with the current build."""

from datetime import datetime

from stridelake import Warehouse
from stridelake.plans.build import shared_work, write_marts
from stridelake.plans.diff import diff_builds
from stridelake.queries.jobs import diff_mart_builds
from tests.sessions import recorded_stages
from tests.sheets import (
    SYNCED_AT,
    lap,
    make_logbook,
    make_run_samples,
    rows,
    sample,
    split,
    three_by_800,
    write_tables,
)

CUTOFF = datetime(2026, 7, 1)


def test_unchanged_runs_are_staged_once_and_earlier_build_is_complete(spark, tmp_path):
    # After the cutoff, run 0 is corrected, run 1 gets another split, and run 5 gets its first samples and splits.
    samples = [
        row
        for activity_id in range(5)
        for row in make_run_samples(activity_id, three_by_800, step_s=1, hr=150)
    ]
    tables = {
        "run_laps": list(map(lap, range(6))),
        "sensor_samples": [
            *samples,
            *(
                sample(activity_id, 7, 21, 3, 90, synced_at=CUTOFF)
                for activity_id in (0, 5, None)
            ),
        ],
    }
    for unit in ("km", "mile"):
        late_splits = [
            split(activity_id, number, seconds=200, unit=unit, synced_at=CUTOFF)
            for activity_id, number in [(0, 1), (1, 2), (5, 1)]
        ]
        tables[f"{unit}_splits"] = [
            *(split(activity_id, 1, unit=unit) for activity_id in range(5)),
            *late_splits,
        ]
    with recorded_stages(spark) as stages:
        changes_df = diff_mart_builds(
            spark, write_tables(tmp_path / "raw", **tables), f"{tmp_path}/out", CUTOFF
        )
    assert sum(stage.shuffleWriteRecords() > len(samples) / 2 for stage in stages) == 1
    assert rows(changes_df.filter("mart = 'run_facts'"), "row_key") == [
        ("0",),
        ("1",),
        ("5",),
    ]

    pre_cutoff_tables = {
        table: [row for row in records if row["synced_at"] == SYNCED_AT]
        for table, records in tables.items()
    }
    book = make_logbook(spark, **pre_cutoff_tables)
    reference_warehouse = Warehouse(spark, f"{tmp_path}/own")
    with reference_warehouse.release() as release, shared_work(book):
        write_marts(book, release)
    assert (
        rows(
            diff_builds(
                reference_warehouse, Warehouse(spark, f"{tmp_path}/out/earlier")
            )
        )
        == []
    )
