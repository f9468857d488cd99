"""Tests for incremental and streaming stores with late data, batch replays and failures."""

from contextlib import contextmanager
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from stridelake.incremental import tables
from stridelake.incremental.nutrition import GoalHistoryStore, NutritionLogStore
from stridelake.incremental.overrides import OverrideStore
from stridelake.incremental.runs import RunFactsStore
from stridelake.incremental.tables import BatchLog, KeyedTable, KeySet
from stridelake.models.staging import latest_samples, parse_samples
from stridelake.queries import streaming
from stridelake.queries.incremental import upsert_nutrition_log
from stridelake.sources import files
from stridelake.streaming.days import TrainingLoadStore
from stridelake.streaming.samples import SampleStore, workout_label_store
from tests.compare import assert_same_rows
from tests.sheets import (
    LATER_SYNCED_AT,
    SYNCED_AT,
    day,
    frame,
    goals,
    lap,
    make_logbook,
    logged,
    raw_table,
    make_run_samples,
    rows,
    sample,
    save,
    split,
    three_by_800,
    write_file,
)


@contextmanager
def stopping_before_commit(table: str, raises: type[Exception] = InterruptedError):
    """Simulate a crash after a job writes a table's files but before it commits them."""
    create_marker = files.create_marker

    def fail_for_table(spark, path):
        if f"/{table}/" in path:
            raise InterruptedError
        create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(raises):
        patch.setattr(files, "create_marker", fail_for_table)
        yield


def test_keyed_table_handles_replays_deletes_and_compaction(spark, tmp_path):
    def make_keys(*ids):
        return KeySet(frame(spark, [(n,) for n in ids], "k int"))

    def replace_rows(batch_id, affected_keys, *records):
        table.replace(batch_id, affected_keys, frame(spark, records, "k int, v string"))

    table = KeyedTable(spark, str(tmp_path), ["k"], folders_per_merge=2)
    replace_rows(
        0, make_keys(1, 2, 3, 5), (1, "a"), (1, "b"), (2, "a"), (3, "a"), (5, "a")
    )
    replace_rows(1, make_keys(1, 2), (1, "c"))
    replace_rows(1, make_keys(3), (3, "replayed"))
    replace_rows(4, make_keys(4, 5), (4, "a"))
    with pytest.raises(ValueError, match="batch 3"):
        replace_rows(3, make_keys(1))
    for batch_id in (5, 6, 7):
        replace_rows(batch_id, make_keys())
        assert rows(table.read()) == [(1, "c"), (3, "a"), (4, "a")]

    reopened = KeyedTable(spark, str(tmp_path), ["k"])
    assert rows(reopened.read(make_keys(2, 4))) == [(4, "a")]
    assert rows(reopened.read(make_keys())) == []
    assert {file.split("/")[-3] for file in reopened.read().inputFiles()} == {
        "level-2",
        "level-0",
    }


@pytest.mark.parametrize("max_blocks", [1000, 8], ids=["exact", "coarse"])
def test_key_ranges_cover_all_keys_and_exclude_widest_gaps(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(tables, "MAX_RANGES", 3)
    monkeypatch.setattr(tables, "MAX_BLOCKS", max_blocks)
    lookup_keys = [
        (-(2**63), day(-40_000)),
        *((n * 3, day(n)) for n in range(20)),
        (2**63 - 1, day(0)),
    ]
    stored_df = frame(
        spark, [*lookup_keys, (10**9, day(0)), (0, day(-20_000))], "id bigint, day date"
    )
    assert (
        rows(
            stored_df.filter(
                KeySet(frame(spark, lookup_keys, "id bigint, day date")).ranges
            )
        )
        == lookup_keys
    )


def test_compaction_keeps_latest_samples(spark, tmp_path):
    log = BatchLog(
        spark,
        str(tmp_path),
        ["activity_id"],
        partial(latest_samples, flooded=False),
        folders_per_merge=2,
    )
    batches = [
        [sample(1, 0, hr=150, synced_at=LATER_SYNCED_AT)],
        [sample(1, 0, hr=99), sample(1, "x")],
        [sample(1, 0, hr=90)],
    ]
    for batch_id, samples in enumerate(batches):
        log.append(batch_id, parse_samples(raw_table(spark, "sensor_samples", samples)))
    assert rows(log.versions(), "heart_rate_bpm") == [(90,), (150,)]
    assert rows(log.read(), "heart_rate_bpm") == [(150,)]


def test_run_facts_match_full_build_after_every_batch(spark, tmp_path):
    latest_synced_at = LATER_SYNCED_AT + timedelta(9)
    batches = [
        {
            "sensor_samples": make_run_samples(1, three_by_800),
            "km_splits": [split(1, 1)],
            "run_laps": [lap(9, day(500))],
        },
        {
            "run_laps": [lap(1, day(60), 4500, 1500)],
            "km_splits": [split(1, 2, seconds=280)],
        },
        {"run_laps": [lap(2, day(0), 9000, 1200)]},
        {
            "run_laps": [
                lap(2, day(0), 9000, 1200, athlete_id=2, synced_at=LATER_SYNCED_AT),
                lap(9, "?", synced_at=latest_synced_at),
            ]
        },
    ]
    # The fast run 60 days earlier raises the baseline speed above the rep speed until it is reassigned to another athlete.
    expected_labels = [[], [("3 x 800 m",)], [(None,)], [("3 x 800 m",)]]
    cumulative_records = {"run_laps": [], "km_splits": [], "sensor_samples": []}
    for batch_id, (batch, expected_label) in enumerate(zip(batches, expected_labels)):
        batch_dfs = [
            raw_table(spark, table, batch.get(table, []))
            for table in cumulative_records
        ]
        if batch_id == 3:
            with stopping_before_commit("run_facts"):
                RunFactsStore(spark, str(tmp_path)).apply(batch_id, *batch_dfs)
        store = RunFactsStore(spark, str(tmp_path))
        store.apply(batch_id, *batch_dfs)
        store.apply(0, *batch_dfs)

        cumulative_records = {
            table: records + batch.get(table, [])
            for table, records in cumulative_records.items()
        }
        assert_same_rows(
            store.read().drop("last_synced_at").toArrow(),
            make_logbook(spark, **cumulative_records).run_facts.toArrow(),
        )
        assert (
            rows(store.read().filter("activity_id = 1"), "workout_label")
            == expected_label
        )
    assert rows(store.read(), "activity_id", "last_synced_at") == [
        (1, SYNCED_AT),
        (2, LATER_SYNCED_AT),
        (9, latest_synced_at),
    ]


def test_late_day_updates_rolling_averages_and_stale_version_does_not_overwrite(
    spark, tmp_path
):
    store = NutritionLogStore(spark, str(tmp_path))
    first_batch = [
        logged(day(0), 1000),
        logged(day(2), 3000, synced_at=LATER_SYNCED_AT),
        logged(day(3), 1000),
        logged(day(5), 2000),
    ]
    store.apply(0, raw_table(spark, "nutrition_dailies", first_batch))
    late_df = raw_table(
        spark,
        "nutrition_dailies",
        [logged(day(1), 5000), logged(day(2), 1), logged(day(2), 1)],
    )
    with stopping_before_commit("days"):
        store.apply(1, late_df)
    store.apply(1, late_df)
    assert rows(
        store.read(), "log_date", "calories", "calories_3d_avg", "versions"
    ) == [
        (day(0), 1000, 1000, 1),
        (day(1), 5000, 3000, 1),
        (day(2), 3000, 3000, 2),
        (day(3), 1000, 3000, 1),
        (day(5), 2000, 1500, 1),
    ]


def test_rerun_completes_failed_batch_and_ingests_only_new_files(spark, tmp_path):
    def write_input_file(name, *records):
        write_file(
            tmp_path / "nutrition_dailies.parquet" / name, "nutrition_dailies", records
        )

    def upsert():
        return rows(
            upsert_nutrition_log(spark, str(tmp_path), f"{tmp_path}/store"),
            "log_date",
            "calories",
            "versions",
        )

    write_input_file("a", logged(day(0), 1000), logged(day(1), 1000))
    with stopping_before_commit("days", StreamingQueryException):
        upsert()
    write_input_file(
        "same sync",
        logged(day(2), 3000),
        logged(day(1), 2000, synced_at=SYNCED_AT - timedelta(200)),
    )
    assert (
        upsert()
        == upsert()
        == [(day(0), 1000, 1), (day(1), 1000, 2), (day(2), 3000, 1)]
    )
    assert spark.read.parquet(f"{tmp_path}/store/versions/level-0/[0-9]*").count() == 4


def test_updated_goal_row_closes_and_deletes_validity_windows(spark, tmp_path, caplog):
    store = GoalHistoryStore(spark, str(tmp_path))
    old_targets = {"Calories (1/1/26 - 3/5/26)": 1, "Calories (3/2/26 - present)": 2}
    new_targets = {"Calories (3/2/26 - 3/3/26)": 2, "Calories": 3}
    store.apply(
        0,
        raw_table(
            spark,
            "nutrition_goals",
            [goals(old_targets), goals(new_targets, "Run Only")],
        ),
    )
    assert "1 pairs of target windows that overlap" in caplog.text
    updates = [
        goals(new_targets, synced_at=LATER_SYNCED_AT),
        goals({}, "Run Only", synced_at=LATER_SYNCED_AT),
    ]
    store.apply(1, raw_table(spark, "nutrition_goals", updates))
    assert rows(store.read(), "goal_id", "valid_to", "is_current") == [
        ("Rest|2026-03-02", day(2), False),
        ("Rest|2026-03-04", None, True),
    ]


def test_override_matching_detected_type_clears_entry(spark, tmp_path):
    detected_df = frame(
        spark,
        [(1, "workout"), (2, "normal")],
        "activity_id bigint, detected_type string",
    )
    store = OverrideStore(spark, str(tmp_path), detected_df)
    first_batch_df = raw_table(
        spark,
        "run_overrides",
        [save(1, 1, "normal"), save(2, 2, "workout"), save(3, 3, "workout")],
    )
    store.apply(0, first_batch_df)
    assert rows(store.read(), "override_id") == [(1,), (2,)]
    store.apply(
        1,
        raw_table(
            spark, "run_overrides", [save(4, 1, "workout"), save(5, 2, "workout")]
        ),
    )
    store.apply(0, first_batch_df)
    assert rows(store.read(), "override_id") == [(5,)]


def test_updated_run_is_removed_from_previous_day_and_athlete(spark, tmp_path):
    first_batch = [
        lap(1, day(0), 1000),
        lap(2, day(9), 2000, lap=2),
        lap(3, day(1), 4000, athlete_id=2),
        lap(4, day(0), 500),
    ]
    updates = [
        lap(2, day(1), 2000),
        lap(3, day(-1), 4000, synced_at=LATER_SYNCED_AT),
        lap(4, day(0), 700, synced_at=LATER_SYNCED_AT),
    ]
    store = TrainingLoadStore(spark, str(tmp_path))
    for batch_id, laps in enumerate([first_batch, updates]):
        store.apply(batch_id, raw_table(spark, "run_laps", laps))
    training_load = rows(store.read(), "athlete_id", "date_day", "acute_7d_km")
    assert training_load == [(1, day(-1), 4), (1, day(0), 5.7), (1, day(1), 7.7)]


def test_workout_label_is_updated_then_deleted(spark, tmp_path):
    baseline_speed_df = frame(
        spark, [(1, 3.0)], "activity_id bigint, usual_speed double"
    )
    store = workout_label_store(spark, str(tmp_path), baseline_speed_df)
    workout_samples = make_run_samples(1, three_by_800)
    corrected_samples = make_run_samples(
        1, lambda second: 3.0, synced_at=LATER_SYNCED_AT
    )
    steps = [
        (workout_samples[:390], [("2 x 800 m",)]),
        (workout_samples[390:], [("3 x 800 m",)]),
        (corrected_samples, []),
    ]
    for batch_id, (samples, expected_labels) in enumerate(steps):
        store.apply(batch_id, raw_table(spark, "sensor_samples", samples))
        assert rows(store.read(), "workout_label") == expected_labels


def test_episodes_merge_and_split_across_stream_restarts(spark, tmp_path):
    def write_input_file(name, samples):
        write_file(
            tmp_path / "sensor_samples.parquet" / name, "sensor_samples", samples
        )

    def run_episode_stream():
        return rows(
            streaming.stream_high_hr_episodes(
                spark, str(tmp_path), f"{tmp_path}/store"
            ),
            "start_s",
            "end_s",
        )

    write_input_file(
        "a", [sample(1, t, hr=180) for t in [*range(0, 41, 8), *range(56, 97, 8)]]
    )
    assert run_episode_stream() == [(0, 40), (56, 96)]
    write_input_file("b", [sample(1, 48, hr=175)])
    with stopping_before_commit("results", StreamingQueryException):
        run_episode_stream()
    assert run_episode_stream() == [(0, 96)]
    write_input_file("c", [sample(1, 16, hr=255, synced_at=LATER_SYNCED_AT)])
    assert run_episode_stream() == [(24, 96)]


def test_ingest_keeps_latest_version_and_quarantines_once(spark, tmp_path):
    input_dir = tmp_path / "sensor_samples.parquet"
    store_path = f"{tmp_path}/store"
    write_file(
        input_dir / "a",
        "sensor_samples",
        [sample(1, 0, hr=150, synced_at=LATER_SYNCED_AT), sample(1, "#REF!")],
    )
    with stopping_before_commit("samples", StreamingQueryException):
        streaming.stream_sample_ingest(spark, str(tmp_path), store_path)
    write_file(
        input_dir / "b",
        "sensor_samples",
        [sample(1, "0.0", hr=99), sample(1, 1), sample(1, 1), sample(None, 2)],
    )
    stored_df = streaming.stream_sample_ingest(spark, str(tmp_path), store_path)
    assert rows(stored_df, "elapsed_s", "heart_rate_bpm", "synced_at") == [
        (0, 150, LATER_SYNCED_AT),
        (1, None, SYNCED_AT),
    ]
    assert rows(SampleStore(spark, store_path).quarantine.read(), "reason") == [
        ("bad_number",),
        ("no_activity_id",),
    ]


def test_late_run_clears_stalled_flag(spark, tmp_path):
    def run_sync_monitor():
        status_df = streaming.stream_sync_monitor(
            spark, str(tmp_path), f"{tmp_path}/store"
        )
        return rows(status_df, "athlete_id", "lag_days", "is_stalled")

    nutrition_records = [logged(day(8)), logged(day(8), athlete_id=2)]
    write_file(
        tmp_path / "nutrition_dailies.parquet/a", "nutrition_dailies", nutrition_records
    )
    write_file(tmp_path / "run_laps.parquet/a", "run_laps", [lap(1, day(0))])
    assert run_sync_monitor() == [(1, 8, True), (2, None, False)]
    write_file(tmp_path / "run_laps.parquet/b", "run_laps", [lap(2, day(1))])
    assert run_sync_monitor() == [(1, 7, False), (2, None, False)]
