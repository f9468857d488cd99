"""Tests that every incremental and streaming job matches a full build despite late data and restarts."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stridelake.cli import available_jobs
from stridelake.sources import files
from stridelake.sources.inbox import RowsRemovedError
from stridelake.streaming.samples import SampleStore
from tests.compare import assert_same_rows, run_reference_sql
from tests.sessions import session_settings
from tests.sheets import (
    SYNCED_AT,
    day,
    goals,
    lap,
    logged,
    make_run_samples,
    rows,
    sample,
    save,
    split,
    three_by_800,
    write_file,
    write_tables,
)

JOBS = {
    name: job
    for name, job in available_jobs().items()
    if job.__module__.endswith(("incremental", "streaming"))
}

EARLIER_SYNCED_AT = SYNCED_AT - timedelta(3)
WORKOUT_SAMPLES = make_run_samples(1, three_by_800, hr=180)

FIRST_BATCH = {
    "run_laps": [lap(1, day(3), 4500, 1500), lap(2, day(0))],
    "km_splits": [split(1, 1)],
    "sensor_samples": [*WORKOUT_SAMPLES[:400], sample(1, "#REF!")],
    "nutrition_dailies": [logged(day(0), 1000), logged(day(2), 3000)],
    "nutrition_goals": [goals({"Calories (3/1/26 - present)": 3000})],
    "run_overrides": [save(1, 1, "normal")],
}
# No row in the second batch has a later timestamp than the first batch.
SECOND_BATCH = {
    "run_laps": [
        lap(3, day(5)),
        lap(4, day(-2), synced_at=EARLIER_SYNCED_AT),
        lap(2, day(1), synced_at=EARLIER_SYNCED_AT),
    ],
    "km_splits": [split(1, 1), split(1, 2, seconds=280, synced_at=EARLIER_SYNCED_AT)],
    "sensor_samples": [
        *WORKOUT_SAMPLES[390:],
        sample(1, 0, hr=60, synced_at=EARLIER_SYNCED_AT),
        sample(1, "#REF!"),
    ],
    "nutrition_dailies": [
        logged(day(1), 5000),
        logged(day(2), 1, synced_at=EARLIER_SYNCED_AT),
        logged(day(20)),
    ],
    "nutrition_goals": [
        goals(
            {"Calories (3/1/26 - present)": 1}, "Run Only", synced_at=EARLIER_SYNCED_AT
        )
    ],
    "run_overrides": [
        save(2, 1, "workout"),
        save(3, 2, "workout", at=EARLIER_SYNCED_AT),
    ],
}


class FaultInjector:
    """Injects one failure just before and one just after each marker that a job writes."""

    def __init__(self) -> None:
        self.stops: set[tuple[str, str]] = set()
        self._create_marker = files.create_marker

    def create_marker(self, spark, path: str) -> None:
        self._stop_once(path, "before")
        self._create_marker(spark, path)
        self._stop_once(path, "after")

    def restart_until_done(self, run_job):
        """Retry the job after each injected failure until it succeeds. Re-raise any other error."""
        while True:
            try:
                return run_job()
            except (InterruptedError, StreamingQueryException) as error:
                if "planned stop" not in str(error):
                    raise

    def _stop_once(self, path: str, phase: str) -> None:
        failure_point = (path.rpartition("-")[0], phase)
        if failure_point not in self.stops:
            self.stops.add(failure_point)
            raise InterruptedError("planned stop")


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_input_batch(folder: Path, batch_name: str, tables: dict) -> None:
    for table, records in {"mile_splits": [], **tables}.items():
        write_file(
            folder / f"{table}.parquet" / f"{batch_name}.parquet", table, records
        )


@pytest.mark.parametrize("name", JOBS)
def test_late_rows_are_processed_despite_failure_at_every_marker(
    spark, tmp_path, monkeypatch, name
):
    def run_job():
        return JOBS[name](spark, str(tmp_path), f"{tmp_path}/store").toArrow()

    write_input_batch(tmp_path, "first", FIRST_BATCH)
    before = run_job()
    write_input_batch(tmp_path, "second", SECOND_BATCH)
    injector = FaultInjector()
    monkeypatch.setattr(files, "create_marker", injector.create_marker)
    after = injector.restart_until_done(run_job)
    assert len(injector.stops) >= 2 and not after.equals(before)
    assert_same_rows(after, run_reference_sql(name, str(tmp_path)))


@pytest.mark.parametrize(
    "name", ["upsert_nutrition_log", "stream_sample_ingest", "stream_sync_monitor"]
)
def test_rows_added_to_single_file_table_are_ingested(
    spark, tmp_path, monkeypatch, name
):
    def run_job():
        return JOBS[name](spark, str(tmp_path), f"{tmp_path}/store").toArrow()

    write_tables(tmp_path, **FIRST_BATCH)
    run_job()
    write_tables(
        tmp_path,
        **{table: SECOND_BATCH[table] + FIRST_BATCH[table] for table in FIRST_BATCH},
    )
    injector = FaultInjector()
    monkeypatch.setattr(files, "create_marker", injector.create_marker)
    assert_same_rows(
        injector.restart_until_done(run_job), run_reference_sql(name, str(tmp_path))
    )
    if name == "stream_sample_ingest":
        assert SampleStore(spark, f"{tmp_path}/store").quarantine.read().count() == 2


def test_single_file_table_rejects_interval_trigger_and_removed_rows(spark, tmp_path):
    job = JOBS["stream_goal_adherence"]
    store_path = f"{tmp_path}/store"
    job(spark, write_tables(tmp_path, **FIRST_BATCH), store_path)
    with pytest.raises(ValueError, match="only a folder can be watched"):
        job(spark, str(tmp_path), store_path, interval="1 minute")
    with pytest.raises(RowsRemovedError, match="has lost 2 rows"):
        job(spark, write_tables(tmp_path, **SECOND_BATCH), store_path)


@pytest.mark.parametrize(("batch_bytes", "batches"), [(1, 3), (10**6, 1)])
def test_micro_batch_size_is_configurable(spark, tmp_path, batch_bytes, batches):
    for second in range(3):
        write_file(
            tmp_path / f"sensor_samples.parquet/{second}",
            "sensor_samples",
            [sample(1, second)],
        )
    stored_df = JOBS["stream_sample_ingest"](
        spark, str(tmp_path), f"{tmp_path}/store", batch_bytes=batch_bytes
    )
    assert rows(stored_df, "elapsed_s") == [(0,), (1,), (2,)]
    assert len(list(tmp_path.glob("store/samples/level-0/[0-9]*"))) == batches
