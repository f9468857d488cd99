"""Streaming jobs that read from a directory of raw tables.

Each job processes the available files and returns its output table. Rerunning with the same `out_dir` resumes
from the checkpoint. If `interval` is set, the job keeps polling the source directory instead. Each micro-batch
reads at most `batch_bytes` of raw files.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stridelake.config import Settings
from stridelake.incremental.tables import Store
from stridelake.models.staging import with_int_seconds
from stridelake.plans.logbook import Logbook
from stridelake.session import map_concurrently
from stridelake.sources.parquet import ParquetTables
from stridelake.sources.scratch import materialize, scratch_folder
from stridelake.streaming.days import AdherenceStore, TrainingLoadStore
from stridelake.streaming.runner import BATCH_BYTES, feed, stream_table
from stridelake.streaming.samples import (
    SampleStore,
    high_hr_store,
    sensor_metrics_store,
    workout_label_store,
)
from stridelake.streaming.sync_monitor import SyncStatusStore, sync_status


def _stream_to_store(
    store_factory: Callable[[SparkSession, str], Store],
    raw: ParquetTables,
    table: str,
    out_dir: str | None,
    interval: str | None,
    batch_bytes: int,
) -> DataFrame:
    root = out_dir or scratch_folder(raw.spark, "store")
    stream = stream_table(raw, table, root, batch_bytes, keep_watching=bool(interval))
    return feed(stream, store_factory(raw.spark, root), root, interval)


def stream_sample_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert sensor samples into a typed table, applying corrections and ignoring duplicates."""
    raw = ParquetTables(spark, data_dir)
    return with_int_seconds(
        _stream_to_store(
            SampleStore, raw, "sensor_samples", out_dir, interval, batch_bytes
        )
    )


def stream_sensor_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Incrementally update each run's duration, heart rate and time in zones as samples arrive."""
    store_factory = partial(sensor_metrics_store, settings=settings)
    return _stream_to_store(
        store_factory,
        ParquetTables(spark, data_dir),
        "sensor_samples",
        out_dir,
        interval,
        batch_bytes,
    )


def stream_workout_detection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Label interval sessions from streaming samples, updating or deleting labels as more samples arrive."""
    usual_speed = materialize(Logbook.open(spark, data_dir).usual_speed)
    store_factory = partial(workout_label_store, usual=usual_speed, settings=settings)
    return _stream_to_store(
        store_factory,
        ParquetTables(spark, data_dir),
        "sensor_samples",
        out_dir,
        interval,
        batch_bytes,
    )


def stream_high_hr_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Detect sustained episodes in the highest heart-rate zone as samples arrive."""
    store_factory = partial(high_hr_store, settings=settings)
    return _stream_to_store(
        store_factory,
        ParquetTables(spark, data_dir),
        "sensor_samples",
        out_dir,
        interval,
        batch_bytes,
    )


def stream_training_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update daily training load as runs are synced, with no cutoff for late-arriving data."""
    return _stream_to_store(
        TrainingLoadStore,
        ParquetTables(spark, data_dir),
        "run_laps",
        out_dir,
        interval,
        batch_bytes,
    )


def stream_goal_adherence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Evaluate each incoming daily food log against the targets effective on its date."""
    store_factory = partial(
        AdherenceStore, history=materialize(Logbook.open(spark, data_dir).goal_history)
    )
    return _stream_to_store(
        store_factory,
        ParquetTables(spark, data_dir),
        "nutrition_dailies",
        out_dir,
        interval,
        batch_bytes,
    )


def stream_sync_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Monitor the run and food-log streams, and flag athletes whose run import has stalled."""
    raw = ParquetTables(spark, data_dir)
    root = out_dir or scratch_folder(spark, "store")
    read_stream = partial(
        stream_table,
        raw,
        root=root,
        batch_bytes=batch_bytes,
        keep_watching=bool(interval),
    )
    laps, dailies = map_concurrently(
        spark, read_stream, ["run_laps", "nutrition_dailies"]
    )
    return feed(
        sync_status(laps, dailies, settings.freshness_warn_days),
        SyncStatusStore(spark, root),
        root,
        interval,
    )
