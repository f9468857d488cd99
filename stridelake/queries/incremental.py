"""Incremental jobs over a directory of raw tables, batched by calendar quarter of arrival.

When rerun with the same `out_dir`, a job completes any interrupted batch and then merges only
newly landed files, regardless of their row timestamps.
"""

from pyspark.sql import DataFrame, SparkSession

from stridelake.config import Settings
from stridelake.incremental.nutrition import GoalHistoryStore, NutritionLogStore
from stridelake.incremental.overrides import OverrideStore, detect_run_types
from stridelake.incremental.quarters import merge_by_quarter
from stridelake.incremental.runs import RunFactsStore
from stridelake.models.efforts import find_efforts
from stridelake.models.reps import build_reps_from_efforts
from stridelake.plans.logbook import Logbook
from stridelake.sources.parquet import ParquetTables
from stridelake.sources.scratch import materialize, scratch_folder


def incremental_run_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Incrementally update the run mart with new, late-arriving and corrected laps, splits and samples."""
    raw = ParquetTables(spark, data_dir)
    store_dir = out_dir or scratch_folder(spark, "store")
    tables = ["run_laps", "km_splits", "sensor_samples"]
    return merge_by_quarter(
        RunFactsStore(spark, store_dir, settings), store_dir, raw, tables
    )


def upsert_nutrition_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and edited food-log days, and recompute the affected rolling averages."""
    raw = ParquetTables(spark, data_dir)
    store_dir = out_dir or scratch_folder(spark, "store")
    return merge_by_quarter(
        NutritionLogStore(spark, store_dir), store_dir, raw, ["nutrition_dailies"]
    )


def merge_goal_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new sheet versions into the goal history, closing old validity windows and opening new ones."""
    raw = ParquetTables(spark, data_dir)
    store_dir = out_dir or scratch_folder(spark, "store")
    return merge_by_quarter(
        GoalHistoryStore(spark, store_dir), store_dir, raw, ["nutrition_goals"]
    )


def merge_override_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Merge athletes' saved overrides into the store, clearing those that match the detected run type."""
    book = Logbook.open(spark, data_dir)
    store_dir = out_dir or scratch_folder(spark, "store")
    overrides = book.raw["run_overrides"]
    reps = build_reps_from_efforts(
        find_efforts(book.samples_of(overrides), settings.reps),
        book.usual_speed,
        settings.reps,
    )
    detected_types = materialize(
        detect_run_types(
            book.activities.join(overrides, "activity_id", "left_semi"), reps
        )
    )
    return merge_by_quarter(
        OverrideStore(spark, store_dir, detected_types),
        store_dir,
        book.raw,
        ["run_overrides"],
        "saved_at",
    )
