"""Incremental store for athletes' overrides of the detected run type."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.sql import literals, named
from stridelake.incremental.tables import BatchLog, KeyedTable, KeySet
from stridelake.serving.overrides import RUN_TYPES, latest_saves

ENTRY_COLUMNS = ("activity_id", "athlete_id", "override_id", "run_type", "saved_at")


def detect_run_types(activities: DataFrame, reps: DataFrame) -> DataFrame:
    """Classify each run as 'workout' if it has detected reps, otherwise 'normal'."""
    workouts = reps.filter("rep_number = 1").select(
        "activity_id", *named(detected_type="'workout'")
    )
    return (
        activities.select("activity_id")
        .join(workouts, "activity_id", "left")
        .fillna({"detected_type": "normal"})
    )


class OverrideStore:
    """One override per run, kept if the latest saved type is valid and differs from the detected type, else deleted."""

    def __init__(
        self, spark: SparkSession, root: str, detected_types: DataFrame
    ) -> None:
        self._detected = detected_types
        self._saves = BatchLog(spark, f"{root}/saves", ["activity_id"], latest_saves)
        self._entries = KeyedTable(spark, f"{root}/entries", ["activity_id"])

    def apply(self, batch_id: int, saves: DataFrame) -> None:
        """Upsert or delete the overrides for the runs in a batch of saves."""
        if self._entries.has(batch_id):
            return
        affected_keys = KeySet.of(
            self._saves.append(batch_id, saves.select(*ENTRY_COLUMNS)), "activity_id"
        )
        overrides = (
            self._saves.read(affected_keys)
            .join(self._detected, "activity_id")
            .filter(
                f"run_type IN ({literals(RUN_TYPES)}) AND run_type != detected_type"
            )
        )
        self._entries.replace(batch_id, affected_keys, overrides.select(*ENTRY_COLUMNS))

    def read(self) -> DataFrame:
        """Return the stored overrides."""
        return self._entries.read()
