"""Stores updated from the sensor sample stream."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.config import Settings
from stridelake.incremental.samples import PerRunStore, SampleLog
from stridelake.incremental.tables import BatchLog
from stridelake.models.efforts import find_efforts
from stridelake.models.reps import build_reps_from_efforts, workout_labels
from stridelake.models.sensors import high_hr_episodes, sensor_metrics
from stridelake.models.staging import readable_samples, get_rejected_rows
from stridelake.session import run_concurrently


class SampleStore:
    """Staged sensor samples, with a quarantine table for rejected rows."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._samples = SampleLog(spark, root)
        self.quarantine = BatchLog(
            spark, f"{root}/quarantine", ["athlete_id"], lambda df: df
        )

    def apply(self, batch_id: int, raw_df: DataFrame) -> None:
        """Append a batch's valid samples and quarantine its rejected rows."""
        run_concurrently(
            self._spark,
            lambda: self._samples.append(batch_id, readable_samples(raw_df)),
            lambda: self.quarantine.append(
                batch_id, get_rejected_rows(raw_df, "sensor_samples")
            ),
        )

    def read(self) -> DataFrame:
        """Return one deduplicated row per run and second, with the `synced_at` of the retained version."""
        return self._samples.read().drop("is_repeated")


def sensor_metrics_store(
    spark: SparkSession, root: str, settings: Settings = Settings()
) -> PerRunStore:
    """Create a store of per-run duration, heart rate and zone times. Omits decoupling, which needs the full run."""

    def compute_metrics(samples_df: DataFrame) -> DataFrame:
        return sensor_metrics(samples_df, settings.hr_max).drop(
            "aerobic_decoupling_pct"
        )

    return PerRunStore(spark, root, compute_metrics)


def high_hr_store(
    spark: SparkSession, root: str, settings: Settings = Settings()
) -> PerRunStore:
    """Create a store of sustained episodes in the highest heart-rate zone."""
    return PerRunStore(
        spark, root, lambda samples_df: high_hr_episodes(samples_df, settings.hr_max)
    )


def workout_label_store(
    spark: SparkSession, root: str, usual: DataFrame, settings: Settings = Settings()
) -> PerRunStore:
    """Create a store of interval workout labels. `usual` holds the baseline speeds and should be materialized."""

    def compute_labels(samples_df: DataFrame) -> DataFrame:
        return workout_labels(
            build_reps_from_efforts(
                find_efforts(samples_df, settings.reps), usual, settings.reps
            )
        )

    return PerRunStore(spark, root, compute_labels)
