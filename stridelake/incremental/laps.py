"""Log of ingested laps, with lookup by run or by athlete and date."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.incremental.tables import BatchLog, KeySet
from stridelake.models.staging import latest_laps, readable_laps
from stridelake.sources.scratch import ScratchSpace

RUN_DAY_KEYS = ["run_date", "athlete_id"]


class LapLog:
    """Version history of all runs, sorted by activity id, with an index of each run's current and past dates."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._laps = BatchLog(spark, f"{root}/laps", ["activity_id"], latest_laps)
        self._days = BatchLog(
            spark, f"{root}/run_days", RUN_DAY_KEYS, lambda df: df.distinct()
        )

    def append(self, batch_id: int, raw_laps: DataFrame) -> KeySet:
        """Append a batch of raw laps and return the keys of runs with at least one parseable lap in it."""
        batch_laps = self._laps.append(batch_id, latest_laps(readable_laps(raw_laps)))
        self._days.append(batch_id, batch_laps.select(*RUN_DAY_KEYS, "activity_id"))
        return KeySet(batch_laps.select("activity_id"))

    def versions(self, run_keys: KeySet) -> DataFrame:
        """Return the stored versions of the given runs, including those current before the latest batch."""
        return self._laps.versions(run_keys)

    def on_days(self, day_keys: KeySet, scratch: ScratchSpace) -> DataFrame:
        """Return the latest version of each run whose current `RUN_DAY_KEYS` values are in `day_keys`."""
        candidate_runs = scratch.materialize(
            self._days.versions(day_keys).select("activity_id").distinct()
        )
        return day_keys.restrict(self._laps.read(KeySet(candidate_runs)))
