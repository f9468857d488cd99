"""Daily per-athlete stores, updated from the lap and nutrition log streams."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.incremental.laps import RUN_DAY_KEYS, LapLog
from stridelake.incremental.tables import BatchLog, KeyedTable, KeySet
from stridelake.models.goals import daily_with_goals
from stridelake.models.load import daily_volume, compute_training_load
from stridelake.models.nutrition import add_goal_adherence
from stridelake.models.runs import daily_runs, add_run_measures
from stridelake.models.staging import latest_dailies, readable_dailies
from stridelake.sources.scratch import ScratchSpace


class TrainingLoadStore:
    """The training load mart. Run totals are stored per day, so each batch re-aggregates only the affected days."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._laps = LapLog(spark, root)
        self._totals = KeyedTable(
            spark, f"{root}/daily_runs", ["athlete_id", "date_day"]
        )
        self._load = KeyedTable(spark, f"{root}/load", ["athlete_id"])

    def apply(self, batch_id: int, raw_df: DataFrame) -> None:
        """Process a batch of raw laps. If an edit changes a run's date, the old date is also recomputed."""
        if self._load.has(batch_id):
            return
        incoming = self._laps.append(batch_id, raw_df)
        with ScratchSpace(self._spark) as scratch:
            affected_days_df = scratch.materialize(
                self._laps.versions(incoming).select(*RUN_DAY_KEYS).distinct()
            )
            totals_df = daily_runs(
                add_run_measures(self._laps.on_days(KeySet(affected_days_df), scratch))
            )
            self._totals.replace(
                batch_id,
                KeySet(affected_days_df.withColumnRenamed("run_date", "date_day")),
                totals_df,
            )
            athletes = KeySet.of(affected_days_df, "athlete_id")
            self._load.replace(
                batch_id,
                athletes,
                compute_training_load(daily_volume(self._totals.read(athletes))),
            )

    def read(self) -> DataFrame:
        """Return the stored training load."""
        return self._load.read()


class AdherenceStore:
    """Daily adherence to the nutrition goals in effect on each date, given the full goal `history`.

    Adherence depends only on the row itself, so each version is evaluated on ingestion and the latest is used.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame) -> None:
        self._history = history
        self._verdicts = BatchLog(
            spark, f"{root}/verdicts", ["athlete_id"], latest_dailies
        )

    def apply(self, batch_id: int, raw_df: DataFrame) -> None:
        """Compute and upsert goal adherence for a batch of raw daily records."""
        dailies_df = latest_dailies(readable_dailies(raw_df))
        self._verdicts.append(
            batch_id, add_goal_adherence(daily_with_goals(dailies_df, self._history))
        )

    def read(self) -> DataFrame:
        """Return one adherence record per athlete and day."""
        return self._verdicts.read().selectExpr(
            "athlete_id",
            "log_date",
            "goal_id",
            "calories",
            "calories_goal",
            "protein_g",
            "protein_g_goal",
            "hit_protein_goal",
            "hit_calorie_goal",
        )
