"""Incrementally maintain the run mart as laps, splits and samples arrive in any order."""

from pyspark.sql import DataFrame, SparkSession

from stridelake.config import Settings
from stridelake.functions.sql import named
from stridelake.incremental.laps import RUN_DAY_KEYS, LapLog
from stridelake.incremental.samples import PerRunStore
from stridelake.incremental.tables import BatchLog, KeyedTable, KeySet
from stridelake.models import staging
from stridelake.models.efforts import find_efforts
from stridelake.models.reps import build_reps_from_efforts, workout_labels
from stridelake.models.runs import (
    BASELINE_SPEED_DAYS,
    run_facts,
    add_run_measures,
    usual_speed,
)
from stridelake.models.sensors import sensor_metrics
from stridelake.models.splits import split_metrics
from stridelake.operators.frames import union_by_name
from stridelake.operators.skew import never_broadcast
from stridelake.session import run_concurrently
from stridelake.sources.scratch import ScratchSpace

RUN_KEY = "activity_id"


def _get_latest_sync_times(rows: DataFrame) -> DataFrame:
    return rows.groupBy(RUN_KEY).agg(*named(synced_at="max(synced_at)"))


class RunFactsStore:
    """The run mart with `last_synced_at`. After every batch it matches a full rebuild over all ingested rows.

    Metrics and efforts derived from samples are stored separately from the mart. When a late-arriving run changes
    the baseline speed, only the stored efforts of later runs are re-evaluated, without rereading their samples.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = Settings()
    ) -> None:
        self._spark = spark
        self._settings = settings
        self._laps = LapLog(spark, root)
        self._splits = BatchLog(
            spark, f"{root}/km_splits", [RUN_KEY], staging.latest_splits
        )
        self._syncs = BatchLog(
            spark, f"{root}/syncs", [RUN_KEY], _get_latest_sync_times
        )
        self._recordings = PerRunStore(
            spark, f"{root}/recordings", self._summarise_recordings
        )
        self._facts = KeyedTable(spark, f"{root}/run_facts", [RUN_KEY])

    def apply(
        self, batch: int, laps: DataFrame, km_splits: DataFrame, samples: DataFrame
    ) -> None:
        """Merge one batch of raw rows into the mart."""
        if self._facts.has(batch):
            return
        sync_events = union_by_name(
            df.select(RUN_KEY, "synced_at") for df in (laps, km_splits, samples)
        )
        with ScratchSpace(self._spark) as scratch:
            runs_in_window, *_ = run_concurrently(
                self._spark,
                lambda: self._take_laps(
                    batch, laps, sync_events.filter(f"{RUN_KEY} IS NOT NULL"), scratch
                ),
                lambda: self._recordings.apply(batch, samples),
                lambda: self._splits.append(
                    batch, staging.readable_splits(km_splits, "km")
                ),
            )
            self._rebuild_affected(batch, runs_in_window)

    def read(self) -> DataFrame:
        """Return the stored mart."""
        return self._facts.read()

    def _summarise_recordings(self, samples: DataFrame) -> DataFrame:
        efforts = (
            find_efforts(samples, self._settings.reps)
            .groupBy(RUN_KEY)
            .agg(*named(efforts="collect_list(struct(*))"))
        )
        return sensor_metrics(samples, self._settings.hr_max).join(
            efforts, RUN_KEY, "left"
        )

    def _take_laps(
        self,
        batch: int,
        raw_laps: DataFrame,
        sync_events: DataFrame,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Append laps and sync times. Return the runs that may change (`is_affected`) and their baseline lookback runs.

        New laps affect runs from their run's current and previous dates onward, under any athlete it has belonged to.
        Splits and samples cannot change a baseline speed, so they affect only their own run.
        """
        updated_keys, sync_times = run_concurrently(
            self._spark,
            lambda: self._laps.append(batch, raw_laps),
            lambda: self._syncs.append(batch, _get_latest_sync_times(sync_events)),
        )
        day_offsets = f"explode(sequence(-{BASELINE_SPEED_DAYS}, IF(is_edited, {BASELINE_SPEED_DAYS}, 0)))"
        window_days = scratch.materialize(
            self._laps.versions(KeySet(sync_times.select(RUN_KEY)))
            .join(
                never_broadcast(updated_keys.frame).select(
                    RUN_KEY, *named(is_edited="true")
                ),
                RUN_KEY,
                "left",
            )
            .select(*RUN_DAY_KEYS, "is_edited", *named(days_later=day_offsets))
            .groupBy(*named(run_date="date_add(run_date, days_later)"), "athlete_id")
            .agg(*named(is_reached="bool_or(is_edited IS TRUE AND days_later >= 0)"))
        )
        runs_in_window = self._laps.on_days(
            KeySet(window_days.select(*RUN_DAY_KEYS)), scratch
        )
        return scratch.materialize(
            runs_in_window.join(
                never_broadcast(sync_times).select(RUN_KEY, *named(is_touched="true")),
                RUN_KEY,
                "left",
            )
            .join(never_broadcast(window_days), RUN_DAY_KEYS)
            .selectExpr(
                *staging.ACTIVITY_COLUMNS,
                "is_reached OR is_touched IS TRUE AS is_affected",
            )
        )

    def _rebuild_affected(self, batch: int, runs_in_window: DataFrame) -> None:
        runs = add_run_measures(runs_in_window.filter("is_affected"))
        affected_keys = KeySet(runs.select(RUN_KEY))
        recordings = self._recordings.read(affected_keys)
        baseline_speeds = never_broadcast(usual_speed(runs_in_window))
        reps = build_reps_from_efforts(
            recordings.selectExpr("inline(efforts)"),
            baseline_speeds,
            self._settings.reps,
        )
        detail_dfs = (
            split_metrics(self._splits.read(affected_keys)),
            recordings,
            workout_labels(reps),
        )
        facts = run_facts(runs, *map(never_broadcast, detail_dfs))
        facts_with_sync = facts.join(
            never_broadcast(self._syncs.read(affected_keys)), RUN_KEY
        )
        self._facts.replace(
            batch,
            affected_keys,
            facts_with_sync.selectExpr(*facts.columns, "synced_at AS last_synced_at"),
        )
