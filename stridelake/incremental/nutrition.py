"""Nutrition log and goal history stores, updated incrementally as the sheets are edited."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.sql import named
from stridelake.incremental.tables import BatchLog, KeyedTable, KeySet
from stridelake.models.goals import (
    GOAL_KEYS,
    build_history_from_windows,
    latest_sheet_windows,
    sheet_windows,
)
from stridelake.models.nutrition import ROLLING_DAYS, add_rolling_intake
from stridelake.models.staging import latest_dailies, readable_dailies
from stridelake.operators.history import overlapping_windows

log = logging.getLogger(__name__)

# Date comes first: a sync contains recent days for most athletes, so date is the more selective key.
DAY_KEYS = ["log_date", "athlete_id"]


def _deduplicate_per_sync(dailies: DataFrame) -> DataFrame:
    return latest_dailies(dailies, per_sync=True)


def _expand_day_keys(dailies: DataFrame, days_before: int, days_after: int) -> KeySet:
    dates_expr = f"explode(sequence(date_sub(log_date, {days_before}), date_add(log_date, {days_after})))"
    return KeySet.of(
        dailies.select("athlete_id", *named(log_date=dates_expr)), *DAY_KEYS
    )


class NutritionLogStore:
    """Nutrition log with one row per athlete and logged day, including rolling averages and a sync count."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._versions = BatchLog(
            spark, f"{root}/versions", DAY_KEYS, _deduplicate_per_sync
        )
        self._days = KeyedTable(spark, f"{root}/days", DAY_KEYS)

    def apply(self, batch_id: int, raw_dailies: DataFrame) -> None:
        """Upsert a batch of raw daily records and recompute the rolling averages whose windows include them."""
        if self._days.has(batch_id):
            return
        batch_dailies = self._versions.append(
            batch_id, _deduplicate_per_sync(readable_dailies(raw_dailies))
        )
        lookback_days = ROLLING_DAYS - 1
        affected_keys = _expand_day_keys(batch_dailies, 0, lookback_days)
        versions = self._versions.versions(
            _expand_day_keys(batch_dailies, lookback_days, lookback_days)
        )
        sync_stats = versions.groupBy(*DAY_KEYS).agg(
            *named(
                versions="count(DISTINCT synced_at)",
                first_synced_at="min(synced_at)",
                last_synced_at="max(synced_at)",
            )
        )
        latest_intake = latest_dailies(versions).select(
            "athlete_id", "log_date", "day_type", "protein_g", "calories"
        )
        rolling_intake = add_rolling_intake(latest_intake)
        self._days.replace(
            batch_id,
            affected_keys,
            affected_keys.restrict(
                rolling_intake.join(sync_stats, ["athlete_id", "log_date"])
            ),
        )

    def read(self) -> DataFrame:
        """Return the stored nutrition log."""
        return self._days.read()


class GoalHistoryStore:
    """Goal history with an `is_current` flag. A newer sheet row replaces all validity windows for its day type."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._windows = BatchLog(
            spark, f"{root}/sheet_windows", GOAL_KEYS, latest_sheet_windows
        )
        self._history = KeyedTable(spark, f"{root}/history", GOAL_KEYS)

    def apply(self, batch_id: int, raw_goals: DataFrame) -> None:
        """Merge a batch of raw sheet rows and log a warning if the resulting validity windows overlap."""
        if self._history.has(batch_id):
            return
        affected_keys = KeySet.of(
            self._windows.append(batch_id, sheet_windows(raw_goals)), *GOAL_KEYS
        )
        history = build_history_from_windows(self._windows.read(affected_keys)).select(
            "*", *named(is_current="valid_to IS NULL")
        )
        stored_history = self._history.replace(batch_id, affected_keys, history)
        if overlap_count := overlapping_windows(stored_history, GOAL_KEYS).count():
            log.warning(
                "Batch %d leaves %d pairs of target windows that overlap",
                batch_id,
                overlap_count,
            )

    def read(self) -> DataFrame:
        """Return the stored goal history."""
        return self._history.read()
