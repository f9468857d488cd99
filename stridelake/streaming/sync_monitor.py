"""Monitor the run and food-log streams to detect stalled run imports.

The latest dates never decrease, so they are kept in Spark's streaming aggregation state: two dates per athlete.
"""

from pyspark.sql import DataFrame, SparkSession

from stridelake.config import DEFAULT_FRESHNESS_DAYS
from stridelake.functions.sql import named
from stridelake.incremental.tables import BatchLog
from stridelake.models.staging import readable_dailies, readable_laps
from stridelake.operators.dedupe import first_per_group
from stridelake.operators.frames import union_by_name


def sync_status(
    laps: DataFrame, dailies: DataFrame, max_lag_days: int = DEFAULT_FRESHNESS_DAYS
) -> DataFrame:
    """Return each athlete's latest run and log dates, flagging runs that lag the log by more than `max_lag_days`.

    Accepts raw streaming or batch DataFrames.
    """
    run_dates = readable_laps(laps).select("athlete_id", "run_date")
    dates = union_by_name(
        [run_dates, readable_dailies(dailies).select("athlete_id", "log_date")]
    )
    return (
        dates.groupBy("athlete_id")
        .agg(*named(latest_run="max(run_date)", latest_log="max(log_date)"))
        .select("*", *named(lag_days="datediff(latest_log, latest_run)"))
        .select("*", *named(is_stalled=f"coalesce(lag_days > {max_lag_days}, false)"))
    )


class SyncStatusStore:
    """Stores the latest `sync_status` result for each athlete."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._updates = BatchLog(
            spark,
            f"{root}/status",
            ["athlete_id"],
            lambda df: first_per_group(df, ["athlete_id"], ["batch DESC"]),
        )

    def apply(self, batch_id: int, updates_df: DataFrame) -> None:
        """Upsert the status of each athlete updated in a micro-batch."""
        if self._updates.has(batch_id):
            # Spark commits streaming state only when a batch is consumed, so a replayed batch must be consumed too.
            updates_df.write.format("noop").mode("overwrite").save()
            return
        self._updates.append(
            batch_id, updates_df.select("*", *named(batch=f"bigint({batch_id})"))
        )

    def read(self) -> DataFrame:
        """Return the latest status for each athlete."""
        return self._updates.read().drop("batch")
