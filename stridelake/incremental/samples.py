"""Incrementally maintain per-run results as samples arrive."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stridelake.incremental.tables import BatchLog, KeyedTable, KeySet
from stridelake.models.staging import has_oversized_run, latest_samples, parse_samples
from stridelake.operators.skew import prepare_for_skew_join


class SampleLog(BatchLog):
    """An append-only log of parsed samples, deduplicated on read to one per run and second.

    Batches with an oversized run are deduplicated on write, so reads never need to check the history for that skew.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark,
            f"{root}/samples",
            ["activity_id"],
            partial(latest_samples, flooded=False),
        )

    def append(self, batch: int, rows: DataFrame) -> DataFrame:
        """Append a batch of parsed samples unless it is already committed. Return its stored rows either way."""
        if has_oversized_run(rows):
            rows = latest_samples(rows, flooded=True).select(*rows.columns)
        return super().append(batch, rows)


class PerRunStore:
    """Stores the result of applying `transform` to each run's samples, recomputed when new samples arrive.

    All of a run's previous rows are replaced, so no stale rows remain.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._samples = SampleLog(spark, root)
        self._results = KeyedTable(spark, f"{root}/results", ["activity_id"])
        self._derive = transform

    def apply(self, batch: int, raw_samples: DataFrame) -> None:
        """Ingest a batch of raw samples and recompute the affected runs."""
        if self._results.has(batch):
            return
        new_samples = self._samples.append(batch, parse_samples(raw_samples))
        run_keys = KeySet(
            prepare_for_skew_join(new_samples.select("activity_id").distinct())
        )
        self._results.replace(
            batch, run_keys, self._derive(self._samples.read(run_keys))
        )

    def read(self, run_keys: KeySet | None = None) -> DataFrame:
        """Return the stored results, optionally filtered to `run_keys`."""
        return self._results.read(run_keys)
