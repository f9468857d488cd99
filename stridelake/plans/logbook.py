"""Model lineage from raw tables to marts."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from stridelake.config import Settings
from stridelake.models import (
    calendar,
    efforts,
    goals,
    load,
    nutrition,
    reps,
    route,
    runs,
    sensors,
    splits,
    staging,
    weekly,
)
from stridelake.session import map_concurrently
from stridelake.sources.parquet import ParquetTables
from stridelake.sources.scratch import ScratchSpace, scratch_folder
from stridelake.sources.warehouse import Release, Warehouse

# Primary key columns of each published model.
STAGING_KEYS = {
    "activities": ("activity_id",),
    "km_splits": ("activity_id", "split_number"),
    "mile_splits": ("activity_id", "split_number"),
    "samples": ("activity_id", "elapsed_s"),
    "dailies": ("athlete_id", "log_date"),
    "goal_history": ("athlete_id", "goal_id"),
}
INTERMEDIATE_KEYS = {
    "split_metrics": ("activity_id",),
    "sensor_metrics": ("activity_id",),
    "reps": ("activity_id", "rep_number"),
    "daily_with_goals": ("athlete_id", "log_date"),
}
MART_KEYS = {
    "run_facts": ("activity_id",),
    "run_split_facts": ("activity_id", "split_unit", "split_number"),
    "route_profile": ("activity_id", "segment_index"),
    "workout_rep_facts": ("activity_id", "rep_number"),
    "daily_nutrition_facts": ("athlete_id", "log_date"),
    "training_load_daily": ("athlete_id", "date_day"),
    "weekly_summary": ("athlete_id", "week_start"),
    "athlete_calendar": ("athlete_id", "date_day"),
}
MODEL_KEYS = STAGING_KEYS | INTERMEDIATE_KEYS | MART_KEYS
MARTS = tuple(MART_KEYS)

# The column used for date range filters, for each mart that has one.
MART_DATE_COLUMNS = {
    "run_facts": "run_date",
    "workout_rep_facts": "run_date",
    "daily_nutrition_facts": "log_date",
    "training_load_daily": "date_day",
    "weekly_summary": "week_start",
    "athlete_calendar": "date_day",
}

# The staging model for each raw table.
RAW_TO_STAGING = {
    "run_laps": "activities",
    "km_splits": "km_splits",
    "mile_splits": "mile_splits",
    "sensor_samples": "samples",
    "nutrition_dailies": "dailies",
    "nutrition_goals": "goal_history",
}


def write_model(release: Release, name: str, df: DataFrame) -> DataFrame:
    """Write a model and return the stored rows. Dated marts are sorted within each file so date filters read few pages.

    The sort needs no shuffle and, unlike partitioning by day, does not turn one mistyped year into thousands of files.
    """
    return release.write(
        name,
        (
            df.sortWithinPartitions(MART_DATE_COLUMNS[name])
            if name in MART_DATE_COLUMNS
            else df
        ),
    )


class Logbook:
    """All models derived from one set of raw tables, exposed as DataFrames that are planned on first access.

    Use `store` or `use_published` to replace a model with a materialized copy. Models planned afterwards
    read that copy, which lets a job choose where to truncate the lineage.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Mapping[str, DataFrame],
        settings: Settings = Settings(),
    ) -> None:
        self.spark = spark
        self.raw = raw
        self.settings = settings
        self._quarantined: dict[str, DataFrame] = {}
        self._kept_result: Callable[..., DataFrame] | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = Settings()
    ) -> "Logbook":
        """Create a Logbook from a folder of raw Parquet tables."""
        return cls(spark, ParquetTables(spark, data_dir), settings)

    def model(self, name: str) -> DataFrame:
        """Return the model with the given name."""
        if not isinstance(getattr(type(self), name, None), cached_property):
            raise KeyError(f"no model is named {name}")
        return getattr(self, name)

    def readable(self, table: str) -> DataFrame:
        """Return a raw table's parsed, typed rows before deduplication."""
        return staging.TABLE_PARSERS[table](self.raw[table])

    def unreadable(self, table: str) -> DataFrame:
        """Return a raw table's rows that cannot be staged, with the rejection reason."""
        if table in self._quarantined:
            return self._quarantined[table]
        return staging.get_rejected_rows(self.raw[table], table)

    def quarantine(self, table: str, release: Release) -> DataFrame:
        """Write a raw table's rejected rows, with all columns, to `quarantine_{table}` and return them."""
        self._quarantined[table] = release.write(
            f"quarantine_{table}", self.unreadable(table)
        )
        return self._quarantined[table]

    def samples_of(self, runs_df: DataFrame) -> DataFrame:
        """Return staged samples for the runs in a materialized DataFrame, without parsing or sorting other runs.

        Spark cannot push a join on `samples` down past deduplication, so this filters the raw rows first.
        If all samples are already cached, the cache is used instead.
        """
        ids_df = runs_df.select("activity_id")
        if "samples" in vars(self) and self.samples.is_cached:
            return self.samples.join(ids_df, "activity_id", "left_semi")
        return staging.stage_samples(
            self.raw["sensor_samples"].join(ids_df, "activity_id", "left_semi")
        )

    def store(self, names: Iterable[str], release: Release | None = None) -> None:
        """Write models concurrently to a release, or to scratch by default, and use the stored copies from then on."""
        target = release or Release(scratch_folder(self.spark, "models"))
        map_concurrently(
            self.spark,
            lambda name: setattr(
                self, name, write_model(target, name, self.model(name))
            ),
            names,
        )

    def result_of(self, query_fn: Callable[["Logbook"], DataFrame]) -> DataFrame:
        """Apply `query_fn` to the models. Within `keeping_results`, the result is computed once and reused."""
        return self._kept_result(query_fn) if self._kept_result else query_fn(self)

    @contextmanager
    def keeping_results(self) -> Iterator[None]:
        """Cache the results of `result_of` in scratch until the block exits."""
        with ScratchSpace(self.spark) as scratch:
            self._kept_result = cache(
                lambda query_fn: scratch.materialize(query_fn(self))
            )
            try:
                yield
            finally:
                self._kept_result = None

    def use_published(self, warehouse: Warehouse, names: Iterable[str] = MARTS) -> None:
        """Read models from a warehouse instead of computing them."""
        map_concurrently(
            self.spark, lambda name: setattr(self, name, warehouse.table(name)), names
        )

    def create_views(self, prefix: str = "logbook_") -> None:
        """Register the staging tables, intermediate models and marts as temp views, such as `logbook_activities`."""
        for name in MODEL_KEYS:
            self.model(name).createOrReplaceTempView(prefix + name)

    # Staging

    @cached_property
    def activities(self) -> DataFrame:
        return staging.stage_activities(self.raw["run_laps"])

    @cached_property
    def km_splits(self) -> DataFrame:
        return staging.stage_splits(self.raw["km_splits"], "km")

    @cached_property
    def mile_splits(self) -> DataFrame:
        return staging.stage_splits(self.raw["mile_splits"], "mi")

    @cached_property
    def samples(self) -> DataFrame:
        return staging.stage_samples(self.raw["sensor_samples"])

    @cached_property
    def dailies(self) -> DataFrame:
        return staging.stage_dailies(self.raw["nutrition_dailies"])

    @cached_property
    def goal_history(self) -> DataFrame:
        return goals.goal_history(self.raw["nutrition_goals"])

    # Intermediate models

    @cached_property
    def runs(self) -> DataFrame:
        return runs.add_run_measures(self.activities)

    @cached_property
    def daily_runs(self) -> DataFrame:
        return runs.daily_runs(self.runs)

    @cached_property
    def daily_volume(self) -> DataFrame:
        return load.daily_volume(self.daily_runs)

    @cached_property
    def usual_speed(self) -> DataFrame:
        return runs.usual_speed(self.activities, sized_by=self.raw["run_laps"])

    @cached_property
    def splits(self) -> DataFrame:
        return splits.union_splits(self.km_splits, self.mile_splits)

    @cached_property
    def split_metrics(self) -> DataFrame:
        return splits.split_metrics(self.km_splits)

    @cached_property
    def sensor_metrics(self) -> DataFrame:
        return sensors.sensor_metrics(self.samples, self.settings.hr_max)

    @cached_property
    def distance_buckets(self) -> DataFrame:
        return route.distance_buckets(self.samples)

    @cached_property
    def smoothed_speed(self) -> DataFrame:
        return efforts.smooth_speed(self.samples, self.settings.reps)

    @cached_property
    def efforts(self) -> DataFrame:
        return efforts.find_efforts(self.samples, self.settings.reps)

    @cached_property
    def reps(self) -> DataFrame:
        return reps.build_reps_from_efforts(
            self.efforts, self.usual_speed, self.settings.reps
        )

    @cached_property
    def workout_labels(self) -> DataFrame:
        return reps.workout_labels(self.reps)

    @cached_property
    def daily_with_goals(self) -> DataFrame:
        return goals.daily_with_goals(self.dailies, self.goal_history)

    @cached_property
    def bounds(self) -> DataFrame:
        return calendar.dataset_bounds(self.activities, self.dailies)

    @cached_property
    def day_ledger(self) -> DataFrame:
        return weekly.day_ledger(
            self.athlete_calendar, self.daily_runs, self.daily_nutrition_facts
        )

    # Marts

    @cached_property
    def run_facts(self) -> DataFrame:
        return runs.run_facts(
            self.runs, self.split_metrics, self.sensor_metrics, self.workout_labels
        )

    @cached_property
    def run_split_facts(self) -> DataFrame:
        return splits.run_split_facts(self.splits, self.runs)

    @cached_property
    def route_profile(self) -> DataFrame:
        return route.route_profile(self.distance_buckets, self.runs)

    @cached_property
    def workout_rep_facts(self) -> DataFrame:
        return reps.workout_rep_facts(self.reps, self.runs)

    @cached_property
    def daily_nutrition_facts(self) -> DataFrame:
        return nutrition.daily_nutrition_facts(self.daily_with_goals, self.daily_runs)

    @cached_property
    def training_load_daily(self) -> DataFrame:
        return load.compute_training_load(self.daily_volume)

    @cached_property
    def weekly_summary(self) -> DataFrame:
        return weekly.weekly_summary(self.day_ledger)

    @cached_property
    def athlete_calendar(self) -> DataFrame:
        return calendar.athlete_calendar(self.bounds)
