"""Data profiling and reconciliation of the raw exports. Audits report metrics rather than pass or fail."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from stridelake.functions.cells import is_blank, is_error
from stridelake.functions.numbers import within_relative_tolerance
from stridelake.functions.sql import literal, named, over
from stridelake.functions.units import METRES_PER_UNIT
from stridelake.models.sensors import with_monotonic_distance
from stridelake.models.staging import (
    DAILY_MEASURES,
    RUN_MEASURES,
    SAMPLE_MEASURES,
    SPLIT_MEASURES,
    latest_splits,
)
from stridelake.operators.frames import clean_numeric, union_by_name
from stridelake.operators.timeseries import asof_interpolate
from stridelake.sources.schemas import text_columns

# The columns of each raw table that staging parses as numbers.
NUMERIC_COLUMNS = {
    "run_laps": tuple(RUN_MEASURES.values()),
    "km_splits": tuple(SPLIT_MEASURES.values()),
    "mile_splits": tuple(SPLIT_MEASURES.values()),
    "sensor_samples": tuple(SAMPLE_MEASURES.values()),
    "nutrition_dailies": tuple(DAILY_MEASURES.values()),
}


def _profile_columns(
    df: DataFrame,
    table: str,
    columns: Sequence[str],
    build_metrics: Callable[[str], dict[str, str]],
) -> DataFrame:
    """Return one row of metrics per column by aggregating in a single pass, then unpivoting the one-row result."""
    struct_exprs = [
        f"struct({literal(table)} AS table_name, {literal(column)} AS column_name, "
        + ", ".join(
            f"{aggregate} AS {name}"
            for name, aggregate in build_metrics(column).items()
        )
        + ")"
        for column in columns
    ]
    return df.agg(*named(profiles=f"array({', '.join(struct_exprs)})")).selectExpr(
        "inline(profiles)"
    )


def profile_numeric_columns(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count the numeric, blank, formula-error and unparseable cells per numeric column, with min, max and mean."""

    def build_metrics(column: str) -> dict[str, str]:
        blank_expr = is_blank(f"{column}_text")
        error_expr = is_error(f"{column}_text")
        null_expr = f"{column} IS NULL"
        return {
            "number_cells": f"count({column})",
            "blank_cells": f"count_if({null_expr} AND {blank_expr})",
            "error_cells": f"count_if({null_expr} AND {error_expr})",
            "other_cells": f"count_if({null_expr} AND NOT {blank_expr} AND NOT {error_expr})",
            "min_value": f"min({column})",
            "max_value": f"max({column})",
            "mean_value": f"avg({column})",
        }

    def profile_table(table: str) -> DataFrame:
        columns = NUMERIC_COLUMNS[table]
        with_raw_text = raw[table].selectExpr(
            *columns, *(f"{column} AS {column}_text" for column in columns)
        )
        return _profile_columns(
            clean_numeric(with_raw_text, columns), table, columns, build_metrics
        )

    return union_by_name(map(profile_table, NUMERIC_COLUMNS))


def profile_text_columns(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals for each text column to detect data lost or shifted during a transfer.

    A CRLF pair counts as one character, since CSV readers may normalise line endings inside cells.
    """

    def build_metrics(column: str) -> dict[str, str]:
        return {
            "row_count": "count(*)",
            "filled_cells": f"count_if({column} != '')",
            "error_cells": f"count_if(startswith({column}, '#'))",
            "total_chars": rf"coalesce(sum(length(replace({column}, '\r\n', '\n'))), 0)",
        }

    return union_by_name(
        _profile_columns(df, table, text_columns(table), build_metrics)
        for table, df in raw.items()
    )


def pace_text_audit(readable_splits: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Count, per athlete and unit, the sheet's text paces that are unparseable or differ from the recomputed pace."""
    pace_diff = "abs(sheet_pace_s_per_unit - pace_s_per_unit)"
    return readable_splits.groupBy("athlete_id", "split_unit").agg(
        *named(
            splits="count(*)",
            unreadable_paces="count_if(sheet_pace_s_per_unit IS NULL)",
            compared=f"count({pace_diff})",
            disagreeing=f"count_if(NOT {within_relative_tolerance('sheet_pace_s_per_unit', 'pace_s_per_unit', tolerance)})",
            max_gap_s=f"max({pace_diff})",
        )
    )


def reconcile_sensor_totals(
    activities: DataFrame, session_totals: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Reconcile each run's reported distance with its sensor distance.

    A shorter sensor distance indicates an interrupted recording; a longer one indicates a cropped run.
    """
    reported = activities.selectExpr(
        "athlete_id",
        "activity_id",
        "distance_m AS reported_distance_m",
        "elapsed_time_s AS reported_elapsed_s",
    )
    verdict_expr = f"""CASE
        WHEN distance_m IS NULL OR reported_distance_m IS NULL THEN 'unknown'
        WHEN {within_relative_tolerance('distance_m', 'reported_distance_m', tolerance)} THEN 'match'
        WHEN distance_m < reported_distance_m THEN 'samples_short'
        ELSE 'samples_long' END"""
    return reported.join(session_totals, "activity_id").selectExpr(
        "athlete_id",
        "activity_id",
        "reported_distance_m",
        "distance_m AS sampled_distance_m",
        "reported_elapsed_s",
        "elapsed_time_s AS sampled_elapsed_s",
        f"{verdict_expr} AS verdict",
    )


def split_drift(
    readable_km_splits: DataFrame,
    activities: DataFrame,
    samples: DataFrame,
    tolerance_m: float = 100,
) -> DataFrame:
    """Return one row per kilometre split and per range of missing splits, with its `fault`, if any.

    'missing' covers `split_number` through `last_split_number`, before a later split or within the run's reported
    distance. 'repeated' marks a split exported more than once. 'mismeasured' marks a split whose absolute `drift_m`
    exceeds the tolerance. Drift is the split's distance minus the distance implied by its elapsed time at the
    sensor's speed over the same segment. Splits are aligned to the track by split number, so an error in one
    does not shift later splits.
    """
    metres_per_km = literal(METRES_PER_UNIT["km"])
    keys = ["activity_id", "split_number"]
    split_counts = readable_km_splits.groupBy(*keys).agg(*named(copies="count(*)"))
    splits = (
        latest_splits(readable_km_splits)
        .select(*keys, "distance_m", "elapsed_time_s")
        .join(split_counts, keys)
    )

    boundaries = splits.filter("distance_m > 0").select(
        *keys, *named(into_m="explode(array(0D, distance_m))")
    )
    sensor_times = (
        asof_interpolate(
            boundaries.select(
                *keys, *named(track_m=f"(split_number - 1L) * {metres_per_km} + into_m")
            ),
            _first_arrival_times(samples),
            ["activity_id"],
            "track_m",
            "reached_s",
        )
        .groupBy(*keys)
        .agg(
            *named(
                sampled_time_s="IF(count(reached_s) = 2, nanvl(max(reached_s) - min(reached_s), NULL), NULL)"
            )
        )
    )
    fault_expr = f"CASE WHEN copies > 1 THEN 'repeated' WHEN abs(drift_m) > {tolerance_m} THEN 'mismeasured' END"
    audited_splits = (
        splits.join(sensor_times, keys, "left")
        .select(
            *keys,
            *named(last_split_number="split_number"),
            "copies",
            *splits.columns[2:4],
            "sampled_time_s",
        )
        .select(
            "*",
            *named(
                drift_m="distance_m * (1 - try_divide(elapsed_time_s, sampled_time_s))"
            ),
        )
        .select("*", *named(fault=fault_expr))
    )
    return union_by_name(
        [audited_splits, _find_missing_splits(split_counts, activities)]
    )


def _first_arrival_times(samples: DataFrame) -> DataFrame:
    """Return the time (`reached_s`) each run first reached each track position, with NaN (unknown) past the end."""
    points = (
        with_monotonic_distance(samples)
        .groupBy("activity_id", "track_m")
        .agg(*named(reached_s="double(min(elapsed_s))"))
    )
    is_last = f"lead(track_m) {over(['activity_id'], ['track_m'])} IS NULL"
    current_point = "struct(track_m, reached_s)"
    nan_sentinel = "struct(track_m + 1 AS track_m, double('NaN') AS reached_s)"
    end_padding = "struct(track_m + 0.5 AS track_m, reached_s)"
    return points.select("*", *named(is_last=is_last)).selectExpr(
        "activity_id",
        f"inline(IF(is_last, array({current_point}, {end_padding}, {nan_sentinel}), array({current_point})))",
    )


def _find_missing_splits(splits: DataFrame, activities: DataFrame) -> DataFrame:
    """Find gaps in the split numbers of runs with at least one split. One split is expected per whole kilometre."""
    exclusive_end = (
        f"try_cast(distance_m / {literal(METRES_PER_UNIT['km'])} AS INT) + 1L"
    )
    upper_bounds = activities.join(
        splits.groupBy("activity_id").agg(*named(highest="max(split_number)")),
        "activity_id",
    ).select("activity_id", *named(number=f"greatest({exclusive_end}, highest)"))
    split_numbers = union_by_name(
        [
            splits.select("activity_id", *named(number="bigint(split_number)")),
            upper_bounds,
        ]
    )
    return (
        split_numbers.select(
            "*",
            *named(
                before=f"greatest(lag(number) {over(['activity_id'], ['number'])}, 0)"
            ),
        )
        .filter("number > before + 1")
        .select(
            "activity_id",
            *named(split_number="int(before + 1)", last_split_number="int(number - 1)"),
        )
        .select("*", *named(copies="0L", fault="'missing'"))
    )
