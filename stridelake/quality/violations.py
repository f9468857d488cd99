"""Data quality rules for sources and marts. Each rule returns the rows that violate it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stridelake.config import DEFAULT_FRESHNESS_DAYS
from stridelake.functions.numbers import within_relative_tolerance
from stridelake.functions.sql import named
from stridelake.models.nutrition import add_macro_calories
from stridelake.models.staging import POSITION_COLUMNS
from stridelake.operators.checks import (
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique_combination,
    check_value_in_range,
)


def key_text(keys: Sequence[str]) -> str:
    """Return a SQL expression that concatenates the key columns into a string such as '7|2026-03-09'."""
    return f"concat_ws('|', {', '.join(f'string({key})' for key in keys)})"


def format_rejected_rows(rejected_df: DataFrame, table: str) -> DataFrame:
    """Project a table's quarantined rows onto a common schema, with the raw value of its position column."""
    activity_id_expr = (
        "activity_id"
        if "activity_id" in rejected_df.columns
        else "bigint(NULL) AS activity_id"
    )
    return rejected_df.selectExpr(
        "athlete_id",
        activity_id_expr,
        "synced_at",
        "reason",
        f"{POSITION_COLUMNS[table].cell} AS cell",
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count (`n`) and number of distinct `syncs`."""
    duplicates = check_unique_combination(
        df, keys, owner="min(athlete_id)", syncs="count(DISTINCT synced_at)"
    )
    return duplicates.select(
        *named(row_key=key_text(keys), athlete_id="owner"), "n", "syncs"
    )


def find_missing_or_invalid_values(
    staged_df: DataFrame, row_key: str, column: str, accepted: Sequence[str] = ()
) -> DataFrame:
    """Return rows where `column` is null or, if `accepted` is given, not an accepted value."""
    invalid_df = check_not_null(staged_df, column)
    if accepted:
        invalid_df = invalid_df.unionByName(
            check_accepted_values(staged_df, column, accepted)
        )
    return invalid_df.select(
        "athlete_id",
        *named(
            row_key=key_text([row_key]),
            problem=f"IF({column} IS NULL, 'missing', 'not_accepted')",
            found_value=f"string({column})",
        ),
    )


def find_orphan_rows(staged_df: DataFrame, activities: DataFrame) -> DataFrame:
    """Return runs that have splits or samples but no parseable lap. Rows are aggregated before the join."""
    counts_per_run = staged_df.groupBy("activity_id").agg(
        *named(athlete_id="min(athlete_id)", orphan_rows="count(*)")
    )
    return check_relationships(counts_per_run, activities, ["activity_id"])


def find_source_range_violations(
    staged_df: DataFrame, item_number: str, column: str, low: float, high: float
) -> DataFrame:
    """Return out-of-range values in staged runs, splits or samples."""
    return check_value_in_range(staged_df, column, low, high).select(
        "athlete_id",
        "activity_id",
        *named(item_number=f"int({item_number})", found_value=column),
    )


def find_model_range_violations(
    model_df: DataFrame, keys: Sequence[str], column: str, low: float, high: float
) -> DataFrame:
    """Return out-of-range values in a model, each with its row key."""
    return check_value_in_range(model_df, column, low, high).select(
        *named(row_key=key_text(keys), found_value=column)
    )


def check_split_totals(
    activities: DataFrame, readable_km_splits: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Return runs whose splits do not sum to their distance. Duplicate splits are included in order to detect them."""
    totals = readable_km_splits.groupBy("activity_id").agg(
        *named(split_distance_m="sum(distance_m)")
    )
    return (
        activities.join(totals, "activity_id")
        .filter(
            f"NOT {within_relative_tolerance('split_distance_m', 'distance_m', tolerance)}"
        )
        .select("athlete_id", "activity_id", "distance_m", "split_distance_m")
    )


def check_macro_calories(dailies: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Return days where calories from protein, carbs and fat differ from logged calories beyond the tolerance."""
    return (
        add_macro_calories(dailies)
        .filter(
            f"NOT {within_relative_tolerance('calories_from_macros', 'calories', tolerance)}"
        )
        .select("athlete_id", "log_date", "calories", "calories_from_macros")
    )


def check_freshness(
    bounds: DataFrame,
    athlete_settings: DataFrame,
    max_lag_days: int = DEFAULT_FRESHNESS_DAYS,
) -> DataFrame:
    """Return athletes whose latest run lags too far behind their food log, which suggests a stalled import.

    Lag is measured between the two sources, not against the current date. An athlete's `freshness_warn_days`
    overrides `max_lag_days`.
    """
    return (
        bounds.join(athlete_settings, "athlete_id", "left")
        .select("*", *named(lag_days="datediff(latest_log, latest_run)"))
        .filter(f"lag_days > coalesce(freshness_warn_days, {max_lag_days})")
        .select("athlete_id", "latest_run", "latest_log", "lag_days")
    )
