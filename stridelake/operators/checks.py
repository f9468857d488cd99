"""Generic data quality checks. Each returns its violations, so an empty result means the check passed.

To check only part of a table, filter it first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stridelake.functions.numbers import at_least
from stridelake.functions.sql import literal, literals, named


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null."""
    return df.filter(f"{column} IS NULL")


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str | int]
) -> DataFrame:
    """Return rows where `column` is not in `values`. Nulls pass."""
    return df.filter(f"{column} NOT IN ({literals(values)})")


def check_value_in_range(
    df: DataFrame, column: str, low: float, high: float
) -> DataFrame:
    """Return rows where `column` is outside the inclusive range. Nulls pass."""
    return df.filter(
        f"NOT ({at_least(column, literal(low))} AND {at_least(literal(high), column)})"
    )


def check_relationships(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows whose foreign key has no match in `parent`. Keys containing a null pass."""
    return child.dropna(subset=list(keys)).join(
        parent.select(*keys), list(keys), "left_anti"
    )


def check_unique_combination(
    df: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return duplicate keys with their row count `n` and any `extra_aggs`. Nulls are treated as equal."""
    return df.groupBy(*keys).agg(*named(n="count(*)", **extra_aggs)).filter("n > 1")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their row count `n`."""
    return check_unique_combination(df.filter(f"{column} IS NOT NULL"), [column])


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their row count `n`."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    return (
        df.groupBy(*keys).agg(*named(n="count(*)")).filter(f"n > 1 OR {has_null_key}")
    )
