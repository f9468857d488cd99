"""Exact medians that scale to heavily skewed keys.

Sorting a key's values in one task is fastest, and is used when a row count confirms that they fit.
Otherwise the median is selected in two steps: a histogram locates the narrow bins containing the middle
ranks, and only the distinct values in those bins are sorted. With about as many bins as values per bin,
no task processes much more than the square root of the key's row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stridelake.functions.numbers import quantile_of_sorted
from stridelake.functions.sql import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    literal,
    named,
    over,
)
from stridelake.operators.frames import union_by_name
from stridelake.operators.skew import find_hot_keys, max_hot_key_count, join_aggregate

# Maximum rows per key for a single task: a few megabytes, and a few seconds of sorting.
MAX_KEY_ROWS = 500_000

_SORTED_ARRAY_STATS = {
    "observations": "bigint(size(_sorted))",
    "median": quantile_of_sorted("_sorted", 0.5),
}

# True if the ranks from `_below + 1` through `_below + _rows` include either middle rank.
_CONTAINS_MEDIAN = "_below < _total DIV 2 + 1 AND _below + _rows >= (_total + 1) DIV 2"


def grouped_median(
    df: DataFrame, keys: Sequence[str], value: str, max_rows: int = MAX_KEY_ROWS
) -> DataFrame:
    """Return the count (`observations`) and `median` of each key's non-null values, omitting keys with none."""
    non_null_df = df.filter(f"{value} IS NOT NULL")
    hot_key_rows = max_hot_key_count(non_null_df, keys, max_rows)
    if not hot_key_rows:
        sorted_values = non_null_df.groupBy(*keys).agg(
            *named(_sorted=f"sort_array(collect_list({value}))")
        )
        return sorted_values.select(*keys, *named(**_SORTED_ARRAY_STATS))
    counts = _binned_counts(non_null_df, keys, value, hot_key_rows)
    median_bins = _find_median_bins(_sum_counts(counts, [*keys, "_bin"]), keys)
    return _median_from_counts(counts.join(median_bins, [*keys, "_bin"]), keys)


def with_trailing_median(
    df: DataFrame,
    key: str,
    date_col: str,
    value: str,
    days: int,
    max_rows: int = MAX_KEY_ROWS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the `median` of the key's values over each row's date and the preceding `days` days.

    `observations` counts those values; rows with none are dropped. Hot keys are detected in
    `sized_by`, which can be any DataFrame that is cheaper to compute than `df` and has at least as many rows per key.
    """
    sized_by = df if sized_by is None else sized_by
    hot_key_rows = max_hot_key_count(sized_by, [key], max_rows)
    if not hot_key_rows:
        return _trailing_median_by_window(df, key, date_col, value, days)
    hot_keys = find_hot_keys(sized_by, [key], max_rows)
    non_skewed_df, skewed_df = (
        join_aggregate(df, hot_keys, [key], how) for how in ("left_anti", "left_semi")
    )
    daily_medians = _trailing_median_by_histogram(
        skewed_df, key, date_col, value, days, hot_key_rows
    )
    skewed_result = join_aggregate(skewed_df, daily_medians, [key, date_col])
    return union_by_name(
        [
            _trailing_median_by_window(non_skewed_df, key, date_col, value, days),
            skewed_result,
        ]
    )


def _trailing_median_by_window(
    df: DataFrame, key: str, date_col: str, value: str, days: int
) -> DataFrame:
    """Compute trailing medians with a window over daily groups, sorting once per day instead of once per row."""
    window = over([key], [date_col], f"RANGE BETWEEN {days} PRECEDING AND CURRENT ROW")
    return (
        df.repartition(key)
        .groupBy(key, date_col)
        .agg(
            *named(
                _members=f"collect_list(struct({', '.join(df.columns)}))",
                _values=f"collect_list({value})",
            )
        )
        .select(
            "_members",
            *named(_sorted=f"sort_array(flatten(collect_list(_values) {window}))"),
        )
        .select("_members", *named(**_SORTED_ARRAY_STATS))
        .selectExpr(
            "inline(IF(observations > 0, _members, NULL))", "observations", "median"
        )
    )


def _trailing_median_by_histogram(
    df: DataFrame, key: str, date_col: str, value: str, days: int, key_rows: int
) -> DataFrame:
    """Compute trailing medians by exploding each day's histogram, rather than its rows, across its windows."""
    counts = _binned_counts(
        df, [key, date_col], value, key_rows / (days + 1)
    ).withColumnRenamed(date_col, "_seen_on")
    exploded_bins = _sum_counts(counts, [key, "_seen_on", "_bin"]).select(
        "*",
        *named(
            **{date_col: f"explode(sequence(_seen_on, date_add(_seen_on, {days})))"}
        ),
    )
    median_bins = _find_median_bins(
        _sum_counts(exploded_bins, [key, date_col, "_bin"]), [key, date_col]
    )
    candidates = counts.join(median_bins, [key, "_bin"]).filter(
        f"datediff({date_col}, _seen_on) BETWEEN 0 AND {days}"
    )
    return _median_from_counts(
        _sum_counts(candidates, [key, date_col, "_bin", "_below", "_total", "_value"]),
        [key, date_col],
    )


def _binned_counts(
    df: DataFrame, keys: Sequence[str], value: str, group_rows: float
) -> DataFrame:
    """Count rows per key and distinct `_value`, and assign log-scale bins, which need no known value range."""
    bin_number = f"floor(signum(_value) * log1p(abs(_value) * 1e6) * {literal(math.sqrt(group_rows))})"
    values = df.select(*keys, *named(_value=f"double({value})")).filter(
        "_value IS NOT NULL"
    )
    return (
        values.groupBy(*keys, "_value")
        .agg(*named(_rows="count(*)"))
        .select("*", *named(_bin=bin_number))
    )


def _sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(*named(_rows="sum(_rows)"))


def _find_median_bins(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    ranks = named(
        _below=f"sum(_rows) {over(keys, ['_bin'], CUMULATIVE_FRAME)} - _rows",
        _total=f"sum(_rows) {over(keys, ['_bin'], UNBOUNDED_FRAME)}",
    )
    return histogram.select("*", *ranks).filter(_CONTAINS_MEDIAN).drop("_rows")


def _median_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    rank_offset = f"_below + sum(_rows) {over([*keys, '_bin'], ['_value'], CUMULATIVE_FRAME)} - _rows"
    return (
        counts.select(*keys, "_value", "_rows", "_total", *named(_below=rank_offset))
        .filter(_CONTAINS_MEDIAN)
        .groupBy(*keys)
        .agg(
            *named(
                observations="max(_total)", median="min(_value) / 2 + max(_value) / 2"
            )
        )
    )
