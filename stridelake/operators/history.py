"""Operators for SCD Type 2 history tables: `valid_from` is inclusive, `valid_to` is exclusive or null if open-ended.

A key has at most one validity window per start date, so its windows are collected into one small array
for lookup. This avoids join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stridelake.functions.sql import named


def _collect_windows_by_key(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    fields = ", ".join(["valid_from", "valid_to", *columns])
    return history.groupBy(*keys).agg(
        *named(_windows=f"sort_array(collect_list(struct({fields})))")
    )


def _window_contains(window: str, date_expr: str) -> str:
    return f"{window}.valid_from <= {date_expr} AND ({window}.valid_to IS NULL OR {date_expr} < {window}.valid_to)"


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from the history record valid on each fact's date, or nulls if there is none.

    Every fact appears exactly once. If windows overlap, the one with the latest `valid_from` is used.
    `matching_windows` holds the number of matches.
    """
    latest_exprs = {
        column: f"try_element_at(_in_force, -1).{column}" for column in columns
    }
    return (
        facts.join(_collect_windows_by_key(history, keys, columns), list(keys), "left")
        .select(
            "*",
            *named(
                _in_force=f"filter(_windows, w -> {_window_contains('w', date_col)})"
            ),
        )
        .select(
            *facts.columns,
            *named(
                **latest_exprs, matching_windows="coalesce(array_size(_in_force), 0)"
            ),
        )
    )


def overlapping_windows(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each pair of a key's windows where the later one (`b_from`) starts inside the earlier (`a_from`)."""
    overlap_starts = f"filter(_windows.valid_from, day -> day > _early.valid_from AND {_window_contains('_early', 'day')})"
    return (
        _collect_windows_by_key(history, keys)
        .select("*", *named(_early="explode(_windows)"))
        .select(
            *keys,
            *named(a_from="_early.valid_from", b_from=f"explode({overlap_starts})"),
        )
    )
