"""Operators for deduplicating rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stridelake.functions.sql import named, over


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows: int = 1
) -> DataFrame:
    """Return the first `rows` rows for each key, ranked by `order_by`.

    Spark also applies the limit before the shuffle, so a key with millions of duplicates shuffles only
    `rows` of them from each input partition.
    """
    ranked = df.select("*", *named(_rank=f"row_number() {over(keys, order_by)}"))
    return ranked.filter(f"_rank <= {rows}").drop("_rank")


def first_per_step(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    order_by: Sequence[str],
    **extra_aggs: str,
) -> DataFrame:
    """Return the first row for each step of a series, with `is_repeated` flagging steps that had duplicates.

    `extra_aggs` defines additional aggregates computed over all rows of the step.
    Rows with a null step are dropped. The result is partitioned by `keys` and sorted by `step_col`, so
    windows and aggregates over the series need no further shuffle or sort. Each series runs in one task:
    if it may be heavily duplicated, first reduce it to two rows per step with `first_per_group`.
    """
    window = over(keys, [step_col, *order_by])
    flagged = df.select(
        "*",
        *named(
            _is_copy=f"{step_col} <=> lag({step_col}) {window}",
            is_repeated=f"{step_col} <=> lead({step_col}) {window}",
        ),
    )
    step_window = over(keys, [step_col], "RANGE BETWEEN CURRENT ROW AND CURRENT ROW")
    agg_cols = named(
        **{name: f"{aggregate} {step_window}" for name, aggregate in extra_aggs.items()}
    )
    return flagged.select("*", *agg_cols).filter("NOT _is_copy").drop("_is_copy")


def find_duplicate_steps(
    df: DataFrame, keys: Sequence[str], step_col: str
) -> DataFrame:
    """Return all rows whose step is duplicated within their series. Each series runs in one task."""
    window = over(keys, [step_col])
    is_duplicate = (
        f"{step_col} IN (lag({step_col}) {window}, lead({step_col}) {window})"
    )
    return (
        df.select("*", *named(_is_shared=is_duplicate))
        .filter("_is_shared")
        .drop("_is_shared")
    )
