"""Operators over keyed time series with one row per key and time.

All windows are partitioned by the series key alone, so chained operators share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stridelake.functions.numbers import interpolate, weighted_mean
from stridelake.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    literal,
    named,
    over,
)
from stridelake.operators.frames import union_by_name

# Each EWMA pass combines this many partial sums from the previous pass.
_EWMA_RADIX = 4


def with_sample_weights(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str = "sample_s"
) -> DataFrame:
    """Weight each sample by the time until the next one. The last sample in a series has weight 1."""
    gap = f"lead({time_col}) {over(keys, [time_col])} - bigint({time_col})"
    return df.select("*", *named(**{output_col: f"coalesce({gap}, 1)"}))


def time_weighted_avg(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per series with the time-weighted mean of each value column, ignoring nulls."""
    means = {column: weighted_mean(column, "_weight") for column in value_cols}
    return (
        with_sample_weights(df, keys, time_col, "_weight")
        .groupBy(*keys)
        .agg(*named(**means))
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    output_col: str,
    member: str = "true",
) -> DataFrame:
    """Assign session numbers, starting at 1 per series. A gap greater than `max_gap` starts a new session.

    Only rows matching the `member` predicate form sessions. Other rows are kept with a null session number.
    """
    prev_time = f"max(IF({member}, bigint({time_col}), NULL)) {over(keys, [time_col], PRECEDING_FRAME)}"
    is_start = f"{member} AND coalesce({time_col} - {prev_time} > {max_gap}, true)"
    session_id = f"IF({member}, int(count_if(_opens) {over(keys, [time_col], CUMULATIVE_FRAME)}), NULL)"
    return (
        df.select("*", *named(_opens=is_start))
        .select("*", *named(**{output_col: session_id}))
        .drop("_opens")
    )


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per day from each key's first date to its last, filling missing days with 0."""
    end_date = (
        f"coalesce(date_sub(lead({date_col}) {over(keys, [date_col])}, 1), {date_col})"
    )
    days_df = df.select("*", *named(_until=end_date)).select(
        "*", *named(_day=f"explode(sequence({date_col}, _until))")
    )
    fill_exprs = {
        column: f"IF(_day = {date_col}, {column}, 0)" for column in value_cols
    }
    return days_df.select(*keys, *named(**{date_col: "_day"}, **fill_exprs))


def with_ewma(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    weight: float,
    output_col: str,
) -> DataFrame:
    """Add an exponentially weighted moving average: `weight * value + (1 - weight) * previous`, seeded with 0.

    Uses the full history at a fixed cost per row. After each pass, a row's decayed sum covers
    `_EWMA_RADIX` times as many rows as before. Iteration stops when the decay factor underflows
    to zero in double precision.
    """
    if not 1e-6 <= weight <= 1:
        raise ValueError(f"weight must lie between 0.000001 and 1, got {weight}")
    ewma_df, stride = (
        df.select("*", *named(_sum=f"{literal(float(weight))} * {value_col}")),
        1,
    )
    while (1.0 - weight) ** stride:
        lag_terms = (
            f"{literal((1.0 - weight) ** offset)} * lag(_sum, {offset}, 0) {over(keys, [time_col])}"
            for offset in range(stride, _EWMA_RADIX * stride, stride)
        )
        ewma_df = ewma_df.select(
            *df.columns, *named(_sum=" + ".join(["_sum", *lag_terms]))
        )
        stride *= _EWMA_RADIX
    return ewma_df.withColumnRenamed("_sum", output_col)


def asof_interpolate(
    probes_df: DataFrame,
    series_df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
) -> DataFrame:
    """Interpolate the series' `value_col` at each probe row's `position_col`, which both DataFrames must have.

    Interpolates between the last point at or before the probe and the next point. Probes after the final
    point take its value, and probes before the first get null. Probes and points are unioned and sorted
    together, so the cost is one sort rather than a probes-by-points join.
    """
    points_df = series_df.select(
        *keys,
        position_col,
        *named(_point=f"named_struct('x', {position_col}, 'y', {value_col})"),
    )
    combined_df = union_by_name([probes_df, points_df]).select(
        "*", *named(_is_probe="_point IS NULL")
    )
    window = over(keys, [position_col, "_is_probe"])
    interpolated = interpolate(
        position_col, ("_before.x", "_before.y"), ("_after.x", "_after.y")
    )
    return (
        combined_df.select(
            "*",
            *named(
                _before=f"lag(_point) IGNORE NULLS {window}",
                _after=f"lead(_point) IGNORE NULLS {window}",
            ),
        )
        .filter("_is_probe")
        .select(
            *probes_df.columns,
            *named(**{value_col: f"coalesce({interpolated}, _before.y)"}),
        )
    )
