"""Forecast next week's distance, using only data available before the week starts.

A forecast is a weighted blend of last week and the athlete's four-week and twelve-week means. Each week uses the
blend with the lowest cumulative error over previously completed weeks, among accounts of similar size: an
individual's weekly totals are noisy and favour longer averaging windows, while a club's follow the recent trend.
"""

from pyspark.sql import DataFrame, Row

from stridelake.functions.sql import CUMULATIVE_FRAME, literal, named, over
from stridelake.functions.units import week_start
from stridelake.models.load import CHRONIC_DAYS, daily_window, trailing_days_window
from stridelake.operators.frames import union_by_name
from stridelake.operators.skew import broadcast_if_small
from stridelake.sources.scratch import materialize

LONG_TERM_DAYS = 84

# Weights for last week, the four-week mean and the twelve-week mean, in steps of 0.25. The most uniform blends
# come first, since the first is the default until error history is available.
BLEND_WEIGHTS = sorted(
    (
        (week / 4, month / 4, (4 - week - month) / 4)
        for week in range(5)
        for month in range(5 - week)
    ),
    key=max,
)

# Upper bound on an individual's weekly distance. Accounts above it are bucketed by order of magnitude.
MAX_PERSONAL_WEEK_KM = 250


def build_weekly_examples(training_load: DataFrame) -> DataFrame:
    """Return next week's distance and each blend's prediction, per athlete and Sunday with four weeks of history.

    A week's distance is final only once a run is recorded on or after its last day, so its error
    counts from `known_from`, the Monday after that run.
    """
    prediction_exprs = ", ".join(
        f"{literal(w_week)} * acute_7d_km + {literal(w_month)} * chronic_28d_km / 4 + {literal(w_long)} * long_term_km"
        for w_week, w_month, w_long in BLEND_WEIGHTS
    )
    next_run_date = f"lead(IF(runs > 0, date_day, NULL)) IGNORE NULLS {daily_window()}"
    return (
        training_load.select("*", *named(next_run=next_run_date))
        .select(
            "*",
            *named(
                day_number=f"row_number() {daily_window()}",
                long_term_km=f"7 * avg(run_km) {trailing_days_window(LONG_TERM_DAYS)}",
                actual_km=f"lead(acute_7d_km, 7) {daily_window()}",
                confirmed_on=f"lead(next_run, 6) {daily_window()}",
            ),
        )
        .filter(f"weekday(date_day) = 6 AND day_number >= {CHRONIC_DAYS}")
        .select(
            "athlete_id",
            *named(
                week_start="date_add(date_day, 1)",
                last_week_km="acute_7d_km",
                actual_km="actual_km",
                known_from=f"date_add({week_start('confirmed_on')}, 7)",
                guesses=f"array({prediction_exprs})",
                size_class=f"ceil(log10(greatest(long_term_km / {MAX_PERSONAL_WEEK_KM}, 1)))",
            ),
        )
    )


def select_best_blends(examples: DataFrame) -> DataFrame:
    """Return the `blend` index with the lowest cumulative error as of each `week_start`, per `size_class`."""
    predictions = examples.selectExpr("*", "posexplode(guesses) AS (blend, guess)")
    errors = predictions.filter("known_from IS NOT NULL").selectExpr(
        "size_class",
        "known_from AS week_start",
        "blend",
        "abs(guess - actual_km) AS error",
    )
    cumulative_error = f"round(coalesce(sum(error) {over(['size_class', 'blend'], ['week_start'], CUMULATIVE_FRAME)}, 0), 4)"
    return (
        union_by_name([errors, predictions.select("size_class", "week_start", "blend")])
        .groupBy("size_class", "week_start", "blend")
        .agg(*named(error="sum(error)"))
        .select("*", *named(error_so_far=cumulative_error))
        .groupBy("size_class", "week_start")
        .agg(*named(blend="min(struct(error_so_far, blend)).blend"))
    )


def forecast_weekly_km(training_load: DataFrame) -> DataFrame:
    """Return `predicted_km` per athlete and week, with the previous week's distance and the actual distance if known."""
    examples = materialize(build_weekly_examples(training_load))
    best_blends = broadcast_if_small(
        materialize(select_best_blends(examples)), max_rows=100_000
    )
    return examples.join(best_blends, ["size_class", "week_start"]).selectExpr(
        "athlete_id",
        "week_start",
        "last_week_km",
        "actual_km",
        "guesses[blend] AS predicted_km",
    )


def evaluate_forecasts(forecasts: DataFrame) -> Row:
    """Return the mean absolute `error` over completed `weeks`, and the `baseline_error` of a naive last-week forecast."""
    return forecasts.agg(
        *named(
            weeks="count(actual_km)",
            error="avg(abs(predicted_km - actual_km))",
            baseline_error="avg(abs(last_week_km - actual_km))",
        )
    ).first()
