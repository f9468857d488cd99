"""Classify runs as workouts, including low-intensity ones, using athlete-provided labels."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Row

from stridelake.config import RepRules
from stridelake.functions.numbers import clamp, true_fraction
from stridelake.functions.sql import named, over
from stridelake.learning.linear import LinearModel
from stridelake.models.runs import RUN_ORDER, filter_valid_runs
from stridelake.operators.ordered import with_row_number
from stridelake.sources.scratch import materialize

# Speed is averaged over segments of this duration: short enough to detect a rep, long enough to smooth out noise.
SEGMENT_DURATION_S = 20

# A speed increase above this fraction of the run's median speed over two segments counts as a surge.
SPEED_CHANGE_THRESHOLD = 0.10

# Aggregates over a run's segments, with speeds relative to the run's median.
FEATURES = {
    "fast_end": "percentile(relative, 0.9) - 1",
    "slow_end": "1 - percentile(relative, 0.1)",
    "spread": "percentile(relative, 0.75) - percentile(relative, 0.25)",
    "restlessness": "avg(abs(change))",
    "surges": f"log1p(count_if(change > {SPEED_CHANGE_THRESHOLD}))",
    "surge_share": true_fraction(f"change > {SPEED_CHANGE_THRESHOLD}"),
    "walking_share": true_fraction("speed < 1.8"),
}


def extract_speed_features(
    samples: DataFrame, rules: RepRules = RepRules()
) -> DataFrame:
    """Return speed variability features for each recorded run. Runs with no speed data get zeros."""
    run_keys = ["activity_id"]
    segments = samples.groupBy(
        *run_keys, *named(stretch=f"elapsed_s DIV {SEGMENT_DURATION_S}")
    ).agg(
        *named(
            speed=f"avg(least(speed_m_s, 10)) FILTER (WHERE speed_m_s > {rules.moving_speed_m_s})"
        )
    )
    return (
        segments.select(
            "*", *named(relative=f"speed / percentile(speed, 0.5) {over(run_keys)}")
        )
        .select(
            "*",
            *named(change=f"relative - lag(relative, 2) {over(run_keys, ['stretch'])}"),
        )
        .groupBy(*run_keys)
        .agg(
            *named(**{name: f"coalesce({expr}, 0)" for name, expr in FEATURES.items()})
        )
    )


def build_labelled_runs(
    samples: DataFrame,
    runs: DataFrame,
    labels: DataFrame,
    holdout_fraction: float = 0.25,
) -> DataFrame:
    """Return valid recorded runs with features, `chosen_type` if any, and `is_holdout` for the latest labelled runs."""
    examples = materialize(
        filter_valid_runs(
            extract_speed_features(samples), runs, carry=["run_date"]
        ).join(labels, "activity_id", "left")
    )
    labelled = examples.filter("chosen_type IS NOT NULL").select(
        "activity_id", "run_date"
    )
    n_labelled = labelled.count()
    row_numbers = with_row_number(labelled, [], RUN_ORDER, "place").drop("run_date")
    is_holdout = f"coalesce(place > {n_labelled - math.floor(n_labelled * holdout_fraction)}, false)"
    ranked = examples.join(row_numbers, "activity_id", "left")
    return materialize(ranked.select(*examples.columns, *named(is_holdout=is_holdout)))


def fit_workout_model(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression for workout log-odds on non-holdout labels. Return a constant if a class is missing."""
    training = examples.filter("chosen_type IS NOT NULL AND NOT is_holdout").select(
        "*", *named(label="double(chosen_type = 'workout')")
    )
    n_workouts, n_normal = training.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (n_workouts and n_normal):
        return LinearModel(math.log((n_workouts + 1) / (n_normal + 2)))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        training
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=1e-4, maxIter=10, tol=0.01
    ).fit(vectors)
    return LinearModel(
        float(model.intercept),
        dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    )


def classify_workouts(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return every run with its `workout_score`, from 0 to 1, and its predicted type."""
    score = clamp(f"1 / (1 + exp(-{model.sql}))", 0.0, 1.0)
    return examples.select(
        "activity_id", "chosen_type", "is_holdout", *named(workout_score=score)
    ).select("*", *named(predicted="IF(workout_score >= 0.5, 'workout', 'normal')"))


def compute_holdout_accuracy(predictions: DataFrame) -> Row:
    """Return the number of holdout `runs` and the `accuracy` on them."""
    metrics = named(runs="count(*)", accuracy=true_fraction("predicted = chosen_type"))
    return predictions.filter("is_holdout").agg(*metrics).first()
