"""Estimating heart rate for samples recorded without a monitor.

One regression over all athletes tells how heart rate follows effort, hills, warm-up and drift. Each
athlete then gets their own offset from it, which is zero for those who never wore a monitor.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row

from stridelake.config import DEFAULT_HR_MAX, PLAUSIBLE_HR
from stridelake.functions.numbers import clamp
from stridelake.functions.sql import CUMULATIVE_FRAME, literal, named
from stridelake.learning.linear import LinearModel
from stridelake.models.runs import filter_valid_runs
from stridelake.models.sensors import run_window
from stridelake.operators.skew import join_aggregate
from stridelake.sources.scratch import materialize

# Heart rate trails effort by about this long.
HR_RESPONSE_S = 30

# No feature uses a heart rate.
FEATURES = {
    "effort": clamp("coalesce(try_divide(recent_speed, typical_speed), 1)", 0.0, 2.5),
    "grade": clamp("coalesce(recent_grade, 0)", -0.2, 0.2),
    "warming_up": f"exp(-greatest(elapsed_s, 0) / {HR_RESPONSE_S})",
    "hours_run": clamp("elapsed_s / 3600", 0.0, 3.0),
}

# An athlete's offset is shrunk as if this many more samples had shown none.
PRIOR_SAMPLES = 60

# The estimate when nobody has worn a monitor.
STEADY_HR = 0.75 * DEFAULT_HR_MAX


@dataclass(frozen=True)
class Examples:
    """What is known per sample and per run. Facts about an athlete reach the samples through the runs."""

    samples: DataFrame
    runs: DataFrame

    def features(self) -> DataFrame:
        """One row per sample of the runs, with the features."""
        return self.samples.join(self.runs, "activity_id").select(
            "*", *named(**FEATURES)
        )


@dataclass(frozen=True)
class HeartRateModel:
    """The shared regression, each athlete's `offset_bpm`, and the training mean to compare against."""

    shared: LinearModel
    offsets: DataFrame
    mean_hr: float


@contextmanager
def prepare_examples(samples: DataFrame, runs: DataFrame) -> Iterator[Examples]:
    """The samples of valid runs that have a speed, with `observed_hr` where it is plausible.

    An athlete's latest run with a heart rate `is_holdout` if they have another. Within the block the samples
    are cached, which keeps their partitioning by run, so no join with the runs shuffles them again.
    """
    low, high = PLAUSIBLE_HR
    speed = clamp("speed_m_s", 0.0, 10.0)
    # Differences of running totals: a sliding frame would be added up anew for every sample.
    now = run_window(CUMULATIVE_FRAME)
    then = run_window(
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {HR_RESPONSE_S} PRECEDING"
    )
    measures = named(
        observed_hr=f"IF(heart_rate_bpm BETWEEN {low} AND {high}, heart_rate_bpm, NULL)",
        recent_speed=f"(sum({speed}) {now} - coalesce(sum({speed}) {then}, 0)) / (count(*) {now} - count(*) {then})",
        recent_grade=f"(altitude_m - last(altitude_m) {then}) / greatest(distance_m - last(distance_m) {then}, 20)",
    )
    moves = (
        samples.filter("speed_m_s IS NOT NULL")
        .select("activity_id", "elapsed_s", *measures)
        .persist()
    )
    try:
        yield Examples(moves, materialize(_build_run_features(moves, runs)))
    finally:
        moves.unpersist()


def _build_run_features(moves: DataFrame, runs: DataFrame) -> DataFrame:
    per_run = filter_valid_runs(
        moves.groupBy("activity_id").agg(
            *named(run_speed="avg(recent_speed)", has_hr="count(observed_hr) > 0")
        ),
        runs,
        carry=["athlete_id", "run_date"],
    )
    latest_with_hr = "max(IF(has_hr, struct(run_date, activity_id), NULL)).activity_id"
    per_athlete = per_run.groupBy("athlete_id").agg(
        *named(
            typical_speed="avg(run_speed)",
            holdout_id=f"IF(count_if(has_hr) >= 2, {latest_with_hr}, NULL)",
        )
    )
    return join_aggregate(per_run, per_athlete, ["athlete_id"]).selectExpr(
        "activity_id",
        "athlete_id",
        "typical_speed",
        "activity_id <=> holdout_id AS is_holdout",
    )


def fit_heart_rate(examples: Examples) -> HeartRateModel:
    """Fit on the observed samples that are not held out.

    One pass sums the products of all terms per athlete. Added up, those are the normal equations of the
    shared regression; taken singly, they give each athlete's mean residual from it.
    """
    terms = ["1", *FEATURES, "observed_hr"]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = materialize(
        examples.features()
        .filter("observed_hr IS NOT NULL AND NOT is_holdout")
        .groupBy("athlete_id")
        .agg(
            *named(
                **{
                    f"sum_{i}_{j}": f"sum(double({terms[i]} * {terms[j]}))"
                    for i, j in pairs
                }
            )
        )
    )
    products = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(
        pairs, sums.selectExpr(*(f"sum(sum_{i}_{j})" for i, j in pairs)).first()
    ):
        products[i, j] = products[j, i] = total or 0.0

    if samples := products[0, 0]:
        intercept, *weights = np.linalg.lstsq(
            products[:-1, :-1], products[:-1, -1], rcond=1e-10
        )[0].tolist()
        mean_hr = float(products[0, -1] / samples)
    else:
        intercept, weights, mean_hr = STEADY_HR, [], STEADY_HR
    predicted = " + ".join(
        f"{literal(weight)} * sum_0_{j}"
        for j, weight in enumerate([intercept, *weights])
    )
    offset = f"(sum_0_{len(terms) - 1} - ({predicted})) / (sum_0_0 + {PRIOR_SAMPLES})"
    shared = LinearModel(intercept, dict(zip(FEATURES, weights)))
    return HeartRateModel(
        shared, sums.select("athlete_id", *named(offset_bpm=offset)), mean_hr
    )


def predict_heart_rate(examples: Examples, model: HeartRateModel) -> DataFrame:
    """Every sample with its `predicted_hr`, always a plausible one."""
    personal = Examples(
        examples.samples, examples.runs.join(model.offsets, "athlete_id", "left")
    )
    predicted = clamp(f"{model.shared.sql} + coalesce(offset_bpm, 0)", *PLAUSIBLE_HR)
    return personal.features().select(
        "athlete_id",
        "activity_id",
        *named(elapsed_s="int(elapsed_s)"),
        "observed_hr",
        "is_holdout",
        *named(predicted_hr=predicted),
    )


def compute_holdout_error(predictions: DataFrame, model: HeartRateModel) -> Row:
    """The mean absolute `error` on the held-out `runs`, and the `baseline_error` of predicting the mean."""
    measures = named(
        runs="count(DISTINCT activity_id)",
        error="avg(abs(predicted_hr - observed_hr))",
        baseline_error=f"avg(abs({literal(model.mean_hr)} - observed_hr))",
    )
    return (
        predictions.filter("is_holdout AND observed_hr IS NOT NULL")
        .agg(*measures)
        .first()
    )
