"""Model how each athlete's pace slows with distance."""

from pyspark.sql import DataFrame

from stridelake.functions.sql import named
from stridelake.models.runs import with_baseline_speed

PREDICTED_KM = (1, 5, 10)


def fit_endurance_curve(activities: DataFrame, min_runs: int = 5) -> DataFrame:
    """Fit `time = a * km ** exponent` to each athlete's baseline runs and predict times at training effort.

    The curve is linear in log-log space, so a single aggregation fits the regression for all athletes.
    """
    regression_args = "ln(moving_time_s), ln(distance_m / 1000)"
    predicted_times = {
        f"time_{km}k_s": f"exp(intercept + exponent * ln({km}))" for km in PREDICTED_KM
    }
    return (
        with_baseline_speed(activities)
        .filter("baseline_speed IS NOT NULL")
        .groupBy("athlete_id")
        .agg(
            *named(
                runs="count(*)",
                distances_differ="min(distance_m) < max(distance_m)",
                exponent=f"regr_slope({regression_args})",
                intercept=f"regr_intercept({regression_args})",
            )
        )
        .filter(f"runs >= {min_runs} AND distances_differ")
        .select("athlete_id", "runs", "exponent", *named(**predicted_times))
    )
