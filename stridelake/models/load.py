"""Training load: an athlete's recent (acute) distance relative to their longer-term (chronic) baseline."""

from pyspark.sql import DataFrame

from stridelake.functions.sql import CUMULATIVE_FRAME, named, over
from stridelake.operators.timeseries import with_ewma, fill_missing_days

ACUTE_DAYS = 7
CHRONIC_DAYS = 28


def daily_window(frame: str = "") -> str:
    """Return a window clause partitioned by athlete and ordered by date."""
    return over(["athlete_id"], ["date_day"], frame)


def trailing_days_window(n_days: int) -> str:
    """Return a window clause covering the `n_days` ending at the current row. Requires daily rows with no gaps."""
    return daily_window(f"ROWS BETWEEN {n_days - 1} PRECEDING AND CURRENT ROW")


def daily_volume(daily_runs: DataFrame) -> DataFrame:
    """Zero-fill rest days between each athlete's first and last run. Days outside that range are omitted as unknown."""
    days = fill_missing_days(
        daily_runs, ["athlete_id"], "date_day", ["runs", "run_dam"]
    )
    return days.select("*", *named(run_km="run_dam / 100"))


def compute_training_load(
    volume: DataFrame, acute_days: int = ACUTE_DAYS, chronic_days: int = CHRONIC_DAYS
) -> DataFrame:
    """Build the load mart: acute and chronic distance, and their ratio once a full chronic window exists.

    The ratio is a single division of two integers, so a value exactly on a threshold compares as equal.
    """
    ratio = f"try_divide(acute_dam * {chronic_days}, chronic_dam * {acute_days})"
    return volume.select(
        "*",
        *named(
            acute_dam=f"sum(run_dam) {trailing_days_window(acute_days)}",
            chronic_dam=f"sum(run_dam) {trailing_days_window(chronic_days)}",
            day_number=f"row_number() {daily_window()}",
        ),
    ).selectExpr(
        "athlete_id",
        "date_day",
        "runs",
        "run_km",
        f"acute_dam / 100 AS acute_{acute_days}d_km",
        f"chronic_dam / 100 AS chronic_{chronic_days}d_km",
        f"IF(day_number >= {chronic_days}, {ratio}, NULL) AS acute_chronic_ratio",
    )


def weighted_training_load(
    volume: DataFrame, acute_days: int = ACUTE_DAYS, chronic_days: int = CHRONIC_DAYS
) -> DataFrame:
    """Compute load as exponentially weighted moving averages, so that a long run's effect decays gradually."""
    for output_col, span in (("acute_km", acute_days), ("chronic_km", chronic_days)):
        volume = with_ewma(
            volume, ["athlete_id"], "date_day", "run_km", 2 / (span + 1), output_col
        )
    # After decades of rest both averages underflow. The acute one decays much faster, so the ratio defaults to 0.
    is_defined = f"row_number() {daily_window()} >= {chronic_days} AND max(run_km) {daily_window(CUMULATIVE_FRAME)} > 0"
    ratio = f"IF({is_defined}, coalesce(try_divide(acute_km, chronic_km), 0), NULL)"
    return volume.select(
        "athlete_id",
        "date_day",
        "run_km",
        "acute_km",
        "chronic_km",
        *named(weighted_ratio=ratio),
    )
