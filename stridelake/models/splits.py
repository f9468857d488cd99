"""Pacing metrics from the exported splits, and the split mart."""

from pyspark.sql import DataFrame

from stridelake.functions.numbers import at_least
from stridelake.functions.sql import literal, named, over
from stridelake.functions.units import unit_metres
from stridelake.models.runs import filter_valid_runs
from stridelake.models.staging import SPLIT_COLUMNS


def union_splits(km_splits: DataFrame, mile_splits: DataFrame) -> DataFrame:
    """Union the staged kilometre and mile splits. `split_unit` identifies each row's unit."""
    return km_splits.unionByName(mile_splits)


def split_metrics(km_splits: DataFrame, min_distance_m: float = 990) -> DataFrame:
    """Compute pace statistics over each run's full kilometres and flag negative splits (a faster second half).

    Halves are assigned by original split number, so with an odd count the middle split is in the second half.
    """
    in_first_half = f"split_number <= count(*) {over(['activity_id'])} / 2"
    return (
        km_splits.filter(f"distance_m >= {min_distance_m}")
        .select(
            "activity_id", *named(pace="pace_s_per_unit", in_first_half=in_first_half)
        )
        .groupBy("activity_id")
        .agg(
            *named(
                full_km_splits="count(*)",
                fastest_km_pace_s="min(pace)",
                slowest_km_pace_s="max(pace)",
                km_pace_stddev_s="stddev_samp(pace)",
                first_half_pace_s_per_km="avg(pace) FILTER (WHERE in_first_half)",
                second_half_pace_s_per_km="avg(pace) FILTER (WHERE NOT in_first_half)",
            )
        )
        .select(
            "*",
            *named(
                is_negative_split=f"NOT {at_least('second_half_pace_s_per_km', 'first_half_pace_s_per_km')}"
            ),
        )
    )


def flag_partial_splits(splits: DataFrame, min_fraction: float = 0.95) -> DataFrame:
    """Add `is_partial_split`, true for a run's last split in a unit if it is under `min_fraction` of that unit."""
    is_last = f"split_number = max(split_number) {over(['activity_id', 'split_unit'])}"
    is_full = at_least(
        "distance_m", f"{literal(min_fraction)} * {unit_metres('split_unit')}"
    )
    return splits.select("*", *named(is_partial_split=f"{is_last} AND NOT {is_full}"))


def run_split_facts(splits: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the split mart: kilometre and mile splits of valid runs."""
    flagged = filter_valid_runs(flag_partial_splits(splits), runs, carry=["athlete_id"])
    return flagged.selectExpr(*SPLIT_COLUMNS, "is_partial_split")
