"""Derive interval reps, workout labels and the rep mart from detected efforts."""

from pyspark.sql import DataFrame

from stridelake.config import RepRules
from stridelake.functions.numbers import at_least
from stridelake.functions.sql import literal, literals, named, over
from stridelake.functions.units import pace
from stridelake.models.efforts import find_efforts
from stridelake.models.runs import usual_speed, filter_valid_runs


def snap_distance(efforts: DataFrame, rules: RepRules = RepRules()) -> DataFrame:
    """Add `nominal_distance_m`: the standard distance closest by ratio to `gps_distance_m`, if within tolerance."""
    distance_ratio = (
        "greatest(gps_distance_m / standard, try_divide(standard, gps_distance_m))"
    )
    closest = f"""array_min(transform(
        array({literals(rules.standard_distances_m)}), standard -> struct({distance_ratio} AS misfit, standard)))"""
    nominal = f"IF(gps_distance_m > 0 AND closest.misfit < {literal(rules.snap_ratio)}, closest.standard, NULL)"
    return efforts.select("*", *named(closest=closest)).select(
        *efforts.columns, *named(nominal_distance_m=nominal)
    )


def qualify_reps(
    efforts: DataFrame, usual: DataFrame, rules: RepRules = RepRules()
) -> DataFrame:
    """Filter efforts by minimum rep duration and distance, and add the `is_hard` and per-run `is_workout` flags.

    Running between walk breaks also looks fast within a run, so a rep must exceed the athlete's usual
    speed as well. The check uses the snapped distance so that GPS error does not inflate the speed.
    """
    measurement_cols = named(
        rep_time_s="end_s - start_s", gps_distance_m="end_distance_m - start_distance_m"
    )
    candidates = (
        efforts.select("*", *measurement_cols)
        .filter(at_least("rep_time_s", literal(rules.min_rep_s)))
        .filter(at_least("gps_distance_m", literal(rules.min_rep_m)))
    )
    min_speed = f"{literal(rules.min_speed_vs_usual)} * coalesce(usual_speed, 0)"
    return (
        snap_distance(candidates, rules)
        .join(usual.select("activity_id", "usual_speed"), "activity_id", "left")
        .select("*", *named(length_m="coalesce(nominal_distance_m, gps_distance_m)"))
        .select(
            "*",
            *named(
                is_hard=f"has_contrast AND {at_least('try_divide(length_m, rep_time_s)', min_speed)}"
            ),
        )
        .select(
            "*",
            *named(
                is_workout=f"count_if(is_hard) {over(['activity_id'])} >= {rules.min_reps}"
            ),
        )
    )


def number_reps(reps: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Number each run's reps and add pace and the preceding recovery. Only the final values are rounded."""
    rep_window = over(["activity_id"], ["start_s", "effort_id"])
    return reps.select(
        "activity_id",
        *named(
            rep_number=f"row_number() {rep_window}",
            start_elapsed_s="round(start_s, 1)",
            start_distance_m="round(start_distance_m, 1)",
            rep_time_s="round(rep_time_s, 1)",
            gps_distance_m="round(gps_distance_m, 1)",
            nominal_distance_m="nominal_distance_m",
            rep_distance_m="round(length_m)",
            pace_s_per_km=pace("rep_time_s", "length_m", "km"),
            pace_s_per_mi=pace("rep_time_s", "length_m", "mi"),
            avg_hr="round(avg_hr, 1)",
            max_hr="max_hr",
            recovery_time_s=f"round(start_s - lag(end_s) {rep_window}, 1)",
            recovery_distance_m=f"round(start_distance_m - lag(end_distance_m) {rep_window}, 1)",
        ),
        *passthrough_cols,
    )


def build_reps_from_efforts(
    efforts: DataFrame, usual: DataFrame, rules: RepRules = RepRules()
) -> DataFrame:
    """Return one row per hard rep for runs with at least `rules.min_reps` hard reps."""
    return number_reps(
        qualify_reps(efforts, usual, rules).filter("is_workout AND is_hard")
    )


def detect_reps(
    samples: DataFrame,
    activities: DataFrame,
    rules: RepRules = RepRules(),
    gates: bool = True,
) -> DataFrame:
    """Detect hard reps without lap markers. Steady, progression and walk-break runs produce no rows.

    If `gates` is false, every run is treated as a workout and any sufficiently long effort counts as a rep.
    """
    efforts = find_efforts(samples, rules, needs_contrast=gates)
    usual = usual_speed(activities)
    return (
        build_reps_from_efforts(efforts, usual, rules)
        if gates
        else number_reps(qualify_reps(efforts, usual, rules))
    )


def workout_labels(reps: DataFrame) -> DataFrame:
    """Build a label for each workout, such as '4 x 400 m + 2 x 800 m', with sets ordered by first appearance."""
    return (
        reps.groupBy("activity_id", "rep_distance_m")
        .agg(
            *named(
                reps="count(*)",
                first_rep="min(rep_number)",
                set_time_s="sum(rep_time_s)",
            )
        )
        .select(
            "*", *named(set_label="format_string('%d x %.0f m', reps, rep_distance_m)")
        )
        .groupBy("activity_id")
        .agg(
            *named(
                workout_rep_count="int(sum(reps))",
                workout_label="array_join(sort_array(collect_list(struct(first_rep, set_label))).set_label, ' + ')",
                total_rep_time_s="round(sum(set_time_s), 1)",
            )
        )
    )


def compare_reps(reps: DataFrame) -> DataFrame:
    """Add each rep's difference from the mean time and flag the fastest, per run and rep distance.

    Times are converted to whole tenths of a second so that a difference of exactly 0.05 s rounds correctly.
    """
    distance_window = over(["activity_id", "rep_distance_m"])
    tenths = "rint(rep_time_s * 10)"
    rep_count = f"count(*) {distance_window}"
    return reps.select(
        "*",
        *named(
            rep_time_vs_avg_s=f"round(({tenths} * {rep_count} - sum({tenths}) {distance_window}) / {rep_count}) / 10",
            is_fastest_rep=f"rep_time_s = min(rep_time_s) {distance_window}",
        ),
    )


def workout_rep_facts(reps: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the rep mart: one row per rep, restricted to valid runs."""
    return filter_valid_runs(
        compare_reps(reps), runs, carry=["athlete_id", "run_date"]
    ).selectExpr(
        "athlete_id",
        "activity_id",
        "run_date",
        "rep_number",
        "start_elapsed_s",
        "start_distance_m",
        "rep_time_s",
        "rep_distance_m",
        "nominal_distance_m",
        "gps_distance_m",
        "pace_s_per_km",
        "pace_s_per_mi",
        "rep_time_vs_avg_s",
        "is_fastest_rep",
        "avg_hr",
        "max_hr",
        "recovery_time_s",
        "recovery_distance_m",
    )
