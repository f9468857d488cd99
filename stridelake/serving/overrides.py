"""Apply athletes' per-run overrides to rep detection."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stridelake.config import RepRules
from stridelake.functions.sql import literals, named
from stridelake.models.efforts import (
    interpolate_effort_boundaries,
    build_effort_context,
    find_efforts,
    flag_fast_samples,
)
from stridelake.models.reps import (
    number_reps,
    qualify_reps,
    workout_labels,
    workout_rep_facts,
)
from stridelake.models.runs import filter_valid_runs
from stridelake.operators.dedupe import first_per_group
from stridelake.sources.scratch import materialize

RUN_TYPES = ("normal", "workout")


def latest_saves(overrides: DataFrame) -> DataFrame:
    """Return the latest override record for each run, regardless of its run type."""
    return first_per_group(
        overrides, ["activity_id"], ["saved_at DESC", "override_id DESC"]
    )


def get_latest_overrides(overrides: DataFrame) -> DataFrame:
    """Return `chosen_type` from each run's latest override. A type outside `RUN_TYPES` clears the override."""
    valid_overrides = latest_saves(overrides).filter(
        f"run_type IN ({literals(RUN_TYPES)})"
    )
    return valid_overrides.selectExpr("activity_id", "run_type AS chosen_type")


def apply_run_overrides(
    smoothed: DataFrame,
    runs: DataFrame,
    usual: DataFrame,
    overrides: DataFrame,
    rules: RepRules = RepRules(),
) -> DataFrame:
    """Apply overrides and return the reps to display for valid runs, each tagged with its `origin`.

    A 'normal' override hides detected reps. A 'workout' override on a run with no detected reps accepts every
    sufficiently long effort, bypassing the workout checks. Both are handled in a single pass over the samples.
    """
    latest_overrides = get_latest_overrides(overrides)
    candidate_samples = (
        flag_fast_samples(smoothed, rules)
        .join(latest_overrides, "activity_id", "left")
        .filter("coalesce(chosen_type = 'workout', has_contrast)")
    )
    visible_reps = (
        qualify_reps(
            interpolate_effort_boundaries(
                build_effort_context(candidate_samples, rules), rules
            ),
            usual,
            rules,
        )
        .join(latest_overrides, "activity_id", "left")
        .filter("IF(is_workout, is_hard, chosen_type = 'workout')")
        .select("*", *named(origin="IF(is_workout, 'detected', 'forced')"))
    )
    return filter_valid_runs(
        number_reps(visible_reps, "origin"), runs, carry=["athlete_id"]
    ).selectExpr(
        "athlete_id",
        "activity_id",
        "rep_number",
        "origin",
        "start_elapsed_s",
        "rep_time_s",
        "nominal_distance_m",
        "rep_distance_m",
        "pace_s_per_km",
        "recovery_time_s",
    )


def get_visible_rep_facts(
    rep_facts: DataFrame,
    runs: DataFrame,
    overrides: DataFrame,
    load_samples: Callable[[DataFrame], DataFrame],
    rules: RepRules = RepRules(),
) -> DataFrame:
    """Return the same reps as `apply_run_overrides` from an existing rep mart, keeping all of its columns.

    `load_samples` receives only the runs that have a 'workout' override and no detected reps.
    """
    latest_overrides = get_latest_overrides(overrides)
    forced_runs = materialize(
        latest_overrides.filter("chosen_type = 'workout'").join(
            rep_facts, "activity_id", "left_anti"
        )
    )
    efforts = find_efforts(load_samples(forced_runs), rules, needs_contrast=False)
    empty_usual_speed = forced_runs.limit(0).select(
        "activity_id", *named(usual_speed="0D")
    )
    forced_reps = workout_rep_facts(
        number_reps(qualify_reps(efforts, empty_usual_speed, rules)), runs
    )
    return forced_reps.unionByName(
        rep_facts.join(
            latest_overrides.filter("chosen_type = 'normal'"),
            "activity_id",
            "left_anti",
        )
    )


def relabel_runs(run_facts: DataFrame, reps: DataFrame) -> DataFrame:
    """Return the run mart with `workout_label` recomputed from the given reps."""
    labels = workout_labels(reps).select("activity_id", "workout_label")
    return run_facts.drop("workout_label").join(labels, "activity_id", "left")
