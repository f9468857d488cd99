"""Catalog of data quality checks, with their target tables, thresholds and severities."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stridelake.config import DAY_TYPES, PLAUSIBLE_HR
from stridelake.functions.sql import literal, named
from stridelake.functions.units import METRES_PER_UNIT
from stridelake.models.goals import GOAL_KEYS
from stridelake.models.staging import has_oversized_run
from stridelake.operators.checks import (
    check_accepted_values,
    check_grain,
    check_relationships,
    check_value_in_range,
)
from stridelake.operators.dedupe import find_duplicate_steps
from stridelake.operators.frames import union_by_name
from stridelake.operators.history import overlapping_windows
from stridelake.plans.logbook import (
    INTERMEDIATE_KEYS,
    MARTS,
    MODEL_KEYS,
    RAW_TO_STAGING,
    STAGING_KEYS,
    Logbook,
)
from stridelake.quality import violations

ERROR, WARN = "error", "warn"

_RUN_DETAIL_MARTS = ("run_split_facts", "route_profile", "workout_rep_facts")


@dataclass(frozen=True)
class Check:
    """A data quality rule applied to one subject. Failures are attributed to `table`, a raw table or model.

    `find` returns the violations. If that is expensive or omits the ids, `blame` returns one row per violation
    with just its `athlete_id` or `activity_id`.
    """

    name: str
    subject: str
    table: str
    find: Callable[[Logbook], DataFrame]
    severity: str = ERROR
    blame: Callable[[Logbook], DataFrame] | None = None

    def offences(self, book: Logbook) -> DataFrame:
        """Return one row per violation, with its `athlete_id` if available and its `activity_id` otherwise."""
        violation_ids = book.result_of(self._blamed)
        if "athlete_id" in violation_ids.columns:
            return violation_ids.select(
                "athlete_id", *named(activity_id="bigint(NULL)")
            )
        return violation_ids.select(*named(athlete_id="bigint(NULL)"), "activity_id")

    def _blamed(self, book: Logbook) -> DataFrame:
        violations_df = (self.blame or self.find)(book)
        return violations_df.select(
            "athlete_id" if "athlete_id" in violations_df.columns else "activity_id"
        )


def _rejected_rows_check(table: str) -> Check:
    return Check(
        "rejected_rows",
        table,
        table,
        lambda book: violations.format_rejected_rows(book.unreadable(table), table),
    )


def _duplicate_keys_check(table: str) -> Check:
    keys = STAGING_KEYS[RAW_TO_STAGING[table]]

    def find(book: Logbook) -> DataFrame:
        df = book.readable(table)
        # Nearly all sample keys are unique, and filtering them out with one sort is faster than counting them.
        if table == "sensor_samples" and not has_oversized_run(book.raw[table]):
            df = find_duplicate_steps(df, ["activity_id"], "elapsed_s")
        return violations.find_duplicate_keys(df, keys)

    def find_affected_ids(book: Logbook) -> DataFrame:
        # Reuse staging's duplicate flags to avoid a second shuffle of the largest table.
        if table == "sensor_samples" and "least_athlete_id" in book.samples.columns:
            return book.samples.filter("is_repeated").select(
                *named(athlete_id="least_athlete_id")
            )
        return find(book)

    return Check("check_repeated_keys", table, table, find, blame=find_affected_ids)


def _required_values_check(
    table: str, column: str, row_key: str, accepted: tuple[str, ...] = ()
) -> Check:
    def find(book: Logbook) -> DataFrame:
        return violations.find_missing_or_invalid_values(
            book.model(RAW_TO_STAGING[table]), row_key, column, accepted
        )

    return Check("check_required_values", f"{table}.{column}", table, find)


def _orphan_rows_check(table: str) -> Check:
    def find(book: Logbook) -> DataFrame:
        return violations.find_orphan_rows(
            book.model(RAW_TO_STAGING[table]), book.activities
        )

    return Check("check_orphan_rows", table, table, find)


def _source_range_check(
    subject: str, column: str, low: int, high: int, item: str = "0", where: str = "true"
) -> Check:
    table = subject.partition(".")[0]

    def find(book: Logbook) -> DataFrame:
        return violations.find_source_range_violations(
            book.model(RAW_TO_STAGING[table]).filter(where), item, column, low, high
        )

    return Check("check_source_ranges", subject, table, find)


def _model_range_check(
    model: str, column: str, low: int, high: int, known_as: str | None = None
) -> Check:
    def find(book: Logbook) -> DataFrame:
        return violations.find_model_range_violations(
            book.model(model), MODEL_KEYS[model], column, low, high
        )

    def find_affected_ids(book: Logbook) -> DataFrame:
        return check_value_in_range(book.model(model), column, low, high).select(
            *MODEL_KEYS[model]
        )

    return Check(
        "check_mart_ranges",
        f"{known_as or model}.{column}",
        model,
        find,
        blame=find_affected_ids,
    )


def _grain_check(name: str, model: str) -> Check:
    return Check(
        name,
        model,
        model,
        lambda book: check_grain(book.model(model), MODEL_KEYS[model]),
    )


def _run_reference_check(name: str, mart: str, parent: str) -> Check:
    def find(book: Logbook) -> DataFrame:
        return check_relationships(
            book.model(mart), book.model(parent), ["activity_id"]
        )

    return Check(name, mart, mart, find)


def _find_days_outside_calendar(book: Logbook) -> DataFrame:
    calendar = book.athlete_calendar.withColumnRenamed("date_day", "log_date")
    return check_relationships(
        book.daily_nutrition_facts, calendar, ["athlete_id", "log_date"]
    )


def _find_split_total_mismatches(book: Logbook) -> DataFrame:
    return violations.check_split_totals(book.activities, book.readable("km_splits"))


def _find_goal_overlaps(book: Logbook) -> DataFrame:
    return overlapping_windows(book.goal_history, GOAL_KEYS)


def _find_macro_calorie_mismatches(book: Logbook) -> DataFrame:
    return violations.check_macro_calories(book.dailies)


def _find_stale_syncs(book: Logbook) -> DataFrame:
    return violations.check_freshness(
        book.bounds, book.raw["athlete_settings"], book.settings.freshness_warn_days
    )


def _find_unknown_units(book: Logbook) -> DataFrame:
    return check_accepted_values(
        book.run_split_facts, "split_unit", list(METRES_PER_UNIT)
    )


# Checks on the source data. Every violation identifies its athlete, so these can block publishing per athlete.
SOURCE_CHECKS = (
    *map(
        _rejected_rows_check, ("run_laps", "km_splits", "mile_splits", "sensor_samples")
    ),
    *map(
        _duplicate_keys_check,
        ("km_splits", "mile_splits", "sensor_samples", "nutrition_dailies"),
    ),
    _required_values_check("run_laps", "distance_m", row_key="activity_id"),
    _required_values_check("nutrition_dailies", "calories", row_key="log_date"),
    _required_values_check(
        "nutrition_dailies", "day_type", row_key="log_date", accepted=DAY_TYPES
    ),
    _required_values_check(
        "nutrition_goals", "day_type", row_key="goal_id", accepted=DAY_TYPES
    ),
    *map(_orphan_rows_check, ("km_splits", "mile_splits", "sensor_samples")),
    _source_range_check("run_laps.distance_m", "distance_m", 0, 50_000),
    # A short final split may include minutes when the watch was left running, so its pace is not checked.
    _source_range_check(
        "km_splits.pace",
        "pace_s_per_unit",
        120,
        1200,
        item="split_number",
        where="distance_m >= 500",
    ),
    _source_range_check(
        "sensor_samples.heart_rate", "heart_rate_bpm", *PLAUSIBLE_HR, item="elapsed_s"
    ),
    Check("check_goal_overlaps", "all", "nutrition_goals", _find_goal_overlaps),
    Check("check_split_totals", "all", "km_splits", _find_split_total_mismatches),
)

# Checks on the built models and marts.
RESULT_CHECKS = (
    _model_range_check("sensor_metrics", "hr_coverage_pct", 0, 1),
    _model_range_check("reps", "rep_time_s", 30, 3600, known_as="detect_reps"),
    _model_range_check("workout_rep_facts", "pace_s_per_km", 120, 600),
    _model_range_check("route_profile", "pace_s_per_km", 0, 86_400),
    _model_range_check("training_load_daily", "acute_chronic_ratio", 0, 4),
    _model_range_check("weekly_summary", "protein_goal_hit_rate", 0, 1),
    *(_grain_check("mart_grain", mart) for mart in MARTS),
    *(
        _run_reference_check("mart_parent", mart, "activities")
        for mart in ("run_facts", *_RUN_DETAIL_MARTS)
    ),
    Check(
        "mart_parent",
        "daily_nutrition_facts",
        "daily_nutrition_facts",
        _find_days_outside_calendar,
    ),
)

# Warnings for likely data entry errors or stalled imports. They never fail a build.
MONITORS = (
    Check(
        "check_macro_calories",
        "all",
        "daily_nutrition_facts",
        _find_macro_calorie_mismatches,
        WARN,
    ),
    Check("check_sync_freshness", "all", "run_laps", _find_stale_syncs, WARN),
)

# Checks that run on every build.
ALL_CHECKS = SOURCE_CHECKS + RESULT_CHECKS + MONITORS

# These must hold for any input, so a failure indicates a bug. Run them after changing the models.
INVARIANTS = (
    *(_grain_check("model_grain", model) for model in STAGING_KEYS | INTERMEDIATE_KEYS),
    *(
        _run_reference_check("mart_has_run", mart, "run_facts")
        for mart in _RUN_DETAIL_MARTS
    ),
    Check("mart_unit", "run_split_facts", "run_split_facts", _find_unknown_units),
)


def get_mart_checks(mart: str) -> list[Check]:
    """Return the checks for a mart rebuilt in isolation, excluding referential checks against `run_facts`."""
    return [
        check
        for check in ALL_CHECKS + INVARIANTS
        if check.table == mart and check.name != "mart_has_run"
    ]


def find_violations(book: Logbook, name: str) -> DataFrame:
    """Return the violations of the named check, adding a `subject` column if it has multiple subjects."""
    checks = [check for check in ALL_CHECKS if check.name == name]
    if not checks:
        raise KeyError(f"no check is named {name}")
    if len(checks) == 1:
        return checks[0].find(book)
    return union_by_name(
        check.find(book).select(*named(subject=literal(check.subject)), "*")
        for check in checks
    )
