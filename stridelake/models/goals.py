"""Parse the targets sheet into a goal history with validity windows.

The sheet stores past and current targets in wide format, with date ranges in the column headings:
'Fat (g) (1/6/26 - 2/17/26)' or 'Fat (g) (2/18/26 - present)'. Some sheets store the current targets
under an undated heading instead.
"""

import re

from pyspark.sql import DataFrame

from stridelake.functions.cells import number, parse_short_us_date
from stridelake.functions.sql import literal, named, over
from stridelake.operators.history import point_in_time_join

# Maps each goal column to its heading in the sheet.
GOAL_HEADINGS = {
    "calories_goal": "Calories",
    "protein_g_goal": "Protein (g)",
    "carbs_g_goal": "Carbs (g)",
    "fat_g_goal": "Fat (g)",
}
GOAL_KEYS = ("athlete_id", "day_type")

_HEADING_PATTERN = rf"\A({'|'.join(map(re.escape, GOAL_HEADINGS.values()))})(?: \(([\d/]+) - ([\d/]+|present)\))?\z"


def sheet_windows(raw_goals: DataFrame) -> DataFrame:
    """Return one row per sheet row version and validity window parsed from its headings, with the four goals.

    Undated and unrecognized headings have null dates. Unrecognized headings collapse into one row with
    `is_target` false, so that a version with no targets still supersedes older versions.
    """
    measure, start, end = (
        f"regexp_extract(heading, {literal(_HEADING_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    has_valid_dates = (
        "first_day IS NOT NULL AND (last_day IS NOT NULL OR last_text = 'present')"
    )
    goal_aggs = {
        goal: f"min(IF(measure = {literal(heading)}, amount, NULL))"
        for goal, heading in GOAL_HEADINGS.items()
    }
    return (
        raw_goals.filter("day_type IS NOT NULL")
        .selectExpr(*GOAL_KEYS, "synced_at", "inline_outer(targets)")
        .select(
            "*",
            *named(
                measure=measure, first_text=start, last_text=end, amount=number("cell")
            ),
        )
        .select(
            "*",
            *named(
                first_day=parse_short_us_date("first_text"),
                last_day=parse_short_us_date("last_text"),
            ),
        )
        .select(
            "*",
            *named(
                is_target=f"coalesce(measure != '' AND (first_text = '' OR {has_valid_dates}), false)"
            ),
        )
        .groupBy(
            *GOAL_KEYS,
            "synced_at",
            "is_target",
            *named(
                valid_from="IF(is_target, first_day, NULL)",
                valid_to="IF(is_target, last_day + 1, NULL)",
            ),
        )
        .agg(*named(**goal_aggs))
    )


def latest_sheet_windows(windows: DataFrame) -> DataFrame:
    """Return the validity windows from the latest version for each athlete and day type."""
    rank = f"rank() {over(GOAL_KEYS, ['synced_at DESC'])}"
    return windows.select("*", *named(_rank=rank)).filter("_rank = 1").drop("_rank")


def build_history_from_windows(windows: DataFrame) -> DataFrame:
    """Infer start dates for undated headings and merge windows that start on the same day.

    Undated headings apply only if dated windows exist and all are closed, in which case they start at
    the latest `valid_to`. Merged windows take the latest end date and the minimum of each goal.
    """
    key_window = over(GOAL_KEYS)
    has_open_window = (
        f"bool_or(valid_from IS NOT NULL AND valid_to IS NULL) {key_window}"
    )
    start_date = (
        f"coalesce(valid_from, IF({has_open_window}, NULL, max(valid_to) {key_window}))"
    )
    goal_aggs = {goal: f"min({goal})" for goal in GOAL_HEADINGS}
    return (
        windows.filter("is_target")
        .select(*GOAL_KEYS, *named(valid_from=start_date), "valid_to", *GOAL_HEADINGS)
        .filter("valid_from IS NOT NULL")
        .groupBy(*GOAL_KEYS, "valid_from")
        .agg(
            *named(
                valid_to="IF(bool_or(valid_to IS NULL), NULL, max(valid_to))",
                **goal_aggs,
            )
        )
        .selectExpr(
            "athlete_id",
            "concat(day_type, '|', string(valid_from)) AS goal_id",
            "day_type",
            "valid_from",
            "valid_to",
            *GOAL_HEADINGS,
        )
    )


def goal_history(raw_goals: DataFrame) -> DataFrame:
    """Return one row per athlete, day type and window `[valid_from, valid_to)`, preserving overlaps and gaps."""
    return build_history_from_windows(latest_sheet_windows(sheet_windows(raw_goals)))


def daily_with_goals(daily_logs: DataFrame, history: DataFrame) -> DataFrame:
    """Join each daily log to the targets in effect on its date, so that new targets do not affect earlier days."""
    return point_in_time_join(
        daily_logs, history, GOAL_KEYS, "log_date", ["goal_id", *GOAL_HEADINGS]
    )
