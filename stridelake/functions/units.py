"""Expressions for distance units, paces and date truncation."""

from stridelake.functions.sql import literal

# Metres in each unit of distance.
METRES_PER_UNIT = {"km": 1000.0, "mi": 1609.344}


def unit_metres(unit_column: str) -> str:
    """Map a column of unit names to metres per unit."""
    cases = " ".join(
        f"WHEN {literal(unit)} THEN {literal(metres)}"
        for unit, metres in METRES_PER_UNIT.items()
    )
    return f"(CASE {unit_column} {cases} END)"


def pace(seconds: str, metres: str, unit: str = "km") -> str:
    """Compute pace in seconds per kilometre or mile. Return null for zero distance."""
    return f"(try_divide({seconds}, {metres}) * {literal(METRES_PER_UNIT[unit])})"


def pace_text(whole_seconds: str) -> str:
    """Format a pace in the sheet's minutes.seconds notation, e.g. 304 seconds as '5.04'."""
    return f"format_string('%d.%02d', ({whole_seconds}) DIV 60, ({whole_seconds}) % 60)"


def week_start(date: str, starts_on_sunday: str = "false") -> str:
    """Truncate a date to the start of its week: Monday, or Sunday where `starts_on_sunday` is true."""
    return f"date_sub({date}, (weekday({date}) + IF({starts_on_sunday}, 1, 0)) % 7)"


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"
