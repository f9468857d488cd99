"""Numeric expressions that account for floating-point precision."""

from stridelake.functions.sql import literal

# Sheet values have only a few decimal places, so smaller differences are floating-point error.
TOLERANCE = 1e-9

# The largest double below 0.5. Adding exactly 0.5 would round 0.49999999999999994 up to 1.
_JUST_UNDER_HALF = 0.49999999999999994


def nearest_integer(value: str, sql_type: str = "BIGINT") -> str:
    """Round to the nearest integer, with ties away from zero. Return null if the result overflows `sql_type`.

    Equivalent to `round`, but avoids allocating a decimal for every row.
    """
    return f"try_cast(({value}) + signum({value}) * {literal(_JUST_UNDER_HALF)} AS {sql_type})"


def round_to(value: str, places: int) -> str:
    """Round a double exactly like `round`, falling back to the slower built-in only for near ties and huge values."""
    scale = literal(10.0**places)
    scaled = f"({value}) * {scale}"
    use_fast_path = f"abs({scaled}) < 1e12D AND abs({scaled} - rint({scaled})) < 0.49D"
    # Adding zero converts -0.0 to 0.0, matching `round`.
    return (
        f"IF({use_fast_path}, rint({scaled}) / {scale} + 0D, round({value}, {places}))"
    )


def round_with_tolerance(value: str, places: int) -> str:
    """Round a mean or ratio with ties away from zero, regardless of summation order."""
    return f"round({value} + signum({value}) * {literal(TOLERANCE)}, {places})"


def at_least(value: str, bound: str) -> str:
    """Check whether `value >= bound`, allowing for floating-point error."""
    return f"({value} >= {bound} - {literal(TOLERANCE)})"


def within_relative_tolerance(value: str, expected: str, rel_tol: float) -> str:
    """Check whether `value` is within relative tolerance `rel_tol` of `expected`. Return null if either is null."""
    return at_least(
        f"{literal(rel_tol)} * ({expected})", f"abs(({value}) - ({expected}))"
    )


def interpolate(x: str, start: tuple[str, str], end: tuple[str, str]) -> str:
    """Linearly interpolate y at `x` from two (x, y) points."""
    (x0, y0), (x1, y1) = start, end
    return f"IF({x} = {x1}, {y1}, {y0} + try_divide({x} - {x0}, {x1} - {x0}) * ({y1} - {y0}))"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a value to the range [`low`, `high`]. Null becomes `low`."""
    return f"least(greatest({value}, {literal(low)}), {literal(high)})"


def quantile_of_sorted(values: str, quantile: float) -> str:
    """Compute an exact quantile of a sorted array with linear interpolation. Return null if the array is empty."""
    position = f"({literal(quantile)} * (size({values}) - 1))"
    lower, upper = (
        f"get({values}, int({round_fn}({position})))" for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def true_fraction(flag: str, among: str = "*") -> str:
    """Build an aggregate of the true flag count divided by `count(among)`. Null flags count as false."""
    return f"try_divide(count_if({flag}), count({among}))"


def weighted_mean(value: str, weight: str) -> str:
    """Build an aggregate for the weighted mean of non-null values."""
    return f"try_divide(sum({value} * {weight}), sum({weight}) FILTER (WHERE {value} IS NOT NULL))"
