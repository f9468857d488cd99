"""Parsing and formatting of spreadsheet cells. Unparseable values become null instead of raising an error."""

from stridelake.functions.numbers import nearest_integer
from stridelake.functions.sql import literal

# Cell formats used in the sheets. Leading and trailing spaces are ignored.
NUMBER_PATTERN = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
DATE_PATTERN = r"\A *(?!0000)(\d{4}[-/]\d{1,2}[-/]\d{1,2})(?:[T ]|\z)"
PACE_PATTERN = r"\A *\d{1,7}(\.\d{1,2})? *\z"
SHORT_US_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(\d{2})\z"

# A plain decimal of this many characters cannot overflow a double.
_ALWAYS_FINITE_LENGTH = 300

# Enough decimal places to format any double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def number(cell: str) -> str:
    """Parse a finite double. Blanks, formula errors and invalid values such as '1,200', '12d' or 'NaN' become null.

    Spark's cast accepts '12d' and 'NaN', but rejects them once an exponent is appended. This fast path handles
    plain decimals, which are nearly all cells, at half the cost of matching the full regex.
    """
    is_short_and_unpadded = (
        f"{cell} >= '-' AND octet_length({cell}) <= {_ALWAYS_FINITE_LENGTH}"
    )
    value = f"try_cast({cell} AS DOUBLE)"
    return f"""coalesce(
        IF({is_short_and_unpadded}, try_cast(concat({cell}, 'e0') AS DOUBLE), NULL),
        IF({cell} RLIKE {literal(NUMBER_PATTERN)} AND abs({value}) < double('inf'), {value}, NULL))"""


def whole_number(cell: str) -> str:
    """Parse an index such as a second or split number, rounded to a 32-bit integer. '12' and '12.0' are equivalent."""
    return nearest_integer(number(cell), "INT")


def identifier(cell: str) -> str:
    """Parse a 64-bit id without losing precision through a double. Return null unless the cell is an integer."""
    decimal_value = f"try_cast({cell} AS DECIMAL(38, 18))"
    return f"IF({cell} RLIKE {literal(NUMBER_PATTERN)} AND {decimal_value} % 1 = 0, try_cast({decimal_value} AS BIGINT), NULL)"


def is_blank(cell: str) -> str:
    """Check whether a cell is null, empty or only spaces."""
    return f"coalesce(trim({cell}) = '', true)"


def is_error(cell: str) -> str:
    """Check whether a cell contains a formula error such as '#REF!'."""
    return f"startswith(ltrim({cell}), '#')"


def sheet_date(cell: str) -> str:
    """Parse a valid year-first date separated by '-' or '/', ignoring any time component."""
    return f"try_cast(replace(regexp_extract({cell}, {literal(DATE_PATTERN)}, 1), '/', '-') AS DATE)"


def parse_short_us_date(text: str) -> str:
    """Parse an M/D/YY date, as used in the goals sheet headers. The year is interpreted as 20YY."""
    pattern = literal(SHORT_US_DATE_PATTERN)
    return f"IF({text} RLIKE {pattern}, try_cast(regexp_replace({text}, {pattern}, '20$3-$1-$2') AS DATE), NULL)"


def pace_seconds(cell: str) -> str:
    """Parse a minutes.seconds pace into seconds. The sheet drops trailing zeros, so '8.4' means 8:40."""
    minutes, seconds = (f"split_part(trim({cell}), '.', {part})" for part in (1, 2))
    total_seconds = (
        f"try_cast({minutes} AS INT) * 60 + try_cast(rpad({seconds}, 2, '0') AS INT)"
    )
    return f"IF({cell} RLIKE {literal(PACE_PATTERN)}, {total_seconds}, NULL)"


def number_text(value: str) -> str:
    """Format a double as a sheet displays it: no decimals for whole numbers and no scientific notation."""
    integer_value = f"try_cast({value} AS BIGINT)"
    return f"""CASE
        WHEN {value} = rint({value}) AND {integer_value} IS NOT NULL THEN string({integer_value})
        WHEN NOT contains(string({value}), 'E') THEN string({value})
        ELSE format_number({value}, '{_PLAIN_DECIMAL_FORMAT}') END"""


def moment_text(moment: str) -> str:
    """Format a timestamp as ISO 8601: date only at midnight, otherwise with zero or six fractional digits."""
    iso_text = f"replace(string({moment}), ' ', 'T')"
    return f"""CASE
        WHEN endswith({iso_text}, 'T00:00:00') THEN substring_index({iso_text}, 'T', 1)
        WHEN contains({iso_text}, '.') THEN rpad({iso_text}, length('YYYY-MM-DDTHH:MM:SS.ffffff'), '0')
        ELSE {iso_text} END"""
