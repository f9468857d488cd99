"""Small helpers for writing column logic as Spark SQL expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `name="SQL expression"` arguments."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause of a window function."""
    clauses = [
        f"PARTITION BY {', '.join(partition_by)}" if partition_by else "",
        f"ORDER BY {', '.join(order_by)}" if order_by else "",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def ascending_nulls_last(*columns: str) -> list[str]:
    """Build ascending sort keys with nulls last."""
    return [f"{column} ASC NULLS LAST" for column in columns]


def literal(value: str | int | float) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    if isinstance(value, str):
        # Escape '${name}', because Spark applies variable substitution even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return f"{value!r}D" if isinstance(value, float) else str(value)


def literals(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated SQL literals for `IN (...)` or `array(...)`."""
    return ", ".join(map(literal, values))


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain spaces or punctuation."""
    return "`" + name.replace("`", "``") + "`"
