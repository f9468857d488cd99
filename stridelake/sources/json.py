"""Serialize data as compact JSON for embedding in a web page."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from stridelake.functions.numbers import round_to
from stridelake.functions.sql import literal, quoted

FLOAT_PLACES = 4


def _round_floats(expr: str, dtype: DataType, depth: int = 0) -> str:
    """Return SQL that recursively rounds the floats and decimals in `expr`, leaving other values unchanged."""
    item = f"item_{depth}"
    if isinstance(dtype, DoubleType | FloatType | DecimalType):
        return round_to(f"double({expr})", FLOAT_PLACES)
    if isinstance(dtype, ArrayType):
        rounded = _round_floats(item, dtype.elementType, depth + 1)
        return expr if rounded == item else f"transform({expr}, {item} -> {rounded})"
    if isinstance(dtype, MapType):
        rounded = _round_floats(item, dtype.valueType, depth + 1)
        return (
            expr
            if rounded == item
            else f"transform_values({expr}, (key_{depth}, {item}) -> {rounded})"
        )
    if isinstance(dtype, StructType):
        fields = (
            f"{literal(field.name)}, {_round_floats(f'{expr}.{quoted(field.name)}', field.dataType, depth)}"
            for field in dtype
        )
        return f"IF({expr} IS NULL, NULL, named_struct({', '.join(fields)}))"
    return expr


def to_html_safe_json(column: str, schema: StructType) -> str:
    """Return SQL that serializes a struct as JSON with ISO dates, explicit nulls and all floats to four decimals.

    '</' is escaped so that the data cannot close the enclosing script element.
    """
    json_expr = (
        f"to_json({_round_floats(column, schema)}, map('ignoreNullFields', 'false'))"
    )
    return rf"replace({json_expr}, '</', r'<\/')"


def export_json(df: DataFrame, path: str) -> None:
    """Write a DataFrame as HTML-safe JSON Lines to `path`, which must not already exist."""
    df.selectExpr("struct(*) AS entry").selectExpr(
        to_html_safe_json("entry", df.schema)
    ).write.text(path)
