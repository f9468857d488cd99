"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.cells import number, pace_seconds


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def clean_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse text columns as doubles. Blanks, formula errors and other invalid values become null."""
    return df.withColumns({column: F.expr(number(column)) for column in columns})


def parse_pace_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse minutes.seconds columns into whole seconds. Invalid values become null."""
    return df.withColumns({column: F.expr(pace_seconds(column)) for column in columns})
