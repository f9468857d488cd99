"""Cumulative aggregates over skewed keys that may be too large for one task.

A plain window puts all rows of a key in one task. These operators split the sort order into blocks: one
window aggregates within each block, and a second, over the block totals, aggregates the preceding blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stridelake.functions.sql import PRECEDING_FRAME, named, over

# SQL that combines two partial results for each supported aggregate. Either result may be null.
_COMBINE_EXPRS = {
    "sum": "coalesce(_carried + _inside, _carried, _inside)",
    "min": "least(_carried, _inside)",
    "max": "greatest(_carried, _inside)",
}


@dataclass(frozen=True)
class BlockOrder:
    """An ascending sort order on non-null columns. The last column must be an integer that is unique within a key.

    Each block spans `2 ** block_bits` values of that column, which bounds its row count.
    """

    columns: tuple[str, ...]
    block_bits: int = 20


def with_prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: BlockOrder,
    agg_func: str,
    value: str,
    output_col: str,
) -> DataFrame:
    """Add the sum, min or max of `value` over the key's strictly preceding rows, or null for its first row.

    `df` is read twice, so materialize it first if it is expensive to compute.
    """
    *leading_cols, last_col = order.columns
    block_keys = [*keys, *leading_cols, "_block"]
    bucketed = df.select(
        "*", *named(_block=f"shiftright({last_col}, {order.block_bits})")
    )
    block_prefixes = (
        bucketed.groupBy(*block_keys)
        .agg(*named(_total=f"{agg_func}({value})"))
        .select(
            *block_keys,
            *named(
                _carried=f"{agg_func}(_total) {over(keys, [*leading_cols, '_block'], PRECEDING_FRAME)}"
            ),
        )
    )
    return (
        bucketed.select(
            "*",
            *named(
                _inside=f"{agg_func}({value}) {over(block_keys, [last_col], PRECEDING_FRAME)}"
            ),
        )
        .join(block_prefixes, block_keys)
        .select(*df.columns, *named(**{output_col: _COMBINE_EXPRS[agg_func]}))
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: BlockOrder,
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Add a bigint row number within each key. Unlike `row_number`, this spreads a key across multiple tasks."""
    counted = with_prefix_aggregate(df, keys, order, "sum", "1", "_earlier")
    return counted.select(
        *df.columns, *named(**{output_col: f"coalesce(_earlier, 0) + {start}"})
    )
