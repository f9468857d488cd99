"""Size checks and join helpers for skewed data, where one key may hold a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_hot_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys with more than `max_rows` rows, along with their `count`."""
    return df.groupBy(*keys).count().filter(f"count > {max_rows}")


def max_hot_key_count(df: DataFrame, keys: Sequence[str], max_rows: int) -> int:
    """Return the largest key's row count, or 0 if no key exceeds `max_rows`. Shuffles only partial counts."""
    top_key = (
        find_hot_keys(df, keys, max_rows).orderBy("count", ascending=False).first()
    )
    return top_key["count"] if top_key else 0


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Count `df` and add a broadcast hint if it has at most `max_rows` rows. Otherwise leave it to a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def never_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for a DataFrame that grows with the input, regardless of its estimated size."""
    return df.hint("merge")


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining on its grouping keys, so skew on the other side can be split.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
    Without the rebalance, the join would reuse the aggregate's partitioning and disable that optimization.
    """
    return agg_df.hint("rebalance")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a per-key aggregate without sending all rows of a hot key to a single task."""
    return df.join(prepare_for_skew_join(agg_df), list(keys), how)
