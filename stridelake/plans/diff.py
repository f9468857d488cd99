"""Row-level comparison of two builds of the marts."""

from pyspark.sql import DataFrame

from stridelake.functions.sql import literal, named
from stridelake.operators.frames import union_by_name
from stridelake.plans.logbook import MART_KEYS
from stridelake.quality.violations import key_text
from stridelake.session import map_concurrently
from stridelake.sources.warehouse import Warehouse

# Allows for floating-point error due to summation order. Relative to the larger magnitude, floored at 1.
TOLERANCE = 1e-9


def diff_builds(earlier: Warehouse, later: Warehouse) -> DataFrame:
    """Return one row per mart row 'added', 'removed' or 'changed' in the later build. Neither build is modified."""

    def diff(mart: str) -> DataFrame:
        return diff_mart(earlier.table(mart), later.table(mart), mart)

    return union_by_name(map_concurrently(later.spark, diff, MART_KEYS))


def diff_mart(earlier_df: DataFrame, later_df: DataFrame, mart: str) -> DataFrame:
    """Diff two versions of a mart. A reassigned run is reported as removed for one athlete and added for the other."""
    # Put the mart's primary key first, since sorting is fastest when the leading column has high cardinality.
    join_keys = list(dict.fromkeys([*MART_KEYS[mart], "athlete_id"]))
    value_types = {
        name: dtype for name, dtype in later_df.dtypes if name not in join_keys
    }
    old_df, new_df = (
        df.select(*join_keys, *named(**{side: f"struct({', '.join(value_types)})"}))
        for side, df in (("old", earlier_df), ("new", later_df))
    )
    changed_cols = ", ".join(
        f"IF({_is_unchanged(name, dtype)}, NULL, {literal(name)})"
        for name, dtype in value_types.items()
    )
    # Most rows are unchanged, and filtering them with this predicate is much faster than listing their changed columns.
    is_unchanged = " AND ".join(
        f"({_is_unchanged(name, dtype)})" for name, dtype in value_types.items()
    )
    return (
        old_df.join(new_df, join_keys, "full")
        .filter(f"old IS NULL OR new IS NULL OR ({is_unchanged}) IS NOT TRUE")
        .select(
            *named(
                mart=literal(mart),
                athlete_id="athlete_id",
                row_key=key_text(MART_KEYS[mart]),
                change_type="CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END",
                changed_columns=f"IF(old IS NULL OR new IS NULL, array(), array_compact(array({changed_cols})))",
            )
        )
    )


def _is_unchanged(column: str, dtype: str) -> str:
    old, new = f"old.{column}", f"new.{column}"
    if dtype != "double":
        return f"{old} <=> {new}"
    return f"{old} <=> {new} OR abs({old} - {new}) / greatest(1, abs({old}), abs({new})) <= {literal(TOLERANCE)}"
