"""Quality gate that publishes an athlete's marts only if their source tables pass all error-level checks.

Invalid source data is kept out of that athlete's dashboard and does not block other athletes.
"""

from pyspark.sql import DataFrame

from stridelake.functions.sql import literal, literals, named
from stridelake.operators.frames import union_by_name
from stridelake.plans.build import shared_work
from stridelake.plans.logbook import Logbook, write_model
from stridelake.quality.catalog import SOURCE_CHECKS
from stridelake.session import map_concurrently
from stridelake.sources.scratch import materialize
from stridelake.sources.warehouse import Warehouse

_RUN_SOURCES = ("run_laps", "km_splits", "sensor_samples")
_NUTRITION_SOURCES = ("nutrition_dailies", "nutrition_goals")

# The raw tables that must pass their checks for each mart to be published.
MART_SOURCES = {
    "run_facts": _RUN_SOURCES,
    "run_split_facts": (*_RUN_SOURCES, "mile_splits"),
    "route_profile": _RUN_SOURCES,
    "workout_rep_facts": _RUN_SOURCES,
    "daily_nutrition_facts": (*_RUN_SOURCES, *_NUTRITION_SOURCES),
    "training_load_daily": (*_RUN_SOURCES, "nutrition_dailies"),
    "weekly_summary": (*_RUN_SOURCES, *_NUTRITION_SOURCES),
    "athlete_calendar": ("run_laps", "nutrition_dailies"),
}


def find_failing_sources(book: Logbook) -> DataFrame:
    """Return one row per athlete with a source check violation, with the sorted table names in `failing`."""
    violations_df = union_by_name(
        check.offences(book).select("athlete_id", *named(source=literal(check.table)))
        for check in SOURCE_CHECKS
    )
    return violations_df.groupBy("athlete_id").agg(
        *named(failing="sort_array(collect_set(source))")
    )


def publish_with_quality_gate(book: Logbook, warehouse: Warehouse) -> DataFrame:
    """Publish the marts, retaining existing rows for blocked athletes. Return the outcome per athlete and mart."""

    def publish(mart: str) -> DataFrame:
        blocked_df = failing_df.filter(
            f"arrays_overlap(failing, array({literals(MART_SOURCES[mart])}))"
        )
        mart_df = book.model(mart).join(blocked_df, "athlete_id", "left_anti")
        if warehouse.find(mart):
            mart_df = mart_df.unionByName(
                warehouse.table(mart).join(blocked_df, "athlete_id", "left_semi")
            )
        return write_model(release, mart, mart_df).select(
            "athlete_id", *named(mart=literal(mart))
        )

    with warehouse.release() as release, shared_work(book):
        failing_df = materialize(find_failing_sources(book))
        row_counts_df = (
            union_by_name(map_concurrently(book.spark, publish, MART_SOURCES))
            .groupBy("athlete_id", "mart")
            .count()
        )

    mart_structs = ", ".join(
        f"struct({literal(mart)} AS mart, array({literals(sources)}) AS sources)"
        for mart, sources in MART_SOURCES.items()
    )
    return (
        book.bounds.join(failing_df, "athlete_id", "left")
        .selectExpr("athlete_id", "failing", f"inline(array({mart_structs}))")
        .select(
            "athlete_id",
            "mart",
            *named(failed_sources="concat_ws(',', array_intersect(failing, sources))"),
        )
        .join(row_counts_df, ["athlete_id", "mart"], "left")
        .selectExpr(
            "athlete_id",
            "mart",
            "failed_sources = '' AS is_published",
            "failed_sources",
            "IF(failed_sources = '', coalesce(count, 0), 0) AS published_rows",
        )
    )
