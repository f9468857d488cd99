"""JSON export of all dashboard data, partitioned by athlete.

The page first loads `dashboard.json` from the output folder, whose `folder` field points to the current export.
Each athlete's files there are `athlete_id=N/part-0.json` and so on. The first line is the meta section, which gives
the number of `parts`. Only very large accounts have more than one.

Files contain JSON lines of the form `{"section": ..., "entry": {...}}`, one per day or run, so line size does not
grow with the athlete's history. Lists within a run use a columnar layout, one array per field, to avoid
repeating the field names.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.sql import literal, named
from stridelake.models.calendar import dataset_bounds
from stridelake.models.runs import RUN_ORDER
from stridelake.operators.frames import union_by_name
from stridelake.operators.ordered import with_row_number
from stridelake.operators.skew import broadcast_if_small
from stridelake.plans.logbook import MARTS, Logbook
from stridelake.quality.health import summarise_check_health, latest_usable_logs
from stridelake.serving import feeds
from stridelake.serving.overrides import relabel_runs, get_visible_rep_facts
from stridelake.sources.json import to_html_safe_json
from stridelake.sources.named_files import read_named_files, write_named_files
from stridelake.sources.scratch import materialize
from stridelake.sources.warehouse import Warehouse

DASHBOARD_FILES = "dashboard"

EXPORTED_MARTS = tuple(
    mart for mart in MARTS if mart not in ("weekly_summary", "athlete_calendar")
)

# Maximum number of runs in each of an athlete's part files.
RUNS_PER_FILE = 500

# The numeric or array field summed for each section's control total when auditing an export.
CONTROL_FIELDS = {
    "meta": None,
    "health": "total",
    "load": "run_km",
    "nutrition": "calories",
    "runs": "distance_m",
    "splits": "distance_m",
    "reps": "rep_distance_m",
    "profile": "distance_m",
    "streams": "speed_cm_s",
}


def build_dashboard_sections(
    book: Logbook, health_df: DataFrame, overrides_df: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build each section's entries from the marts and recent samples. `overrides_df` controls which reps are visible."""
    string_id_expr = "string(activity_id) AS activity_id"

    def to_field_arrays(name: str, nested_df: DataFrame) -> DataFrame:
        fields = nested_df.schema[name].dataType.elementType.fieldNames()
        return nested_df.selectExpr(
            "athlete_id", string_id_expr, *(f"{name}.{field}" for field in fields)
        )

    bounds_df = dataset_bounds(book.run_facts, book.daily_nutrition_facts).drop(
        "first_run"
    )
    runs_df = book.run_facts
    reps_df = book.workout_rep_facts
    if overrides_df is not None:
        reps_df = materialize(
            get_visible_rep_facts(
                reps_df, runs_df, overrides_df, book.samples_of, book.settings.reps
            )
        )
        runs_df = relabel_runs(runs_df, reps_df)
    details = feeds.run_details(book.run_split_facts, reps_df, book.route_profile)
    recent_runs_df = materialize(feeds.recent_runs(book.run_facts))
    streams_df = feeds.delta_encode_streams(
        book.samples_of(recent_runs_df), recent_runs_df
    )
    return {
        "meta": bounds_df,
        "health": health_df.join(bounds_df, "athlete_id", "left_semi"),
        "load": feeds.load_feed(book.training_load_daily),
        "nutrition": feeds.nutrition_feed(book.daily_nutrition_facts),
        "runs": feeds.run_feed(runs_df, book.run_facts),
        **{
            name: to_field_arrays(name, nested_df)
            for name, nested_df in details.items()
        },
        "streams": streams_df.selectExpr(
            "athlete_id", string_id_expr, "delta_s", "delta_dm", "speed_cm_s"
        ),
    }


def _to_json_lines(section: str, entries_df: DataFrame) -> DataFrame:
    fields = [column for column in entries_df.columns if column != "athlete_id"]
    id_expr, seq_expr = (
        f"bigint({column if column in fields else 'NULL'})"
        for column in ("activity_id", "seq")
    )
    line_expr = (
        f"struct({literal(section)} AS section, struct({', '.join(fields)}) AS entry)"
    )
    sort_cols = named(
        section_no=str(list(CONTROL_FIELDS).index(section)),
        seq=seq_expr,
        activity_id=id_expr,
    )
    lines_df = entries_df.select("athlete_id", *sort_cols, *named(line=line_expr))
    return lines_df.select(
        *lines_df.columns[:-1],
        *named(line=to_html_safe_json("line", lines_df.schema["line"].dataType)),
    )


def export_dashboard(
    book: Logbook,
    warehouse: Warehouse,
    label: str,
    health_df: DataFrame | None = None,
    overrides_df: DataFrame | None = None,
    runs_per_file: int = RUNS_PER_FILE,
) -> str:
    """Publish the export, replacing the previous one, and return the parent folder of the `athlete_id=...` partitions.

    `health_df` comes from the build that produced the marts. If omitted, each athlete's latest raw build log is used.
    """
    if health_df is None:
        health_df = summarise_check_health(latest_usable_logs(book.raw["build_logs"]))
    sections = build_dashboard_sections(book, health_df, overrides_df)

    numbered_df = with_row_number(
        book.run_facts.select(*feeds.RUN_KEYS, "run_date"),
        ["athlete_id"],
        RUN_ORDER,
        "n",
        start=0,
    )
    overflow_df = materialize(
        numbered_df.select(
            *feeds.RUN_KEYS, *named(part=f"n DIV {runs_per_file}")
        ).filter("part > 0")
    )
    meta_cols = named(
        dataset=literal(label), built_at=literal(f"{datetime.now(UTC):%Y-%m-%d %H:%M}")
    )
    part_counts_df = overflow_df.groupBy("athlete_id").agg(
        *named(parts="max(part) + 1")
    )
    sections["meta"] = (
        sections["meta"]
        .select("*", *meta_cols)
        .join(part_counts_df, "athlete_id", "left")
        .fillna({"parts": 1})
    )

    section_lines = [
        (_to_json_lines(name, df), "activity_id" in df.columns)
        for name, df in sections.items()
    ]
    run_lines_df = union_by_name(
        df for df, is_per_run in section_lines if is_per_run
    ).join(
        broadcast_if_small(overflow_df.drop("athlete_id"), max_rows=1_000_000),
        "activity_id",
        "left",
    )
    path_expr = (
        "format_string('athlete_id=%d/part-%d.json', athlete_id, coalesce(part, 0L))"
    )
    lines_df = union_by_name(
        [run_lines_df, *(df for df, is_per_run in section_lines if not is_per_run)]
    ).select("*", *named(file=path_expr))
    with warehouse.release() as release:
        write_named_files(
            lines_df,
            release.path(DASHBOARD_FILES),
            ["section_no", "seq", "activity_id"],
        )
    warehouse.point_to(DASHBOARD_FILES)
    return release.path(DASHBOARD_FILES)


def read_export(
    spark: SparkSession, folder: str, entry_schema: str, sections: Sequence[str] = ()
) -> DataFrame:
    """Read an export as `athlete_id`, `section` and an `entry` struct with the fields in `entry_schema`.

    Each line starts with its section name, so `sections` can filter out other lines before they are parsed.
    """
    prefixes = (literal(f'{{"section":"{section}"') for section in sections)
    return (
        read_named_files(spark, folder)
        .filter(
            " OR ".join(f"startswith(line, {prefix})" for prefix in prefixes) or "true"
        )
        .select(
            *named(
                athlete_id="bigint(regexp_extract(file, 'athlete_id=([^/]+)'))",
                line=f"from_json(line, 'section string, entry struct<{entry_schema}>')",
            )
        )
        .select("athlete_id", "line.*")
    )


def summarise_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export and return each athlete's health, run count and workouts as the dashboard will show them."""
    entry_schema = (
        "passed: bigint, warned: bigint, failed: bigint, warnings: array<struct<test: string, failures: bigint>>, "
        "activity_id: string, seq: int, workout_label: string, rep_time_s: array<double>"
    )
    agg_fields = (
        "passed",
        "warned",
        "failed",
        "warnings",
        "seq",
        "workout_label",
        "rep_time_s",
    )
    workout_expr = "struct(seq, struct(activity_id, workout_label, bigint(size(rep_time_s)) AS reps) AS workout)"
    return (
        read_export(spark, folder, entry_schema, ["health", "runs", "reps"])
        .groupBy("athlete_id", "entry.activity_id")
        .agg(*named(**{field: f"max(entry.{field})" for field in agg_fields}))
        .groupBy("athlete_id")
        .agg(
            *named(
                **{
                    column: f"max({column})"
                    for column in ("passed", "warned", "failed")
                },
                warnings="CAST(max(warnings) AS array<struct<check_name: string, failures: bigint>>)",
                runs="count(activity_id)",
                workouts=f"sort_array(collect_list(IF(rep_time_s IS NULL, NULL, {workout_expr}))).workout",
                rep_time_s="coalesce(round(sum(aggregate(rep_time_s, 0D, (a, b) -> a + b)), 1), 0)",
            )
        )
    )


def audit_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export and return the entry count and control total per athlete and section, including empty sections."""
    fields = {
        literal(section): field for section, field in CONTROL_FIELDS.items() if field
    }
    # A field can be a scalar in one section and an array in another, so read it as a JSON string first.
    entry_schema = ", ".join(
        f"{field}: string" for field in sorted(set(fields.values()))
    )
    control_expr = f"CASE section {' '.join(f'WHEN {section} THEN entry.{field}' for section, field in fields.items())} END"
    amounts_expr = "IF(startswith(control, '['), from_json(control, 'array<double>'), array(double(control)))"
    section_totals = ", ".join(
        f"""struct(
            {section} AS section_name,
            sum(IF(section = {section}, entries, 0)) AS entries,
            sum(IF(section = {section}, amount, 0)) AS control_total)"""
        for section in map(literal, CONTROL_FIELDS)
    )
    return (
        read_export(spark, folder, entry_schema)
        .select("athlete_id", "section", *named(control=control_expr))
        .select("*", *named(amounts=amounts_expr))
        .selectExpr(
            "*",
            "size(amounts) AS entries",
            "aggregate(array_compact(amounts), 0D, (a, b) -> a + b) AS amount",
        )
        .groupBy("athlete_id")
        .agg(*named(totals=f"array({section_totals})"))
        .selectExpr("athlete_id", "inline(totals)")
    )
