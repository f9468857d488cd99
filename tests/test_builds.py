"""End-to-end and CLI tests for multi-step jobs."""

import json
import logging
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stridelake import Logbook, Warehouse
from stridelake.cli import available_jobs, main
from stridelake.plans import build
from stridelake.plans.diff import diff_mart
from stridelake.plans.export import DASHBOARD_FILES, audit_export, export_dashboard
from stridelake.plans.logbook import MARTS
from stridelake.plans.onboarding import LANDED_FILES
from stridelake.quality.catalog import INVARIANTS, WARN, Check
from stridelake.quality.health import summarise_check_health, latest_usable_logs
from stridelake.quality.suite import BUILD_LOG, run_checks
from stridelake.queries import marts, staging
from stridelake.queries.jobs import (
    diff_mart_builds,
    gated_mart_publish,
    land_workbook_tabs,
    onboard_workbooks,
)
from stridelake.queries.quality import run_invariant_checks
from stridelake.sources.schemas import RAW_COLUMNS
from stridelake.sources.workbooks import HEADING_ALIASES, TAB_TABLES
from tests.compare import assert_same_rows, run_reference_sql
from tests.sheets import (
    LATER_SYNCED_AT,
    SYNCED_AT,
    day,
    frame,
    goals,
    lap,
    make_logbook,
    logged,
    make_run_samples,
    rows,
    sample,
    save,
    split,
    tab,
    three_by_800,
    write_tables,
)


def resolve_current_folder(root: Path, name: str) -> Path:
    """Resolve the current folder from its JSON pointer file, as an external consumer would."""
    return root / json.loads((root / f"{name}.json").read_text())["folder"]


def read_sections(file: Path) -> dict:
    return {
        record["section"]: record["entry"]
        for record in map(json.loads, file.read_text().splitlines())
    }


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Run a CLI build on valid input with stale run data and return the CLI arguments and warehouse."""
    base_dir = tmp_path_factory.mktemp("built")
    raw_dir = write_tables(
        base_dir / "raw",
        run_laps=[lap(2**53 + 1, day(0), 2000, 700, activity_name="</script>")],
        km_splits=[split(2**53 + 1, 1), split(2**53 + 1, 2)],
        sensor_samples=make_run_samples(2**53 + 1, three_by_800, hr=175),
        nutrition_dailies=[logged(day(3))],
        nutrition_goals=[goals({"Calories (3/1/26 - present)": 2000})],
    )
    cli_args = ["--raw", raw_dir, "--warehouse", f"{base_dir}/warehouse"]
    assert main(["build", *cli_args, "--hr-max", "200", "--freshness-days", "2"]) == 0
    return cli_args, Warehouse(spark, f"{base_dir}/warehouse")


def test_build_publishes_all_marts_using_cli_settings(built):
    _, warehouse = built
    assert all(warehouse.find(name) for name in (*MARTS, "quarantine_run_laps"))
    assert rows(
        warehouse.table("run_facts"), "workout_label", "hr_zone_4_s", "hr_zone_5_s"
    ) == [("3 x 800 m", 1499, 0)]


def test_build_log_parses_into_health_summary(spark, built):
    text_df = spark.read.text(built[1].path(BUILD_LOG))
    logs_df = text_df.selectExpr(
        "1 AS build_id", "1 AS athlete_id", "now() AS finished_at", "value AS body"
    )
    health = summarise_check_health(latest_usable_logs(logs_df)).first()
    assert (health.passed, health.failed, health.total, health.warnings) == (
        40,
        0,
        41,
        [("check_sync_freshness", 1)],
    )
    assert "stalled" in health.messages[0]


def test_export_writes_json_per_athlete(spark, built, tmp_path):
    assert main(["export", *built[0], "--out", str(tmp_path), "--label", "demo"]) == 0
    file = (
        resolve_current_folder(tmp_path, DASHBOARD_FILES) / "athlete_id=1/part-0.json"
    )
    entries = read_sections(file)

    assert "</" not in file.read_text()
    assert (
        entries["meta"]["dataset"] == "demo"
        and entries["meta"]["latest_log"] == "2026-03-05"
    )
    assert datetime.fromisoformat(entries["meta"]["built_at"])
    assert (
        entries["runs"]["activity_id"] == "9007199254740993"
        and entries["runs"]["activity_name"] == "</script>"
    )
    assert entries["reps"]["recovery_time_s"] == [None, 90, 90]
    assert sum(entries["streams"]["delta_s"]) == 1498
    assert (entries["health"]["passed"], entries["health"]["warned"]) == (40, 1)
    assert "stalled" in entries["health"]["messages"][0]


def test_reexport_updates_pointer_and_applies_overrides(built, tmp_path):
    raw_dir = write_tables(
        tmp_path / "raw", run_overrides=[save(1, 2**53 + 1, "normal")]
    )
    for options, label in (([], "3 x 800 m"), (["--apply-overrides"], None)):
        assert (
            main(
                [
                    "export",
                    *built[0],
                    "--raw",
                    raw_dir,
                    "--out",
                    f"{tmp_path}/site",
                    *options,
                ]
            )
            == 0
        )
        entries = read_sections(
            resolve_current_folder(tmp_path / "site", DASHBOARD_FILES)
            / "athlete_id=1/part-0.json"
        )
        assert entries["runs"]["workout_label"] == label and (
            "reps" in entries
        ) == bool(label)


def test_pointer_resolves_to_latest_landed_files(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "stridelake")
    for name in ("first", "second"):
        raw_dir = write_tables(
            tmp_path / name,
            workbook_rows=tab(5, "KM Splits", ["activity_name"], [name], ["x"]),
        )
        land_workbook_tabs(spark, raw_dir, f"{tmp_path}/out")
    file = (
        resolve_current_folder(tmp_path / "out", LANDED_FILES)
        / "tab=KM Splits/athlete_id=5/part-0.csv"
    )
    assert file.read_text() == "activity_name\nsecond\nx\n"
    assert "Rows landed per tab: {'KM Splits': 2}" in caplog.text


def test_onboarding_preserves_existing_athletes(spark, tmp_path):
    laps = [
        lap(athlete_id, metres=1000, athlete_id=athlete_id) for athlete_id in (1, 2)
    ]
    workbook = tab(
        2,
        "Laps",
        ["activity_id", "run_date", "session_distance_m"],
        [9, str(day(0)), 7000],
    )
    raw_dir = write_tables(tmp_path / "raw", run_laps=laps, workbook_rows=workbook)
    out_dir = f"{tmp_path}/out"
    marts.weekly_summary(spark, raw_dir, out_dir)
    assert rows(onboard_workbooks(spark, raw_dir, out_dir), "athlete_id", "run_km") == [
        (2, 7)
    ]
    assert rows(
        Warehouse(spark, out_dir).table("weekly_summary"), "athlete_id", "run_km"
    ) == [(1, 1), (2, 7)]


def test_single_mart_job_reports_failed_check_to_caller(spark, built, tmp_path):
    raw_dir = write_tables(
        tmp_path, run_laps=[lap(1)], sensor_samples=[sample(1, 9000, metres=100)]
    )
    reports = []
    assert marts.route_profile(spark, raw_dir, on_report=reports.append).count() == 1
    statuses = {result.check_name: result.status for result in reports[0].results}
    assert statuses == {
        "check_mart_ranges": "fail",
        "mart_grain": "pass",
        "mart_parent": "pass",
    }
    assert main(["run", "route_profile", "--raw", raw_dir]) == 1
    assert main(["run", "route_profile", *built[0][:2]]) == 0


def test_staging_logs_duplicates_quarantined_rows_and_overlapping_goals(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "stridelake")
    raw_dir = write_tables(
        tmp_path,
        sensor_samples=[
            sample(1, 0),
            sample(1, "0.0"),
            sample(1, 0),
            sample(1, 1),
            sample(1, "?"),
            sample(None, 2),
        ],
        mile_splits=[split(1, number, unit="mile") for number in (1, 1, 2, 2, "?")],
        nutrition_dailies=[logged(day(0)), logged(day(9))],
        nutrition_goals=[
            goals({"Calories (1/1/26 - 3/5/26)": 1, "Calories (3/2/26 - present)": 2})
        ],
    )
    for job in (staging.stage_samples, staging.stage_splits, staging.daily_with_goals):
        job(spark, raw_dir)
    assert set(caplog.messages) >= {
        "sensor_samples: 1 keys came more than once",
        "sensor_samples: 2 rows quarantined",
        "km_splits: 0 keys came more than once",
        "mile_splits: 2 keys came more than once",
        "mile_splits: 1 rows quarantined",
        "1 logged days fall in more than one target window; the latest start was used",
    }


def test_diff_reports_changes_synced_between_builds(spark, tmp_path):
    laps = [
        lap(1),
        lap(2, day(1), 100),
        lap(1, seconds=1400, synced_at=LATER_SYNCED_AT),
    ]
    raw_dir = write_tables(
        tmp_path / "raw",
        run_laps=[*laps, lap(2, day(1), 100, athlete_id=2, synced_at=LATER_SYNCED_AT)],
    )
    pace_columns = ["avg_pace_s_per_km", "avg_pace_s_per_mi"]
    assert rows(diff_mart_builds(spark, raw_dir, f"{tmp_path}/out")) == [
        ("athlete_calendar", 1, "1|2026-03-03", "removed", []),
        ("athlete_calendar", 2, "2|2026-03-03", "added", []),
        ("run_facts", 1, "1", "changed", ["moving_time_s", *pace_columns]),
        ("run_facts", 1, "2", "removed", []),
        ("run_facts", 2, "2", "added", []),
        ("training_load_daily", 1, "1|2026-03-03", "removed", []),
        ("training_load_daily", 2, "2|2026-03-03", "added", []),
        ("weekly_summary", 1, "1|2026-03-02", "changed", pace_columns[:1]),
        ("weekly_summary", 2, "2|2026-03-02", "added", []),
    ]
    same_build_args = [
        "--earlier",
        f"{tmp_path}/out/later",
        "--later",
        f"{tmp_path}/out/later",
    ]
    assert main(["diff", *same_build_args, "--save", f"{tmp_path}/none"]) == 0
    assert pq.read_table(tmp_path / "none").num_rows == 0


def test_diff_uses_relative_tolerance_and_null_safe_equality(spark):
    pairs = [
        (0, 9e-10),
        (0, 2e-9),
        (1e12, 1e12 + 900),
        (1e12, 1e12 + 2000),
        (None, None),
        (None, 0),
        (1, float("inf")),
    ]
    earlier_df, later_df = (
        frame(
            spark,
            [(1, i, value) for i, value in enumerate(values)],
            "athlete_id int, activity_id int, x double",
        )
        for values in zip(*pairs)
    )
    assert rows(diff_mart(earlier_df, later_df, "run_facts"), "row_key") == [
        ("1",),
        ("3",),
        ("5",),
        ("6",),
    ]


def test_large_account_export_splits_into_parts_and_preserves_all_runs(spark, tmp_path):
    logbook = make_logbook(
        spark, run_laps=[lap(run, day(run % 3)) for run in range(60)]
    )
    export_dir = export_dashboard(
        logbook, Warehouse(spark, str(tmp_path)), "club", runs_per_file=10
    )
    assert (
        read_sections(Path(export_dir, "athlete_id=1/part-0.json"))["meta"]["parts"]
        == 6
    )
    assert sorted(file.name for file in Path(export_dir).glob("athlete_id=1/*")) == [
        f"part-{n}.json" for n in range(6)
    ]
    sections_df = audit_export(spark, export_dir).filter("entries > 0")
    assert rows(sections_df) == [
        (1, "load", 3, 300),
        (1, "meta", 1, 0),
        (1, "runs", 60, 300_000),
    ]


def test_export_without_athletes_is_empty(spark, tmp_path):
    assert (
        rows(
            audit_export(
                spark,
                export_dashboard(
                    make_logbook(spark), Warehouse(spark, str(tmp_path)), "none"
                ),
            )
        )
        == []
    )


def test_build_interrupted_after_write_publishes_no_marts(spark, built, monkeypatch):
    def interrupt_build(logbook):
        raise InterruptedError

    _, warehouse = built
    paths_before = [warehouse.path(mart) for mart in MARTS]
    monkeypatch.setattr(build, "run_checks", interrupt_build)
    with pytest.raises(InterruptedError):
        build.build_marts(make_logbook(spark), warehouse)
    assert [warehouse.path(mart) for mart in MARTS] == paths_before


def test_failed_check_returns_nonzero_exit_code(spark, tmp_path):
    (tmp_path / "laps.csv").write_text(
        "activity_id,run_date,session_distance_m\n1,2026-03-02,#REF!\n"
    )
    assert (
        main(
            [
                "check",
                "--raw",
                str(tmp_path),
                "--raw-format",
                "sheet",
                "--warehouse",
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    assert warehouse.find(BUILD_LOG) and not warehouse.find("run_facts")


def test_cli_lists_and_runs_jobs_and_saves_output(built, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(available_jobs())
    assert (
        main(["run", "dataset_bounds", *built[0][:2], "--save", f"{tmp_path}/bounds"])
        == 0
    )
    assert pq.read_table(tmp_path / "bounds")["date_max"].to_pylist() == [day(3)]
    with pytest.raises(SystemExit, match="takes no interval"):
        main(["run", "dataset_bounds", *built[0][:2], "--interval", "1 minute"])


def test_models_are_queryable_as_sql_views(spark, built):
    Logbook.open(spark, built[0][1]).create_views("mine_")
    assert spark.sql("SELECT full_km_splits FROM mine_split_metrics").first()[0] == 2


def test_check_errors_are_isolated_and_warnings_do_not_fail_report(spark):
    logbook = make_logbook(spark, run_laps=[lap(1)])
    error_check = Check(
        "broken",
        "all",
        "run_laps",
        lambda lb: lb.runs.filter("raise_error(activity_name) IS NULL"),
    )
    warning_check = Check("warning", "all", "run_laps", lambda lb: lb.activities, WARN)
    report = run_checks(logbook, [error_check, warning_check])
    assert [(result.status, result.failures) for result in report.results] == [
        ("error", None),
        ("warn", 1),
    ]
    assert report.failed and not run_checks(logbook, [warning_check]).failed


def test_invariants_pass_on_edge_cases_and_fail_on_duplicates(spark, odd_tables):
    assert rows(run_invariant_checks(spark, odd_tables), "status") == [("pass",)] * len(
        INVARIANTS
    )
    logbook = make_logbook(spark, run_laps=[lap(1)])
    logbook.activities = logbook.activities.union(logbook.activities)
    assert run_checks(
        logbook, [check for check in INVARIANTS if check.subject == "activities"]
    ).failed


def test_gated_publish_retains_previous_rows_for_blocked_athlete(spark, tmp_path):
    def publish(name, metres, mile_splits):
        laps = [
            lap(athlete_id, metres=metres, athlete_id=athlete_id)
            for athlete_id in (1, 2)
        ]
        raw_dir = write_tables(tmp_path / name, run_laps=laps, mile_splits=mile_splits)
        return gated_mart_publish(spark, raw_dir, f"{tmp_path}/warehouse")

    publish(
        "monday",
        1000,
        [split(1, 1, unit="mile"), split(2, 1, unit="mile", athlete_id=2)],
    )
    duplicate_splits = [split(1, 1, 1500, unit="mile")] * 2
    status_df = publish(
        "tuesday",
        1500,
        [*duplicate_splits, split(2, 1, 1500, unit="mile", athlete_id=2)],
    )

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert rows(status_df.filter("NOT is_published")) == [
        (1, "run_split_facts", False, "mile_splits", 0)
    ]
    assert rows(warehouse.table("run_split_facts"), "athlete_id", "distance_m") == [
        (1, 1000),
        (2, 1500),
    ]
    assert rows(warehouse.table("run_facts"), "athlete_id", "distance_km") == [
        (1, 1.5),
        (2, 1.5),
    ]


def test_onboarding_matches_row_by_row_reference(spark, odd_tables, tmp_path):
    landed_rows = run_reference_sql("land_workbook_tabs", odd_tables).to_pylist()
    headings = {
        (row["athlete_id"], row["tab"]): row["cells"]
        for row in landed_rows
        if row["line_no"] == 0
    }
    raw_tables = {table: [] for table in TAB_TABLES.values()}
    for row in landed_rows:
        if row["line_no"] == 0:
            continue
        cells = list(
            zip(
                headings[row["athlete_id"], row["tab"]],
                (cell or None for cell in row["cells"]),
            )
        )
        record = {"athlete_id": row["athlete_id"], "synced_at": SYNCED_AT}
        record["targets"] = [
            {"heading": heading, "cell": cell} for heading, cell in cells
        ]
        for heading, cell in cells:
            name = heading.lower().replace(" ", "_")
            record.setdefault(HEADING_ALIASES.get(name, name), cell)
        raw_id = record.get("activity_id") or ""
        record["activity_id"] = int(raw_id) if raw_id.isdigit() else None
        table = TAB_TABLES[row["tab"]]
        raw_tables[table].append(
            {name: record.get(name) for name in RAW_COLUMNS[table]}
        )

    expected = run_reference_sql(
        "weekly_summary", write_tables(tmp_path / "raw", **raw_tables)
    )
    assert any(expected["runs"].to_pylist()) and any(
        expected["days_logged"].to_pylist()
    )
    assert_same_rows(
        onboard_workbooks(spark, odd_tables, f"{tmp_path}/out").toArrow(), expected
    )
    assert all(Warehouse(spark, f"{tmp_path}/out").find(mart) for mart in MARTS)
