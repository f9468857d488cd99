"""Tests for file readers and writers. The edge-case strings are synthetic."""

import csv
import gzip
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from stridelake import Logbook, Warehouse
from stridelake.queries.jobs import read_raw_csv_folders
from stridelake.sources import files
from stridelake.sources.csv import land_raw, read_raw, write_csv
from stridelake.sources.json import export_json
from stridelake.sources.parquet import ParquetTables
from stridelake.sources.schemas import RAW_COLUMNS, SourceLayoutError
from stridelake.sources.scratch import ScratchSpace, scratch_folder
from stridelake.sources.versions import VersionedFolder
from stridelake.sources.workbooks import (
    workbook_to_lines,
    read_sheet_export,
    read_tab_files,
    write_tab_files,
)
from tests.sheets import day, frame, raw_table, rows, sample, tab, write_tables

EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "two\nlines",
    "\n",
    " padded ",
    " ",
    "#REF!",
    "null",
    "跑 🏃",
    "a\rb",
]

SAMPLE_HEADER = ",".join(RAW_COLUMNS["sensor_samples"])


def read_csv_rows(file: Path) -> list[list[str]]:
    with file.open(newline="", encoding="utf-8") as lines:
        return list(csv.reader(lines))


def write_crlf_lines(file: Path, *lines: str) -> None:
    file.parent.mkdir(exist_ok=True)
    file.write_bytes("".join(f"{line}\r\n" for line in lines).encode())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_values(spark, tmp_path, line_end):
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 123456)
    records = [
        sample(n, "007", activity_name=text, watts=text, synced_at=timestamp)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    raw_df = raw_table(spark, "sensor_samples", [*records, sample(None, None)])
    write_csv(raw_df.repartition(3), f"{tmp_path}/sensor_samples", line_end)
    assert rows(read_raw(spark, str(tmp_path), "sensor_samples")) == rows(raw_df)


def test_csv_export_is_compressed_and_preserves_values(spark, tmp_path):
    records = [
        sample(1, second, 3 * second, activity_name=text)
        for second, text in enumerate(EDGE_CASE_STRINGS * 200)
    ]
    raw_path = write_tables(tmp_path / "raw", sensor_samples=records)
    profile_df = read_raw_csv_folders(spark, raw_path, f"{tmp_path}/out").filter(
        "table_name = 'sensor_samples'"
    )
    assert set(rows(profile_df, "row_count")) == {(len(records),)}

    folder = Warehouse(spark, f"{tmp_path}/out").path("raw_csv")
    assert rows(read_raw(spark, folder, "sensor_samples")) == rows(
        raw_table(spark, "sensor_samples", records)
    )
    compressed = b"".join(
        file.read_bytes() for file in Path(folder, "sensor_samples").glob("part-*")
    )
    text = gzip.decompress(compressed).decode()
    assert text.startswith(f"{SAMPLE_HEADER}\n")
    assert len(compressed) < len(text) / 3


def test_csv_accepts_any_column_order_and_reads_undeclared_columns_as_targets(
    spark, tmp_path
):
    header = "Fat (g),synced_at,day_type,athlete_id,Calories (1/6/26 - present),Calories (2/1/26 - present)"
    write_crlf_lines(
        tmp_path / "nutrition_goals/a.csv",
        header,
        "#N/A,2026-06-01T12:00:00,Rest,4,1900,",
    )
    assert rows(read_raw(spark, str(tmp_path), "nutrition_goals")) == [
        (
            4,
            "Rest",
            [("Fat (g)", "#N/A"), ("Calories (1/6/26 - present)", "1900")],
            datetime(2026, 6, 1, 12),
        )
    ]


def test_missing_csv_column_is_named_in_error(spark, tmp_path):
    write_crlf_lines(
        tmp_path / "sensor_samples/a.csv", SAMPLE_HEADER.replace("heartrate,", "")
    )
    with pytest.raises(SourceLayoutError, match="lacks the columns heartrate"):
        read_raw(spark, str(tmp_path), "sensor_samples")


def test_mismatched_csv_headers_fail_instead_of_misaligning_columns(spark, tmp_path):
    write_crlf_lines(tmp_path / "sensor_samples/a.csv", SAMPLE_HEADER, "1,2,,,,,,,,,")
    write_crlf_lines(
        tmp_path / "sensor_samples/b.csv",
        SAMPLE_HEADER.replace("cadence,watts", "watts,cadence"),
        "1,2,,,,,,,,,",
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_raw(spark, str(tmp_path), "sensor_samples").collect()


def test_parquet_validation_rejects_missing_column_or_type_mismatch(spark, tmp_path):
    raw_table(spark, "run_laps").drop("lap").write.parquet(
        f"{tmp_path}/run_laps.parquet"
    )
    splits_df = raw_table(spark, "km_splits")
    splits_df.withColumn("km", splits_df.km.cast("int")).write.parquet(
        f"{tmp_path}/km_splits.parquet"
    )
    tables = ParquetTables(spark, str(tmp_path))
    with pytest.raises(SourceLayoutError, match="lacks the columns lap$"):
        tables.validate("run_laps")
    with pytest.raises(SourceLayoutError, match="is int, not string"):
        tables.validate("km_splits")
    assert tables["athlete_settings"].count() == 0


def test_land_raw_writes_typed_table_as_csv(spark, tmp_path):
    typed_df = frame(
        spark,
        [
            (12.0, datetime(2026, 5, 1), "#REF!", "x"),
            (None, None, "", "helper"),
            (0.5, None, None, None),
        ],
        "amount double, moment timestamp_ntz, note string, helper string",
    )
    land_raw(typed_df.withColumnRenamed("helper", "").coalesce(1), f"{tmp_path}/out")
    (file,) = tmp_path.glob("out/*.csv")
    assert read_csv_rows(file) == [
        ["amount", "moment", "note"],
        ["12", "2026-05-01", "#REF!"],
        ["0.5", "", ""],
    ]


def test_large_tabs_are_split_into_files_with_headers(spark, tmp_path):
    header = ["activity_name", "activity_id", "Activity Name"]
    records = [
        [text, activity_id, "ignored"]
        for activity_id, text in enumerate(EDGE_CASE_STRINGS * 3)
    ]
    other_athlete_tab = tab(2, "Laps", ["activity_id", "name"], [7.5, "Lap 1"])
    workbook_df = raw_table(
        spark, "workbook_rows", tab(1, "Laps", header, *records) + other_athlete_tab
    )
    write_tab_files(workbook_to_lines(workbook_df), f"{tmp_path}/out", rows_per_file=4)

    csv_parts = [
        read_csv_rows(file)
        for file in tmp_path.glob("out/tab=Laps/athlete_id=1/part-*.csv")
    ]
    assert len(csv_parts) == 10 and all(part[0] == header for part in csv_parts)
    assert sorted(row for part in csv_parts for row in part[1:]) == sorted(
        [a, str(b), c] for a, b, c in records
    )

    laps_df = read_tab_files(spark, f"{tmp_path}/out", {"Laps": 3})["run_laps"]
    expected = [
        *((1, activity_id, text, None) for text, activity_id, _ in records),
        (2, None, None, "Lap 1"),
    ]
    assert (
        rows(laps_df, "athlete_id", "activity_id", "activity_name", "lap_name")
        == expected
    )


def test_single_athlete_export_builds_without_samples(spark, tmp_path):
    write_crlf_lines(
        tmp_path / "my_laps.csv",
        "activity_id,run_date,session_distance_m,name",
        "41000000000,2026-03-03,5004,Lap 1",
    )
    write_crlf_lines(
        tmp_path / "my_dailies.csv",
        "Date,Day Type,Calories",
        "2026-03-04,Rest,1600",
        "DATE,#VALUE!,",
        ",,#REF!",
    )
    write_crlf_lines(
        tmp_path / "my_goals.csv",
        "Day Type,Calories,Calories (1/1/26 - 2/28/26)",
        "Rest,1550,2500",
    )
    book = Logbook(spark, read_sheet_export(spark, str(tmp_path), athlete_id=9))
    weeks = rows(
        book.weekly_summary,
        "athlete_id",
        "week_start",
        "run_km",
        "calorie_goal_hit_rate",
    )
    assert weeks == [(9, day(0), 5, 1)]


def test_json_export_rounds_nested_values_and_is_safe_to_embed(spark, tmp_path):
    df = frame(
        spark,
        [
            (
                date(2026, 5, 1),
                None,
                Decimal("1.50"),
                [{"x": [1 / 3]}, None],
                [("km", 2 / 3)],
                "</script>",
            )
        ],
        "day date, gap double, exact decimal(5, 2), deep array<struct<x: array<double>>>, "
        "by map<string, double>, s string",
    )
    export_json(df.coalesce(1), f"{tmp_path}/out")
    (text,) = (file.read_text() for file in tmp_path.glob("out/part-*"))
    assert "</" not in text and " " not in text
    assert json.loads(text) == {
        "day": "2026-05-01",
        "gap": None,
        "exact": 1.5,
        "deep": [{"x": [0.3333]}, None],
        "by": {"km": 0.6667},
        "s": "</script>",
    }


def test_release_replaces_only_its_own_tables_on_commit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        warehouse.table("a")
    with warehouse.release() as release:
        release.write("a", spark.range(1))
        release.write(
            "b", spark.range(2).selectExpr("id", "id AS part"), partition_by=["part"]
        )
    with pytest.raises(InterruptedError), warehouse.release() as release:
        release.write("b", spark.range(99))
        raise InterruptedError
    with warehouse.release() as release:
        release.write("a", spark.range(3))
    assert (warehouse.table("a").count(), warehouse.table("b").count()) == (3, 2)

    assert warehouse.superseded() == []
    first_release = warehouse.path("b").removesuffix("/b")
    with warehouse.release() as release:
        release.write("b", spark.range(4))
    assert warehouse.superseded() == [first_release]


def test_finds_latest_versions_without_listing_older_ones(spark, tmp_path, monkeypatch):
    versions = VersionedFolder(spark, str(tmp_path))
    for version in (*range(50), 999, 1000, 10**6, 10**6 + 1):
        with versions.commit(version):
            pass
    # Simulate a job that crashed after creating the marker directory but before writing the marker.
    (tmp_path / "_committed/0/2/0").mkdir(parents=True)
    listed_paths, list_names = [], files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listed_paths.append(args[1]) or list_names(*args),
    )
    assert versions.latest() == 10**6 + 1 and list(versions.after(1000)) == [
        10**6,
        10**6 + 1,
    ]
    assert f"{tmp_path}/_committed/0/0/0" not in listed_paths


def test_scratch_files_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        file, *_ = scratch.materialize(spark.range(3)).inputFiles()
        assert files.exists(spark, file)
    assert not files.exists(spark, file)


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session)
