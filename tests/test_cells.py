"""Tests for parsing and formatting cell values. The malformed inputs are synthetic."""

import math
import random
from datetime import date, datetime

from stridelake.functions import cells
from stridelake.functions.numbers import nearest_integer, round_to
from stridelake.functions.sql import literal
from stridelake.operators.frames import clean_numeric, parse_pace_text
from tests.sheets import frame


def read(spark, build_expr, values, sql_type="string") -> dict:
    df = frame(spark, [(value,) for value in values], f"cell {sql_type}")
    return dict(df.selectExpr("cell", build_expr("cell")).collect())


def test_parses_numbers_and_returns_null_for_invalid_input(spark):
    valid = {
        " 12.5 ": 12.5,
        "1e3": 1000,
        "12E0": 12,
        "5.": 5,
        ".5": 0.5,
        "+7": 7,
        "-0.25": -0.25,
        "1e-999": 0,
    }
    invalid = [
        "",
        " ",
        None,
        "#REF!",
        "1,200",
        "1d",
        "7f",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "9" * 400,
        "0x10",
        "0x1p3",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "\t5", "5\n", "1 2", ".", "-", "1e", "1_000", "１２"]
    )
    assert read(spark, cells.number, expected) == expected


def test_whole_number_rounds_and_returns_null_on_int32_overflow(spark):
    expected = {
        "12": 12,
        "12.0": 12,
        "2.5": 3,
        "-2.5": -3,
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
        "x": None,
    }
    expected |= {"-2147483648.4": -(2**31), "-2147483648.5": None}
    assert read(spark, cells.whole_number, expected) == expected


def test_identifier_preserves_64_bit_precision(spark):
    expected = {
        "9007199254740993": 2**53 + 1,
        " 12.0": 12,
        "12.5": None,
        "9223372036854775808": None,
        "#REF!": None,
    }
    assert read(spark, cells.identifier, expected) == expected


def test_parses_dates_and_returns_null_for_invalid_input(spark):
    valid = [
        "2026-03-09",
        "2026/03/09",
        "2026-3-9",
        " 2026-03-09 ",
        "2026-03-09T06:45:00",
        "2026-03-09 late\nrun",
    ]
    invalid = [
        "3/9/26",
        "2026-03",
        "1900",
        "2026-02-30",
        "2026-03-091",
        "2026-03-09\n",
        "0000-01-01",
        "Date",
        None,
    ]
    expected = dict.fromkeys(valid, date(2026, 3, 9)) | dict.fromkeys(invalid)
    assert read(spark, cells.sheet_date, expected) == expected


def test_pace_parsing_right_pads_seconds(spark):
    expected = {
        "8.46": 526,
        "8.4": 520,
        "8.04": 484,
        " 8 ": 480,
        "8.75": 555,
        "8.": None,
        "8.461": None,
        "8:46": None,
    }
    assert read(spark, cells.pace_seconds, expected) == expected


def test_cleaning_replaces_only_selected_columns(spark):
    df = frame(spark, [("1e3", "5.3", "kept")], "a string, b string, c string")
    assert tuple(parse_pace_text(clean_numeric(df, ["a"]), ["b"]).first()) == (
        1000,
        330,
        "kept",
    )


def test_nearest_integer_handles_floating_point_edge_cases(spark):
    expected = {
        0.49999999999999994: 0,
        0.5: 1,
        -0.5: -1,
        1.5: 2,
        math.nextafter(2.5, 0): 2,
        2.0**52 + 1: 2**52 + 1,
    }
    assert read(
        spark, nearest_integer, expected | {1e30: None}, "double"
    ) == expected | {1e30: None}


def test_round_to_matches_builtin_round_when_cast_to_string(spark):
    rng = random.Random(2)
    ties = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 1e4
        for digits in range(1, 16)
        for _ in range(40)
    ]
    values = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-8, 18) for _ in range(5000)]
    values += [
        *ties,
        *(math.nextafter(tie, 0) for tie in ties),
        -0.0,
        -1e-9,
        1e308,
        math.inf,
        math.nan,
        None,
    ]
    comparison_df = frame(spark, [(value,) for value in values], "x double").selectExpr(
        f"string({round_to('x', 4)}) AS quick", "string(round(x, 4)) AS plain"
    )
    assert comparison_df.filter("NOT quick <=> plain").collect() == []


def test_number_text_round_trips_without_scientific_notation(spark):
    rng = random.Random(1)
    expected = {
        52090000000.0: "52090000000",
        -0.00001: "-0.00001",
        12345678.5: "12345678.5",
        1e20: "1" + "0" * 20,
    }
    values = [
        *expected,
        *(rng.uniform(-1, 1) * 10.0 ** rng.randint(-30, 15) for _ in range(300)),
    ]
    formatted = read(spark, cells.number_text, values, "double")
    assert {value: formatted[value] for value in expected} == expected
    assert all(
        float(text) == value and "E" not in text for value, text in formatted.items()
    )


def test_formats_timestamps_as_iso_8601(spark):
    expected = {
        datetime(2026, 3, 8): "2026-03-08",
        datetime(2026, 3, 8, 2, 30): "2026-03-08T02:30:00",
        datetime(2026, 3, 8, 0, 0, 0, 500): "2026-03-08T00:00:00.000500",
    }
    assert read(spark, cells.moment_text, expected, "timestamp_ntz") == expected


def test_sql_literal_escapes_special_characters(spark):
    text = 'it\'s \\ a "label" -- ${spark.app.name} \n ü'
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
