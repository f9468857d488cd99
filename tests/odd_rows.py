"""Synthetic edge-case rows for every raw table. Many of the text values are intentionally malformed."""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.sheets import (
    LATER_SYNCED_AT,
    SYNCED_AT,
    day,
    goals,
    lap,
    logged,
    make_run_samples,
    sample,
    save,
    split,
    tab,
    three_by_800,
)

MALFORMED_VALUES = [
    None,
    "",
    " ",
    "#REF!",
    " #N/A",
    "1,200",
    "12d",
    "7f",
    "NaN",
    "-Infinity",
    "1e999",
    "0x1p3",
    "\t5",
    "5\n",
    "１２",
]

# The first timestamp falls in the North American daylight saving gap, so it is not a valid local time there.
SYNC_TIMES = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 3, 10),
    datetime(2026, 4, 1),
    SYNCED_AT,
    LATER_SYNCED_AT,
]


def _maybe_corrupt(rng: random.Random, value: float) -> object:
    variants = [
        f" {value} ",
        f"{value}E0",
        f"{value:+}",
        0,
        -value,
        rng.choice(MALFORMED_VALUES),
    ]
    return rng.choice(variants) if rng.random() < 0.15 else value


def _laps(rng: random.Random) -> list[dict]:
    dates = [
        day(3),
        "2026/3/9",
        " 2026-03-10T06:45 ",
        "2026-02-30",
        "0000-01-01",
        "2026-03-091",
        "3/9/26",
        None,
    ]
    names = [None, "", 'a, "b"\r\nc\\', " </script> ", "null", "#1", "Ünï 跑 🏃", "\r"]
    dirty_laps = [
        lap(
            rng.choice([None, *range(100, 160)]),
            rng.choice(dates) if rng.random() < 0.2 else day(rng.randrange(120)),
            _maybe_corrupt(
                rng,
                rng.choice([150, 200, 1005, 1600, 4985, rng.randrange(2000, 60_000)]),
            ),
            _maybe_corrupt(rng, rng.randrange(600, 4000)),
            lap=_maybe_corrupt(rng, rng.choice([1, 1, 2, 10])),
            lap_name=rng.choice(
                [None, "Lap 1", "Lap 1", "Manual entry", "manual entry"]
            ),
            activity_name=rng.choice(names),
            athlete_id=rng.choice([2, 2, 3]),
            synced_at=rng.choice(SYNC_TIMES),
        )
        for _ in range(200)
    ]
    similar_distance_laps = [
        lap(
            200 + n,
            day(5),
            round(5000 * 1.009**n),
            round(1500 * 1.008**-n),
            athlete_id=4,
        )
        for n in range(25)
    ]
    sensor_laps = [lap(run_id, day(run_id), 4500, 1500) for run_id in range(1, 9)]
    return (
        dirty_laps
        + similar_distance_laps
        + sensor_laps
        + [lap(300, day(-400), athlete_id=5), lap(301, day(0), None, athlete_id=5)]
    )


def _splits(rng: random.Random, unit: str) -> list[dict]:
    paces = [
        "5.07",
        "5.3",
        " 8 ",
        "8.75",
        "7.",
        "6:12",
        "8.461",
        "12345678",
        "5.07\n",
        "",
        None,
    ]
    return [
        split(
            rng.choice([None, 999, *range(100, 115)]),
            _maybe_corrupt(
                rng, rng.choice([1, 2, 2.5, 3, 4, 5, 2147483647, 2147483648])
            ),
            _maybe_corrupt(rng, rng.choice([949, 950, 990, 1000, 1609.3])),
            _maybe_corrupt(rng, rng.choice([60, 300, 310, 1300])),
            unit,
            pace=rng.choice(paces),
            grade_adj_pace=rng.choice(paces),
            athlete_id=rng.choice([2, 3]),
            synced_at=rng.choice(SYNC_TIMES),
        )
        for _ in range(200)
    ]


def _samples(rng: random.Random) -> list[dict]:
    def noisy_speed_at(second: int) -> float:
        return round(three_by_800(second) + rng.gauss(0, 0.4), 3)

    faulty_samples = make_run_samples(2, noisy_speed_at, step_s=3, hr=175)
    for row in rng.sample(faulty_samples, 40):
        row["distance_m"] = rng.choice(["0", "9000.3", "-20", None])
        row["heartrate"] = rng.choice(["0", "255", "120", None])
    duplicates = [
        row | {"heartrate": "100", "synced_at": rng.choice(SYNC_TIMES)}
        for row in rng.sample(faulty_samples, 60)
    ]
    random_samples = [
        sample(
            rng.choice([None, 4, 5, 998]),
            _maybe_corrupt(rng, rng.randrange(1200) / 2),
            _maybe_corrupt(rng, round(rng.uniform(0, 3000), 1)),
            _maybe_corrupt(rng, round(rng.uniform(0, 6), 3)),
            _maybe_corrupt(rng, rng.choice([113, 114, 133, 152, 171, 220])),
            altitude=_maybe_corrupt(rng, round(rng.uniform(-5, 5), 1)),
            athlete_id=rng.choice([1, 2]),
            synced_at=rng.choice(SYNC_TIMES),
        )
        for _ in range(900)
    ]
    boundary_samples = [
        sample(6, -2147483648, 0, 2),
        sample(6, 0, 500, 3),
        sample(6, 2147483647.4, 1500, 6),
        sample(7, 5),
    ]
    surge_samples = make_run_samples(
        3, lambda second: 3.3 if second % 200 < 70 else 3.0, hr=150
    )
    return [
        *make_run_samples(1, three_by_800),
        *make_run_samples(997, noisy_speed_at),
        *faulty_samples,
        *duplicates,
        *random_samples,
        *boundary_samples,
        *surge_samples,
    ]


def _dailies(rng: random.Random) -> list[dict]:
    return [
        logged(
            (
                rng.choice(["Date", "#REF!", "2026-05", None])
                if rng.random() < 0.05
                else day(rng.randrange(-10, 150))
            ),
            _maybe_corrupt(rng, rng.choice([1800, 2000, 2200, 2201])),
            rng.choice(
                ["Rest", "Rest", "Run Only", "Lift + Run", "rest", " Rest", None]
            ),
            protein=_maybe_corrupt(rng, rng.choice([132.9, 133, 180])),
            carbs=_maybe_corrupt(rng, rng.randrange(100, 300)),
            fat=_maybe_corrupt(rng, 60),
            maintenance_calories=_maybe_corrupt(rng, 2100),
            athlete_id=rng.choice([1, 2, 2, 6]),
            synced_at=rng.choice(SYNC_TIMES),
        )
        for _ in range(400)
    ]


def _goals() -> list[dict]:
    march_targets = {
        "Calories (3/1/26 - 3/31/26)": 2000,
        "Protein (g) (3/1/26 - 3/31/26)": 140,
    }
    invalid_targets = {
        None: 1,
        "Notes": 2,
        "Calories (2/30/26 - present)": 3,
        "Calories (3/1/26 - 13/1/26)": 4,
    }
    return [
        goals(
            march_targets
            | {"Calories": 1900, "Maintenance Calories": 2400}
            | invalid_targets
        ),
        goals({"Calories (03/01/26 - 4/10/26)": "#REF!", "Fat (g)": 60}),
        goals({"Calories (1/1/26 - present)": 1500}, synced_at=SYNC_TIMES[0]),
        goals(
            march_targets
            | {"Calories (2/1/26 - present)": 2100, "Calories (5/1/26 - 5/9/26)": 1},
            athlete_id=2,
        ),
        goals(
            {"Calories (4/2/26 - 4/1/26)": 1700, "Calories": 1600},
            "Run Only",
            athlete_id=2,
        ),
        goals(march_targets, "Lift + Run", athlete_id=2),
        goals({}, "Lift + Run", athlete_id=2, synced_at=LATER_SYNCED_AT),
        goals({"Calories": 2000}, athlete_id=6),
        goals(march_targets, None),
        goals(march_targets, "rest", athlete_id=7),
    ]


def _settings() -> list[dict]:
    return [
        {
            "athlete_id": 1,
            "hr_max": 185,
            "range_preset": "custom",
            "range_from": day(4),
            "week_starts_on": "sunday",
        },
        {
            "athlete_id": 2,
            "hr_max": 0,
            "range_preset": "14",
            "distance_unit": "mi",
            "freshness_warn_days": 0,
        },
        {
            "athlete_id": 3,
            "range_preset": "custom",
            "range_from": day(50),
            "range_to": day(10),
        },
        {"athlete_id": 4, "range_preset": "07", "distance_unit": "MI"},
    ]


def _workbooks() -> list[dict]:
    timestamps = [
        datetime(2026, 3, 8),
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 8, 0, 0, 0, 500),
    ]
    return [
        *tab(
            11,
            "Laps",
            ["a", None, "", 7, "a"],
            [1e10, "x"],
            [None, "helper"],
            [],
            [" "],
            [-1e-5, 1, 2, 12345678.5],
        ),
        *tab(11, "Dailies", ["Date", "b", "c"], timestamps, timestamps),
        *tab(11, "Streams", [None, ""], [1, 2]),
        *tab(12, "Laps", ["no headings"], [1], first_row=2),
        *tab(12, "laps", ["a"], [1]),
    ]


def _build_logs() -> list[dict]:
    results = [
        {"unique_id": "test.club", "status": "warn", "failures": None},
        {
            "unique_id": "unit_test.club.warn_sync_fresh.1",
            "status": "warn",
            "failures": 2,
        },
        {"unique_id": "test.club.a", "status": "error"},
        {"unique_id": "test", "status": "skipped"},
        {"unique_id": "tests.club.b", "status": "pass"},
        {"status": "pass"},
        None,
    ]
    valid_body = json.dumps({"results": results}, indent=1)
    invalid_bodies = [
        None,
        "",
        valid_body[:-3],
        valid_body + " x",
        f"[{valid_body}]",
        '{"results": {}}',
        '{"results": null}',
        "{'results': []}",
    ]
    bodies = [
        (1, valid_body),
        *((1, body) for body in invalid_bodies),
        (2, valid_body),
        (2, '{"results": []}'),
        (3, None),
        (99, valid_body),
    ]
    return [
        {
            "build_id": build_id,
            "athlete_id": athlete_id,
            "finished_at": SYNCED_AT,
            "body": body,
        }
        for build_id, (athlete_id, body) in enumerate(bodies)
    ]


def write_tables_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy a directory of raw tables, appending the edge-case rows to each table."""
    rng = random.Random(7)
    edge_cases_by_table = {
        "run_laps": _laps(rng),
        "km_splits": _splits(rng, "km"),
        "mile_splits": _splits(rng, "mile"),
        "sensor_samples": _samples(rng),
        "nutrition_dailies": _dailies(rng),
        "nutrition_goals": _goals(),
        "run_overrides": [
            *[save(1, 1, "normal", "3 x 800")] * 2,
            save(2, 2, "normal"),
            save(3, 2, None, at=LATER_SYNCED_AT),
            save(4, 3, "Workout"),
            save(5, 3, "workout", "ladder"),
            save(6, 7, "workout", "2 x 400"),
            save(7, 997, "normal", "4x1k"),
        ],
        "athlete_settings": _settings(),
        "workbook_rows": _workbooks(),
        "build_logs": _build_logs(),
    }
    for table, records in edge_cases_by_table.items():
        source_table = pq.read_table(source_dir / f"{table}.parquet")
        combined_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(records, source_table.schema)]
        )
        pq.write_table(combined_table, target_dir / f"{table}.parquet")
