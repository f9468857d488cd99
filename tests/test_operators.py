"""Compare generic operators with brute-force implementations on random data with one hot key."""

import random
import statistics
from itertools import combinations

import pytest

from stridelake.operators import checks
from stridelake.operators.arrays import apply_per_series
from stridelake.operators.dedupe import first_per_step, find_duplicate_steps
from stridelake.operators.history import overlapping_windows
from stridelake.operators.linkage import connected_components, group_by_ratio
from stridelake.operators.medians import grouped_median, with_trailing_median
from stridelake.operators.ordered import (
    BlockOrder,
    with_row_number,
    with_prefix_aggregate,
)
from stridelake.operators.timeseries import (
    asof_interpolate,
    with_ewma,
    sessionize,
    time_weighted_avg,
)
from tests.sheets import day, frame, rows


@pytest.fixture(scope="module")
def readings():
    """Return (key, id, day, value) rows skewed to key 0, with duplicate, null and extreme values."""
    rng = random.Random(3)

    def generate_value():
        return rng.choice(
            [
                None,
                0.0,
                3.0,
                3.0,
                -1e-12,
                1e300,
                rng.gauss(3, 0.3),
                rng.gauss(3, 0.3),
                rng.gauss(0, 50),
            ]
        )

    records = [
        (rng.choice([0, 0, 0, 0, 1, 2]), n, day(rng.randrange(150)), generate_value())
        for n in range(-300, 300)
    ]
    return [
        *records,
        (3, 900, day(0), None),
        (4, 901, day(0), 1.0),
        (4, 902, day(0), 2.0),
    ]


@pytest.fixture(scope="module")
def readings_frame(spark, readings):
    return frame(spark, readings, "key int, id bigint, day date, value double")


@pytest.mark.parametrize("max_rows", [200, 10_000], ids=["by histogram", "in one task"])
def test_grouped_median(readings, readings_frame, max_rows):
    groups = {
        key: [v for k, _, _, v in readings if k == key and v is not None]
        for key in range(5)
    }
    expected = [
        (key, len(group), pytest.approx(statistics.median(group)))
        for key, group in groups.items()
        if group
    ]
    assert rows(grouped_median(readings_frame, ["key"], "value", max_rows)) == expected


@pytest.mark.parametrize("max_rows", [200, 10_000], ids=["by histogram", "in one task"])
def test_trailing_median(readings, readings_frame, max_rows):
    expected = []
    for key, row_id, row_date, _ in readings:
        window = [
            v
            for k, _, d, v in readings
            if k == key and v is not None and 0 <= (row_date - d).days <= 10
        ]
        if window:
            expected.append(
                (row_id, len(window), pytest.approx(statistics.median(window)))
            )
    result_df = with_trailing_median(
        readings_frame, "key", "day", "value", 10, max_rows
    )
    assert rows(result_df, "id", "observations", "median") == expected


def test_blockwise_window_functions_match_brute_force(readings, readings_frame):
    order = BlockOrder(("day", "id"), block_bits=6)
    expected = []
    for key, row_id, row_date, _ in readings:
        preceding = [
            v for k, n, d, v in readings if k == key and (d, n) < (row_date, row_id)
        ]
        expected.append(
            (
                row_id,
                len(preceding) + 1,
                min((v for v in preceding if v is not None), default=None),
            )
        )
    ranked_df = with_row_number(readings_frame, ["key"], order, "place")
    assert (
        rows(
            with_prefix_aggregate(ranked_df, ["key"], order, "min", "value", "low"),
            "id",
            "place",
            "low",
        )
        == expected
    )


def test_connected_components_handles_long_chains(spark):
    edges = [(n, n + 1) for n in range(200) if n != 120] + [(500, 500), (7, 6)]
    labels = dict(
        connected_components(frame(spark, edges, "a bigint, b bigint")).collect()
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == {
        frozenset(range(121)),
        frozenset(range(121, 201)),
        frozenset([500]),
    }


def test_group_by_ratio_matches_pairwise_linkage(spark):
    rng = random.Random(5)
    points = [
        (rng.randrange(2), n, rng.randint(1000, 1170), rng.randint(300, 350))
        for n in range(400)
    ]
    points += [
        (2, 400, 1000, 300),
        (2, 401, 1010, 303),
        (2, 402, 1021, 303),
        (2, 403, 1000, 300),
    ]
    group_ids = {point[1]: point[1] for point in points}
    for a, b in combinations(points, 2):
        if a[0] == b[0] and all(
            max(a[i], b[i]) <= 1.01 * min(a[i], b[i]) for i in (2, 3)
        ):
            target_id, source_id = sorted([group_ids[a[1]], group_ids[b[1]]])
            group_ids = {
                row_id: target_id if group == source_id else group
                for row_id, group in group_ids.items()
            }
    result_df = group_by_ratio(
        frame(spark, points, "k int, id bigint, x double, y double"),
        ["k"],
        "id",
        ("x", "y"),
        1.01,
    )
    assert 20 < len(set(group_ids.values())) < 200
    assert dict(result_df.select("id", "group_id").collect()) == group_ids


def test_deduplicates_steps_and_reports_duplicates(spark):
    df = frame(
        spark,
        [(1, 0, 5), (1, 0, 4), (1, 1, 9), (1, None, 1), (2, 1, 7)],
        "series int, step int, version int",
    )
    deduped_df = first_per_step(df, ["series"], "step", ["version"])
    assert rows(deduped_df) == [(1, 0, 4, True), (1, 1, 9, False), (2, 1, 7, False)]
    assert rows(find_duplicate_steps(df, ["series"], "step")) == [(1, 0, 4), (1, 0, 5)]


def test_sessionize_splits_only_when_gap_exceeds_threshold(spark):
    events = [(1, 0, True), (1, 8, True), (1, 12, False), (1, 17, True), (2, 18, True)]
    df = frame(spark, events, "k int, t int, m boolean")
    sessions_df = sessionize(df, ["k"], "t", 8, "island", member="m")
    assert rows(sessions_df, "t", "island") == [
        (0, 1),
        (8, 1),
        (12, None),
        (17, 2),
        (18, 1),
    ]


def test_time_weighted_avg_excludes_null_intervals(spark):
    df = frame(
        spark,
        [(1, 0, 100.0), (1, 2, None), (1, 5, 160.0), (2, 0, None)],
        "k int, t int, hr double",
    )
    assert rows(time_weighted_avg(df, ["k"], "t", ["hr"])) == [(1, 120), (2, None)]


def test_asof_interpolation(spark):
    series_df = frame(spark, [(1, 0, 0), (1, 4, 20)], "k int, t double, d double")
    probes_df = frame(
        spark,
        [(1, -1), (1, 0), (1, 1), (1, 1), (1, 4), (1, 6), (2, 9)],
        "k int, t double",
    )
    result_df = asof_interpolate(probes_df, series_df, ["k"], "t", "d")
    assert [d for *_, d in rows(result_df)] == [None, 0, 5, 5, 20, 20, None]


def test_ewma_matches_recurrence(spark):
    rng = random.Random(2)
    values = [rng.choice([0, 0, rng.uniform(0, 30)]) for _ in range(300)] + [0] * 200
    expected, ewma = [], 0.0
    for value in values:
        ewma = 0.25 * value + 0.75 * ewma
        expected.append(ewma)
    df = frame(
        spark,
        [(1, t, value) for t, value in enumerate(values)],
        "k int, t int, v double",
    )
    result = rows(with_ewma(df, ["k"], "t", "v", 0.25, "mean"), "t", "mean")
    assert [mean for _, mean in result] == pytest.approx(expected, rel=1e-11, abs=0)


def test_apply_per_series_passes_complete_sorted_series(spark):
    df = spark.range(45_000).selectExpr("IF(id % 3 = 0, id % 30, 99) AS k", "-id AS t")

    def summarise_series(series):
        yield len(series["t"]), bool((series["t"][1:] > series["t"][:-1]).all())

    result = rows(
        apply_per_series(df, "k", "t", summarise_series, "n int, rises boolean")
    )
    assert result == [*((k, 1500, True) for k in range(0, 30, 3)), (99, 30_000, True)]


def test_apply_per_series_groups_rows_across_union_inputs(spark):
    large_df = (
        spark.range(400_000)
        .selectExpr("id % 40 AS k", "id AS t", "rand(1) AS noise")
        .repartition("k")
    )
    small_df = (
        spark.range(400)
        .selectExpr("id % 40 AS k")
        .distinct()
        .selectExpr("k", "-1 AS t", "0D AS noise")
    )
    result_df = apply_per_series(
        large_df.union(small_df),
        "k",
        "t",
        lambda series: [(len(series["t"]),)],
        "n int",
    )
    assert rows(result_df) == [(k, 10_001) for k in range(40)]


def test_overlap_check_allows_adjacent_windows_and_flags_open_ended_overlaps(spark):
    windows = [
        (1, day(0), day(5)),
        (1, day(5), None),
        (2, day(0), None),
        (2, day(3), day(4)),
        (2, day(8), day(9)),
    ]
    overlaps_df = overlapping_windows(
        frame(spark, windows, "k int, valid_from date, valid_to date"), ["k"]
    )
    assert rows(overlaps_df) == [(2, day(0), day(3)), (2, day(0), day(8))]


def test_generic_checks_report_violations_and_handle_nulls(spark):
    df = frame(
        spark,
        [(1, "a"), (1, "b"), (4, "c"), (None, None), (None, None)],
        "id int, kind string",
    )
    assert rows(checks.check_unique(df, "id")) == [(1, 2)]
    assert rows(checks.check_unique(df, "kind")) == []
    assert rows(checks.check_unique_combination(df, ["id", "kind"])) == [
        (None, None, 2)
    ]
    assert rows(checks.check_grain(df.distinct(), ["id"])) == [(1, 2), (None, 1)]
    assert checks.check_not_null(df, "id").count() == 2
    assert rows(checks.check_accepted_values(df, "kind", ["a", "b"])) == [(4, "c")]
    assert rows(checks.check_value_in_range(df, "id", 1, 3)) == [(4, "c")]
    assert rows(checks.check_value_in_range(df, "id", 1, 4)) == []
    assert rows(checks.check_relationships(df, df.filter("id = 1"), ["id"])) == [
        (4, "c")
    ]
