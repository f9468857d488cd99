"""Tests for physical plan structure, which determines how the jobs behave on a large cluster."""

import re

import pytest

from stridelake import Logbook
from stridelake.models.staging import stage_samples, stage_samples_for_checks
from stridelake.operators.skew import broadcast_if_small, join_aggregate
from stridelake.plans.logbook import MARTS
from stridelake.serving.feeds import run_feed
from tests.sessions import session_settings


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


@pytest.fixture
def book(spark, odd_tables):
    return Logbook.open(spark, odd_tables)


def test_marts_avoid_python_udfs_cross_joins_broadcasts_and_single_partitions(
    book, plan
):
    for mart in MARTS:
        assert not re.search(
            "Python|Pandas|InArrow|Cartesian|Broadcast|SinglePartition",
            plan(book.model(mart)),
        ), mart


@pytest.mark.parametrize("model", ["efforts", "sensor_metrics"])
def test_per_run_models_scan_and_shuffle_samples_once(book, plan, model):
    physical_plan = plan(book.model(model))
    assert (
        physical_plan.count("FileScan"),
        physical_plan.count("Exchange"),
        physical_plan.count("Join"),
    ) == (1, 1, 0)


def test_staging_sorts_samples_once(book, plan):
    assert (
        plan(stage_samples_for_checks(book.raw["sensor_samples"])).count("Sort ") == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(book, plan):
    physical_plan = plan(book.sensor_metrics, "formatted")
    assert "PushedFilters: [IsNotNull(activity_id)]" in physical_plan
    assert not re.search("activity_name|cadence|watts", physical_plan)


def test_laps_are_partially_deduplicated_before_shuffle(book, plan):
    assert re.search(
        r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan(book.activities)
    )


def test_oversized_run_is_deduplicated_and_partitioned_by_second(book, plan):
    physical_plan = plan(stage_samples(book.raw["sensor_samples"], max_run_rows=10))
    assert physical_plan.count("Exchange") == 1
    assert re.search(
        r"hashpartitioning\(activity_id#\d+L, elapsed_s[^\n]*\n[^\n]*WindowGroupLimit",
        physical_plan,
    )


def test_samples_are_filtered_by_run_before_staging(book, plan):
    physical_plan = plan(book.samples_of(book.raw["run_overrides"]))
    assert (
        physical_plan.index("Window")
        < physical_plan.index("try_cast")
        < physical_plan.index("LeftSemi")
    )


def test_run_numbering_avoids_single_window_per_athlete(book, plan):
    physical_plan = plan(run_feed(book.run_facts, book.activities))
    assert not re.search(
        r"windowspecdefinition\(athlete_id#\d+L, run_date#\d+ ASC NULLS FIRST, activity_id",
        physical_plan,
    )


def test_broadcast_is_skipped_above_row_limit(spark, plan):
    for max_rows, is_broadcast in ((10, True), (9, False)):
        joined_df = spark.range(99).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in plan(joined_df)) == is_broadcast


def test_join_aggregate_splits_skewed_partition(spark, plan):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, small_partition_conf):
        df = spark.range(20_000, numPartitions=4).selectExpr(
            "IF(id % 10 > 0, 0, id) AS key", "id"
        )
        joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in plan(joined_df)
