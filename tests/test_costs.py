"""How many rows the jobs read and shuffle, as Spark counts them."""

from pathlib import Path

import pytest

from stridelake import Warehouse
from stridelake.cli import available_jobs
from stridelake.incremental.nutrition import NutritionLogStore
from stridelake.incremental.runs import RunFactsStore
from stridelake.queries.marts import training_load_daily
from stridelake.sources.schemas import RAW_COLUMNS
from stridelake.streaming.days import TrainingLoadStore
from stridelake.streaming.samples import sensor_metrics_store
from tests.sessions import recorded_stages, session_settings
from tests.sheets import lap, make_run_samples, three_by_800, write_tables

# The cells of row `id` of an endless made-up history, in which ids and dates rise together.
DATE_EXPR = "string(date_add(DATE '2020-01-01', int(id DIV 200)))"
HISTORY_EXPRS = {
    "run_laps": {
        "athlete_id": "id DIV 2",
        "activity_id": "id",
        "run_date": DATE_EXPR,
        "session_distance_m": "5000",
    },
    "km_splits": {"activity_id": "id", "km": "1", "distance_m": "1000"},
    "sensor_samples": {"activity_id": "id DIV 20 * 20", "time_s": "id % 20"},
    "nutrition_dailies": {"athlete_id": "id % 200", "log_date": DATE_EXPR},
}

STORES = [
    (sensor_metrics_store, ["sensor_samples"]),
    (NutritionLogStore, ["nutrition_dailies"]),
    (TrainingLoadStore, ["run_laps"]),
    (RunFactsStore, ["run_laps", "km_splits", "sensor_samples"]),
]


def generate_history(ids, table: str):
    cells = {"athlete_id": "1", "synced_at": "'2026-06-01'"} | HISTORY_EXPRS[table]
    columns = RAW_COLUMNS[table].items()
    return ids.selectExpr(
        *(
            f"CAST({cells.get(name, 'NULL')} AS {kind}) AS {name}"
            for name, kind in columns
        )
    )


@pytest.mark.parametrize(
    ("open_store", "tables"), STORES, ids=[store.__name__ for store, _ in STORES]
)
def test_a_new_row_and_an_old_correction_cost_the_same_after_ten_times_the_history(
    spark, tmp_path, open_store, tables
):
    def rows_read(n_rows: int) -> int:
        store = open_store(spark, f"{tmp_path}/{n_rows}")
        store.apply(
            0,
            *(
                generate_history(spark.range(n_rows, numPartitions=1), table)
                for table in tables
            ),
        )
        with recorded_stages(spark) as stages:
            store.apply(
                1,
                *(
                    generate_history(spark.range(0, n_rows + 1, n_rows, 1), table)
                    for table in tables
                ),
            )
        return sum(stage.inputRecords() for stage in stages)

    scratch = Path(spark.conf.get("spark.checkpoint.dir"), "stridelake")
    before = set(scratch.glob("*"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert 0 < rows_read(200_000) < 1.5 * rows_read(20_000)
    assert set(scratch.glob("*")) == before


def test_a_week_of_a_mart_is_read_without_the_rest_of_the_year(spark, tmp_path):
    dates = ("2026-01-01", "2026-12-31")
    laps = [
        lap(run) | {"athlete_id": run // 2, "run_date": dates[run % 2]}
        for run in range(1200)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        training_load_daily(
            spark, write_tables(tmp_path, run_laps=laps), f"{tmp_path}/marts"
        )
    load = Warehouse(spark, f"{tmp_path}/marts").table("training_load_daily")
    with recorded_stages(spark) as stages:
        assert (
            len(
                load.filter(
                    "date_day BETWEEN DATE '2026-06-01' AND DATE '2026-06-07'"
                ).collect()
            )
            == 7 * 600
        )
    assert sum(stage.inputRecords() for stage in stages) < load.count() / 5


@pytest.mark.parametrize(
    "name",
    ["build_all_marts", "run_check_suite", "gated_mart_publish", "impute_heart_rate"],
)
def test_the_samples_are_shuffled_once(spark, tmp_path, name):
    samples = [
        row
        for run in range(4)
        for row in make_run_samples(run, three_by_800, step_s=1, hr=150)
    ]
    raw = write_tables(
        tmp_path,
        run_laps=list(map(lap, range(4))),
        sensor_samples=samples + samples[:5],
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_stages(spark) as stages:
        available_jobs()[name](spark, raw).write.format("noop").mode("overwrite").save()
    assert sum(stage.shuffleWriteRecords() > len(samples) / 2 for stage in stages) == 1


def test_the_runs_of_a_large_batch_stay_on_the_executors(spark, tmp_path):
    n_runs = 100_000
    store = RunFactsStore(spark, str(tmp_path))
    ids = spark.range(n_runs, numPartitions=2)
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ), recorded_stages(spark) as stages:
        store.apply(
            0,
            *(
                generate_history(ids, table)
                for table in ("run_laps", "km_splits", "sensor_samples")
            ),
        )
    assert store.read().count() == n_runs
    # All task results together are smaller than one copy of the ids.
    assert 0 < sum(stage.resultSize() for stage in stages) < 8 * n_runs
