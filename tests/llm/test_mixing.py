import random
from collections import Counter

import numpy as np
import pytest

from stridelake.llm import mixing, queries
from stridelake.llm.mixing import (
    assign_cyclic_weights,
    pivotal_sample,
    mix_sources,
    plan_mix,
)
from tests.llm.brute_force import words
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents
from tests.sheets import frame


def assert_near_targets(plan) -> None:
    source_stats = (
        plan.groupBy("source", "target").agg({"taken": "sum", "size": "max"}).collect()
    )
    assert all(
        abs(row["sum(taken)"] - row.target) <= row["max(size)"] / 2 + 1e-6
        for row in source_stats
    )
    assert plan.filter(
        "abs(copies - try_divide(target, source_size)) >= 1 AND size > 0"
    ).isEmpty()


def test_pivotal_sample_preserves_weighted_total_and_inclusion_probabilities():
    probabilities = [0.3, 0, 0.9, 0.5, 1, 0.25]
    sizes = [100, 5, 7, 40, 3, 1]
    rng = np.random.default_rng(0)
    samples = np.array(
        [pivotal_sample(probabilities, sizes, rng.random(6)) for _ in range(20_000)]
    )
    assert samples @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert (samples % 1 > 0).sum(axis=1).max() == 1
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.012)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", source) for source in (None, "a", "Z", "😀", "￮", "", "a")]
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "": 5,
        "Z": 2,
        "a": 1,
        "￮": 5,
        "😀": 2,
        None: 1,
    }


def test_redistributes_excess_from_capped_sources(spark):
    # Of 615 words, source a would get 384 but is capped at 20; of the remainder, b would get 397 but is capped at 200.
    docs = documents(
        spark,
        [
            (1, "w " * 10, "a"),
            (2, "w " * 100, "b"),
            (3, "w " * 300, "c"),
            (4, None, None),
        ],
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5)
    assert dict(plan.select("source", "target").collect()) == {
        "a": 20,
        "b": 200,
        "c": 395,
        None: 0,
    }


def test_caps_unreachable_volume_and_skips_unweighted_source(spark):
    docs = documents(spark, [(1, "w w", "a"), (2, "w w w", "b")])
    plan = plan_mix(
        docs,
        frame(spark, [("a", 1.0), ("x", 9.0)], "source string, weight double"),
        volume=9,
    )
    assert set(bag(plan, "source", "target", "taken")) == {("a", 4, 4), ("b", 0, 0)}


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "LEAF_DOCUMENTS", 16)
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(2)
    rows = [
        (n, "w " * rng.randrange(60), rng.choice(["a", "b", "hot", "hot", None]))
        for n in range(1500)
    ]
    input_dfs = documents(spark, rows, partitions=2), documents(
        spark, rows[::-1], partitions=7
    )
    first_plan, second_plan = (
        plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), volume=1.2)
        for docs in input_dfs
    )
    assert bag(first_plan) == bag(second_plan)
    assert_near_targets(first_plan)


def test_mixed_output_matches_plan_for_edge_case_rows(spark):
    docs = documents(
        spark,
        [(*row, [None, "a", "b"][len(row[1] or "") % 3]) for row in EDGE_CASE_ROWS],
    )
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights, 1.5)
    mixed_df = mix_sources(docs, weights, 1.5)
    assert bag(plan, "doc_id", "size") == Counter(
        (doc_id, len(words(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert mixed_df.dtypes == docs.dtypes
    planned_copies = Counter(
        (row.doc_id, row.size) for row in plan.collect() for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(words(row.text))) for row in mixed_df.collect())
        == planned_copies
    )


@pytest.mark.parametrize("volume", [0.4, 1.5])
def test_source_with_heavily_duplicated_row_meets_target(spark, volume):
    rows = [
        *[(None, "w " * 10, None)] * 2500,
        *((i, "w " * (i % 7), None) for i in range(300)),
    ]
    docs = documents(spark, rows)
    weights = frame(spark, [(None, 1.0)], "source string, weight double")
    plan = plan_mix(docs, weights, volume)
    assert bag(plan, "doc_id") == bag(docs, "doc_id")
    assert_near_targets(plan)
    planned_copies = Counter(
        (row.doc_id,) for row in plan.collect() for _ in range(row.copies)
    )
    assert bag(mix_sources(docs, weights, volume), "doc_id") == planned_copies


def test_query_targets_sum_to_150_percent_of_corpus_size(spark, tables):
    plan = queries.source_mix(spark, tables)
    sizes, targets = zip(
        *(row[1:] for row in bag(plan, "source", "source_size", "target"))
    )
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert_near_targets(plan)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).collect() == []
