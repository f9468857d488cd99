import random
from collections import Counter
from itertools import accumulate

import pytest

from stridelake.llm import queries, set_blocks
from stridelake.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from stridelake.llm.shingles import SimilarityConfig
from tests.llm.brute_force import near_copies
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, edited, prose
from tests.sessions import recorded_stages


def test_matches_brute_force_on_chains_dense_clusters_and_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(set_blocks, "BLOCK_SETS", 16)
    monkeypatch.setattr(set_blocks, "CROWD_BLOCKS", 2)
    edit_chain = accumulate(range(40), edited, initial=prose("chain", 80))
    dense_cluster = [edited(prose("crowd", 150), i % 130, i % 4) for i in range(200)]
    boilerplate = [f"{prose(i, 2 + i % 30)} {prose('licence', 70)}" for i in range(120)]
    # Subsets of 40 and 39 out of 50 shingles: Jaccard similarity exactly at the threshold and just below it.
    boundary_cases = [
        prose("on", 44),
        prose("on", 54),
        prose("below", 43),
        prose("below", 54),
    ]
    texts = [
        *edit_chain,
        *dense_cluster,
        *boilerplate,
        *boundary_cases,
        edited(prose("very long", 60_000), 0, 900),
    ]
    random.Random(0).shuffle(texts)
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    docs = documents(spark, rows, partitions=5)
    expected = near_copies(rows)
    assert bag(find_near_duplicates(docs)) == Counter(expected)
    assert bag(find_near_duplicates(docs, count_links=False)) == Counter(
        row[:3] for row in expected
    )


def test_dense_cluster_avoids_all_pairs_block_shuffle(spark, monkeypatch):
    monkeypatch.setattr(set_blocks, "BLOCK_SETS", 8)
    docs = documents(spark, [(i, f"{prose('form', 40)} {i}") for i in range(4000)])
    with recorded_stages(spark) as stages:
        assert bag(find_near_duplicates(docs, count_links=False), "component_id") == {
            (0,): 4000
        }
    # An all-pairs comparison of the 500 blocks would produce 124,750 pairs.
    assert max(stage.shuffleWriteRecords() for stage in stages) < 20_000


@pytest.mark.parametrize(("width", "threshold"), [(1, "0.5"), (2, "0.7"), (3, "1")])
def test_custom_width_and_threshold_match_brute_force_on_small_vocabulary(
    spark, width, threshold
):
    rng = random.Random(width)
    rows = [
        (
            n,
            " ".join(
                rng.choices("abcdefghijkl"[: 12 // width**2 + 1], k=rng.randrange(14))
            ),
        )
        for n in range(250)
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(width, float(threshold))
    )
    assert bag(result_df) == Counter(near_copies(rows, width, threshold))


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = prose(1)
    rows = [
        (5, text),
        (3, edited(text, 1)),
        (3, edited(text, 1)),
        (None, text),
        (6, prose(2)),
        (7, None),
        (8, None),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert bag(deduped_df, "doc_id", "text") == Counter([rows[1], *rows[4:]])


def test_query_matches_brute_force_on_generated_documents(spark, data_root, generated):
    expected = near_copies(generated)
    assert any(n_links for *_, n_links in expected)
    assert bag(queries.near_copies(spark, str(data_root / "sf0.001"))) == Counter(
        row[:3] for row in expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_near_duplicates(spark, rows):
    result_df = find_near_duplicates(documents(spark, rows))
    assert bag(result_df) == Counter((doc_id, 0, doc_id, 0) for doc_id, _ in rows)
