import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stridelake.llm import batches, queries, suffix_dedup
from stridelake.llm.anchors import find_anchor_runs
from stridelake.llm.batches import lengths_to_offsets
from stridelake.llm.suffix_dedup import (
    compute_bucket_pointers,
    remove_repeated_passages,
)
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, edited, prose

SMALL_ALPHABET_BYTES = st.text("ab", max_size=90).map(str.encode)


def assert_equals_brute_force(spark, rows, length):
    actual = remove_repeated_passages(documents(spark, rows), length).collect()
    expected = remove_repeated_spans([text for _, text in rows], length)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), row.kept) for row in actual
    ) == Counter((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


@given(SMALL_ALPHABET_BYTES, st.integers(1, 40))
def test_bucket_pointers_match_sorted_suffix_ranks(data, depth):
    prefixes = [data[start : start + depth] for start in range(len(data))]
    expected = [sorted(prefixes).index(prefix) + 1 for prefix in prefixes]
    assert (
        compute_bucket_pointers(np.frombuffer(data, np.uint8), depth).tolist()
        == expected
    )


@given(
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=4),
    st.integers(1, 20),
    st.data(),
)
def test_duplicate_windows_share_a_repeated_anchor(texts, length, data):
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs = find_anchor_runs(buffer, offsets, length, data.draw(st.integers(1, length)))
    covered = [
        (row, start, anchor)
        for row, first, stop, anchor in zip(*runs)
        for start in range(first, stop)
    ]
    all_windows = [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - length + 1)
    ]
    assert [(row, start) for row, start, _ in covered] == all_windows
    assert (runs.stop - runs.first < 2 * length).all()

    window_counts = Counter(
        (texts[row][start : start + length], anchor) for row, start, anchor in covered
    )
    assert len(window_counts) == len({window for window, _ in window_counts})
    assert all(
        (runs.anchor == anchor).sum() > 1
        for (_, anchor), count in window_counts.items()
        if count > 1
    )


def test_handles_edge_case_rows_and_window_boundaries(spark):
    passage = prose("passage", 200).encode("ascii", "ignore").decode()
    texts = [
        f"1{passage[:400]}1",
        f"2{passage[:400]}2",
        f"3{passage[500:899]}3",
        f"4{passage[500:899]}4",
    ]
    # A duplicate window split across two documents, and a duplicate that starts inside a multi-byte character.
    texts += [passage[:200], passage[200:400], f"é{passage[::-1]}", f"©{passage[::-1]}"]
    assert_equals_brute_force(spark, [*EDGE_CASE_ROWS, *enumerate(texts, 100)], 400)


def test_splitting_skewed_anchors_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD_BYTES", 6000)
    monkeypatch.setattr(suffix_dedup, "SORT_BYTES", 3000)
    monkeypatch.setattr(batches, "SLICE_BYTES", 10_000)
    near_duplicates = [edited(prose("crowd", 160), i % 50, i % 3) for i in range(90)]
    texts_with_quote = [
        f"{prose(i, 70)} {prose('quote', 45 + i % 20)} {prose(-i, 70)}"
        for i in range(60)
    ]
    assert_equals_brute_force(
        spark,
        list(enumerate([*near_duplicates, *texts_with_quote, "ab" * 9000, "c" * 9000])),
        400,
    )


@pytest.mark.parametrize("length", [1, 13])
def test_short_windows_match_brute_force_on_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab\0", [9, 9, 1], k=rng.randrange(80))))
        for doc_id in range(60)
    ]
    assert_equals_brute_force(spark, [*rows, (60, "xyz")], length)


def test_query_matches_brute_force_on_generated_documents(spark, data_root, generated):
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in zip(
            generated, remove_repeated_spans([text for _, text in generated], 400)
        )
    )
    assert bag(queries.repeated_passages(spark, str(data_root / "sf0.001"))) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
