import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stridelake.llm import queries
from stridelake.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    chunk_documents,
    pack_documents,
    assign_sequences,
    plan_cuts,
    plan_windows,
)
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, prose
from tests.sheets import frame

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=4)


def assert_gapless(chunks, capacity: int) -> int:
    """Assert that sequences are consecutively numbered, gapless and within capacity, and return their count."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, total = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and total <= capacity
    return len(sequences)


@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_matches_brute_force_optimum(histogram, capacity):
    sums = (
        np.dot(counts, list(histogram))
        for counts in product(*(range(n + 1) for n in histogram.values()))
    )
    subset = solve_subset_sum(sorted(histogram), histogram, capacity)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)
    assert subset <= Counter(histogram)


@given(HISTOGRAMS)
def test_plan_windows_uses_each_chunk_exactly_once(histogram):
    used_counts = Counter()
    for pattern, n_windows in plan_windows(histogram, 30):
        assert sum(Counter(pattern).elements()) <= 30
        used_counts.update(
            {length: count * n_windows for length, count in pattern.items()}
        )
    assert used_counts == histogram


def test_plan_windows_uses_fewer_windows_than_greedy_packing():
    assert (
        sum(
            n_windows
            for _, n_windows in plan_windows({3: 2 * 10**12, 2: 4 * 10**12}, 7)
        )
        == 2 * 10**12
    )


@given(HISTOGRAMS, st.sampled_from([1, 1000]), st.sampled_from([0, 0.05]))
def test_plan_cuts_preserves_tokens_and_bounds_padding(
    base_histogram, scale, max_padding
):
    histogram = {length: count * scale for length, count in base_histogram.items()}
    splits, patterns = plan_cuts(histogram, 30, max_padding)
    assert all(
        sum(parts) == length and min(parts) > 0 for length, parts in splits.items()
    )
    n_tokens = sum(length * count for length, count in histogram.items())
    assert (
        sum(
            sum(Counter(pattern).elements()) * n_windows
            for pattern, n_windows in patterns
        )
        == n_tokens
    )
    assert (
        30 * sum(n_windows for _, n_windows in patterns)
        < (1 + max_padding) * n_tokens + 30
    )


def test_plan_cuts_splits_only_lengths_that_cause_padding():
    exact_fit_histogram = {3000: 10**9, 1096: 10**9, 4096: 7}
    assert plan_cuts(exact_fit_histogram, 4096, 0.005)[0] == {}
    assert plan_cuts(exact_fit_histogram | {2100: 10**9}, 4096, 0.005)[0] == {
        2100: [2048, 52]
    }


def test_duplicates_just_over_half_capacity_pack_within_padding_limit(
    spark, vocabulary, token_ids
):
    rows = [
        *((i, prose("copy", 40)) for i in range(200)),
        (None, None),
        (200, prose("long", 500)),
    ]
    ids = {doc_id: token_ids(text) for doc_id, text in rows}
    capacity = 2 * len(ids[0]) - 9
    n_tokens = sum(map(len, ids.values()))
    chunks = pack_documents(documents(spark, rows), vocabulary, capacity).collect()
    assert assert_gapless(chunks, capacity) < 1.005 * n_tokens / capacity + 1

    reassembled = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(
            reassembled[chunk.doc_id]
        ) and chunk.doc_tokens == len(ids[chunk.doc_id])
        reassembled[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert reassembled == ids


def test_sequences_preserve_tokens_of_edge_case_rows(spark, vocabulary, token_ids):
    assigned_df = assign_sequences(
        chunk_documents(documents(spark, EDGE_CASE_ROWS), vocabulary, 300), 300
    )
    chunks = assigned_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assigned_df, 300, pad_id=7).collect()
    }
    assert assert_gapless(chunks, 300) == len(sequences)

    expected = Counter()
    for doc_id, ids in ((doc_id, token_ids(text)) for doc_id, text in EDGE_CASE_ROWS):
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 300])
            for start in range(0, len(ids), 300)
        )
    assert expected == Counter(
        (
            c.doc_id,
            c.start,
            c.doc_tokens,
            *sequences[c.sequence_id].input_ids[c.offset : c.offset + c.length],
        )
        for c in chunks
    )
    assert all(set(row.input_ids[row.n_tokens :]) <= {7} for row in sequences.values())


def test_sequence_is_padded_unless_length_is_power_of_two(spark, vocabulary):
    assigned_df = assign_sequences(
        chunk_documents(
            documents(spark, [(1, "a " * 7), (2, "a " * 8)]), vocabulary, 12
        ),
        12,
    )
    assert {
        row.n_tokens: len(row.input_ids)
        for row in assemble_sequences(assigned_df, 12).collect()
    } == {8: 8, 9: 12}


def test_layout_is_independent_of_partitioning(spark):
    chunks_df = frame(
        spark,
        [(n, 40 if n % 3 else n % 97 + 1) for n in range(3000)],
        "doc_id bigint, length bigint",
    )
    assigned_df = assign_sequences(chunks_df.repartition(2), 100)
    assert bag(assigned_df) == bag(assign_sequences(chunks_df.repartition(9), 100))
    assert_gapless(assigned_df.collect(), 100)
    with pytest.raises(ValueError, match="between 1 and 50"):
        assign_sequences(chunks_df, 50)


def test_query_uses_at_most_one_extra_sequence(spark, data_root, generated, token_ids):
    chunks = queries.packed_pieces(spark, str(data_root / "sf0.001")).collect()
    ids = {doc_id: np.array(token_ids(text), "<u4") for doc_id, text in generated}
    assert all(
        zlib.crc32(ids[c.doc_id][c.start : c.start + c.length]) == c.ids_crc32
        for c in chunks
    )
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    assert assert_gapless(chunks, 4096) <= sum(map(len, ids.values())) // 4096 + 2


def test_layout_matches_assembled_sequences(spark, vocabulary):
    docs = documents(spark, [(i, prose(i, 40)) for i in range(200)])
    sequences = assemble_sequences(pack_documents(docs, vocabulary)).collect()
    ids = {row.sequence_id: np.array(row.input_ids, "<u4") for row in sequences}
    chunks = queries.packing_layout(docs).collect()
    assert {chunk.doc_id for chunk in chunks} == set(range(200))
    assert all(
        zlib.crc32(ids[c.sequence_id][c.offset : c.offset + c.length]) == c.ids_crc32
        for c in chunks
    )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        assemble_sequences(
            assign_sequences(chunk_documents(documents(spark, []), vocabulary))
        ).collect()
        == []
    )
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
