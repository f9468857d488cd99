"""Pack documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining chunk and is filled with the multiset of remaining lengths that
comes closest to its capacity (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002). The plan
is built from the length histogram, which has at most `capacity` entries regardless of corpus size. Each chunk is
then assigned a slot by its rank among chunks of the same length. Documents that fit in a sequence are not split,
unless the planner finds no combination of their lengths that fills the sequences.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.sql import named, quoted
from stridelake.llm.batches import (
    Columns,
    map_batches,
    lengths_to_offsets,
    pack_ragged,
    ranges,
    unpack_ragged,
)
from stridelake.llm.documents import DOC_ID, TEXT
from stridelake.llm.steps import store
from stridelake.llm.tokenization import (
    TOKEN_ID_DTYPE,
    EncodedBatch,
    Vocabulary,
    map_encoded,
)
from stridelake.operators.ordered import BlockOrder, with_row_number
from stridelake.sources.scratch import ScratchSpace

CAPACITY = 4096
MAX_PADDING = 0.005

# Maps each chunk length that should be split to the lengths of its parts.
Cuts = Mapping[int, Sequence[int]]


class PackingPattern(NamedTuple):
    """A sequence layout: the chunk count per length (`pieces`) and the number of sequences using it (`windows`)."""

    pieces: dict[int, int]
    windows: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize and chunk `docs`, then assign each chunk to a training sequence.

    Edge cases and empty input are handled as in `chunk_documents` and `assign_sequences`.

    Total padding stays below `max_padding` times the total token count, plus one sequence. If unsplit documents
    would exceed that (e.g. when most are just over half a sequence long), the corpus is tokenized again with those
    lengths split.
    """

    def build_chunks(splits: Cuts | None) -> DataFrame:
        chunks = chunk_documents(docs, vocabulary, capacity, splits)
        return chunks.select("doc_id", "start", "length", "ids", "doc_tokens")

    if max_padding < 0:
        raise ValueError(f"max_padding must not be negative, got {max_padding}")
    with ExitStack() as cleanup:
        unsplit_chunks = store(
            build_chunks(None), cleanup.enter_context(ScratchSpace(docs.sparkSession))
        )
        splits, patterns = plan_cuts(
            _compute_length_histogram(unsplit_chunks, capacity), capacity, max_padding
        )
        if not splits:
            cleanup.pop_all()
            return _place(unsplit_chunks, patterns)
    return _place(store(build_chunks(splits)), patterns)


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    splits: Cuts | None = None,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into chunks: doc_id, start, length, doc_tokens and packed uint32 `ids`.

    Each document yields full-capacity chunks plus a remainder, which is split further only if its length is in
    `splits`. A null or empty text yields only the EOS token. Every row is treated as a separate document, even if
    its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")

    def get_chunk_lengths(n_tokens: int) -> list[int]:
        n_full, remainder = divmod(n_tokens, capacity)
        return [capacity] * n_full + list(
            (splits or {}).get(remainder, [remainder] if remainder else [])
        )

    def chunk_batches(encoded: Iterator[EncodedBatch]) -> Iterator[Columns]:
        for batch, ids, offsets in encoded:
            doc_tokens = np.diff(offsets)
            lengths_per_doc = list(map(get_chunk_lengths, doc_tokens.tolist()))
            row_indices = np.repeat(
                np.arange(len(batch)), list(map(len, lengths_per_doc))
            )
            lengths = np.fromiter(chain.from_iterable(lengths_per_doc), np.int64)
            chunk_offsets = lengths_to_offsets(lengths)
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": chunk_offsets[:-1] - offsets[row_indices],
                "length": lengths,
                "doc_tokens": doc_tokens[row_indices],
                "ids": pack_ragged(ids, chunk_offsets),
            }

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_encoded(
        docs.select(*named(doc_id=DOC_ID, text=TEXT)), vocabulary, chunk_batches, schema
    )


def assign_sequences(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset` based on its `length`, which must be from 1 to `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Other columns pass through, and the
    layout depends only on the rows, not on their partitioning. Empty input returns no rows.
    """
    chunks = store(chunks.drop("sequence_id", "offset"))
    return _place(
        chunks, plan_windows(_compute_length_histogram(chunks, capacity), capacity)
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence: sequence_id, doc_ids, piece_lengths, n_tokens and `input_ids`.

    Each sequence is padded to `capacity` unless its length is a power of two, which is already a valid batch shape.
    """

    def assemble_batch(batch: pa.RecordBatch) -> Columns:
        ids, chunk_offsets = unpack_ragged(batch["ids"].flatten(), TOKEN_ID_DTYPE)
        n_tokens = np.diff(
            chunk_offsets[lengths_to_offsets(batch["ids"].value_lengths())]
        )
        offsets = lengths_to_offsets(
            np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
        )
        padded = np.full(offsets[-1], pad_id, np.int32)
        padded[ranges(offsets[:-1], n_tokens)] = ids
        passthrough = {
            name: batch[name] for name in ("sequence_id", "doc_ids", "piece_lengths")
        }
        return passthrough | {
            "n_tokens": n_tokens,
            "input_ids": pa.ListArray.from_arrays(offsets, padded),
        }

    sorted_chunks = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    grouped = (
        assigned_chunks.groupBy("sequence_id")
        .agg(*named(pieces=sorted_chunks))
        .select(
            "sequence_id",
            *named(
                doc_ids="pieces.doc_id", piece_lengths="pieces.length", ids="pieces.ids"
            ),
        )
    )
    schema_fields = "doc_ids array<bigint>, piece_lengths array<bigint>, n_tokens bigint, input_ids array<int>"
    return map_batches(grouped, assemble_batch, f"sequence_id bigint, {schema_fields}")


def plan_cuts(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[Cuts, list[PackingPattern]]:
    """Return the chunk splits that bring padding under budget, and the resulting packing patterns.

    The budget is `max_padding` times the total token count, plus one sequence. Each iteration splits the longest
    chunk in each of the patterns with the most padding. The first part is the largest `capacity // k` shorter than
    the chunk: such parts fill sequences together, and the remainders fill other gaps.
    """

    def count_padding(pattern: PackingPattern) -> int:
        return (capacity - _count_tokens(pattern.pieces)) * pattern.windows

    padding_budget = capacity + max_padding * _count_tokens(histogram)
    splits = {length: [length] for length in histogram}
    while True:
        patterns = plan_windows(
            _total((Counter(splits[length]), n) for length, n in histogram.items()),
            capacity,
        )
        total_padding, new_splits = sum(map(count_padding, patterns)), {}
        for pattern in sorted(patterns, key=count_padding, reverse=True):
            if total_padding < padding_budget:
                break
            longest = max(pattern.pieces)
            split_length = capacity // (capacity // longest + 1)
            new_splits[longest] = [split_length, longest - split_length]
            total_padding -= count_padding(pattern)
        if not new_splits:
            return {
                length: parts for length, parts in splits.items() if len(parts) > 1
            }, patterns
        splits = {
            length: [n for part in parts for n in new_splits.get(part, [part])]
            for length, parts in splits.items()
        }


def plan_windows(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build packing patterns that exactly cover a length histogram, repeating each while enough chunks remain."""
    remaining = dict(histogram)
    lengths = sorted(remaining)
    patterns = []
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        chunk_counts = solve_subset_sum(
            lengths, remaining, capacity - longest
        ) + Counter([longest])
        remaining[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in chunk_counts.items()
        )
        for length, count in chunk_counts.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                lengths.remove(length)
        patterns.append(PackingPattern(dict(chunk_counts), n_sequences))
    return patterns


def solve_subset_sum(
    lengths: Sequence[int], available: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the multiset of `lengths` with the largest sum not exceeding `capacity`. `lengths` must be ascending.

    Uses bitset dynamic programming: bit s of `sums` is set if a subset of the chunks tried so far sums to s. Long
    chunks are tried first to save short ones for later gaps. Copies of a length are added in groups of 1, 2, 4 and
    so on (binary splitting).
    """
    sums, capacity_mask = 1, (2 << capacity) - 1
    history: list[tuple[int, int, int]] = []
    for i in reversed(range(bisect_right(lengths, capacity))):
        length, group_size = lengths[i], 1
        copies = min(available[length], capacity // length)
        while copies:
            group_size = min(group_size, copies)
            history.append((sums, length, group_size))
            sums |= sums << length * group_size & capacity_mask
            copies -= group_size
            group_size *= 2
        if sums >> capacity:
            break

    selected: Counter[int] = Counter()
    remaining_sum = sums.bit_length() - 1
    for prev_sums, length, group_size in reversed(history):
        if not prev_sums >> remaining_sum & 1:
            selected[length] += group_size
            remaining_sum -= length * group_size
    return selected


def _compute_length_histogram(chunks: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"
    histogram = dict(chunks.groupBy(F.expr(valid_length)).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length between 1 and {capacity}"
        )
    return histogram


def _total(multisets: Iterable[tuple[Mapping[int, int], int]]) -> Counter[int]:
    """Sum multisets of lengths, scaling each by its multiplier."""
    total: Counter[int] = Counter()
    for multiset, multiplier in multisets:
        total.update({length: count * multiplier for length, count in multiset.items()})
    return total


def _count_tokens(multiset: Mapping[int, int]) -> int:
    return sum(length * count for length, count in multiset.items())


def _place(chunks: DataFrame, patterns: Sequence[PackingPattern]) -> DataFrame:
    """Assign materialized chunks to sequences using `patterns`, which must exactly cover their lengths."""
    # Rank the chunks of each length by hash, using about sqrt(n) blocks of sqrt(n) chunks.
    histogram = _total((pattern.pieces, pattern.windows) for pattern in patterns)
    block_bits = 63 - max(histogram.values(), default=0).bit_length() // 2
    row_hash = f"xxhash64({', '.join(map(quoted, chunks.columns))})"
    hashed = chunks.select("length", *named(piece="struct(*)", draw=row_hash))
    ranked = with_row_number(
        hashed, ["length"], BlockOrder(("draw",), block_bits), "rank", start=0
    )

    # Safe to broadcast: every pattern at least halves the remaining count of some length, so there are at most
    # capacity * log2(chunks) patterns.
    slots = F.broadcast(
        chunks.sparkSession.createDataFrame(_build_slot_table(patterns))
    )
    return (
        ranked.join(slots, "length")
        .filter("rank >= first_rank AND rank < first_rank + per_window * windows")
        .select(
            "piece.*",
            *named(
                sequence_id="first_sequence + (rank - first_rank) % windows",
                offset="first_offset + (rank - first_rank) DIV windows * length",
            ),
        )
    )


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, mapping a range of chunk ranks to its first sequence and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for chunk_counts, n_sequences in patterns:
        offset = 0
        for length, count in sorted(chunk_counts.items(), reverse=True):
            rows.append(
                (length, next_rank[length], count, n_sequences, sequence_id, offset)
            )
            next_rank[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences
    column_names = [
        "length",
        "first_rank",
        "per_window",
        "windows",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
