"""Exact substring deduplication using suffix arrays built by bucket-pointer refinement.

A suffix array of the whole corpus would be eight times its size, so suffixes are first partitioned by anchor (see
`anchors`), which colocates identical windows. A window whose anchor occurs only once in the corpus is unique, which
filters out most text. The remaining windows are shuffled by anchor as short segments, and each task sorts their
suffixes up to the window length (Schürmann and Stoye, "An incomplex algorithm for fast suffix array
construction", 2007). Suffixes that still share a bucket after sorting start with the same bytes.

Skewed anchors, which have too many segments for one task, are handled recursively: their distinct segments are
treated as a new corpus and repartitioned by longer anchors. At the last level the anchor is the whole window, so a
group-by is sufficient.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stridelake.functions.sql import named
from stridelake.llm.anchors import find_anchor_runs, sliding_uint64
from stridelake.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    lengths_to_offsets,
    is_run_start,
    pack_ragged,
    ranges,
    unpack_ragged,
)
from stridelake.llm.census import hash_rows, map_with_counts
from stridelake.llm.documents import ROW_KEY, TEXT
from stridelake.llm.steps import store
from stridelake.operators.frames import union_by_name
from stridelake.sources.scratch import ScratchSpace

# Two bucket pointers and a position are packed into one 64-bit sort key, which limits the suffixes per sort.
_POINTER_BITS = 21
MAX_SUFFIXES = (1 << _POINTER_BITS) - 1
_QGRAM_LENGTH = 5

# Target bytes of segments per sort. An anchor's segments are never split across sorts.
SORT_BYTES = 1 << 16
# An anchor whose segments may exceed this many bytes is treated as skewed.
CROWD_BYTES = MAX_SUFFIXES - 2 * SORT_BYTES

# Duplicates of a segment are salted across at most this many tasks.
SALT_BUCKETS = 4096

MAX_LENGTH = 100_000


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove repeated passages from `docs` (doc_id, text), returning doc_id, n_bytes, `spans` and `kept` bytes per row.

    A byte of the UTF-8 text is removed if it falls in a window of `length` bytes that also occurs at another
    position, in the same document or any other. All occurrences are removed, and windows never cross document
    boundaries. `spans` are the maximal removed byte ranges `[start, stop)` and may split a multi-byte character.
    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats of each other, ids do not
    affect matching, and empty input returns no rows.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must lie between 1 and {MAX_LENGTH}, got {length}")
    texts = docs.select(*named(key=ROW_KEY, data=f"binary({TEXT})"))
    anchor_lengths = sorted({-(-length // 6), length - length // 25, length})
    with ScratchSpace(docs.sparkSession) as scratch:
        repeats = _find_repeated_windows(texts, length, anchor_lengths, scratch)
        runs_per_text = store(
            repeats.groupBy("key").agg(
                *named(runs="sort_array(collect_set(struct(first, stop)))")
            )
        )
    rows = texts.join(runs_per_text, "key", "left").select(
        "key.doc_id", "data", "runs.first", "runs.stop"
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    return map_batches(rows, partial(_remove_spans, length=length), schema)


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the 1-based start position of each suffix's bucket in the suffix array sorted to `depth` bytes.

    Suffixes are initially bucketed by q-gram. A bucket sorted to depth d is refined by sorting its suffixes on the
    pointers of the suffixes d bytes ahead. Pointers are updated in place, so each pass builds on all previous
    refinement and doubles the depth. Singleton buckets are skipped in later passes.
    """
    if len(data) > MAX_SUFFIXES:
        raise ValueError(
            f"at most {MAX_SUFFIXES} suffixes can be sorted together, got {len(data)}"
        )
    sorted_depth = min(_QGRAM_LENGTH, depth)
    pointers = np.zeros(len(data) + depth, np.int64)
    suffixes = np.arange(len(data))
    keys = (sliding_uint64(data).byteswap() >> np.uint64(64 - 8 * sorted_depth)).astype(
        np.int64
    )
    # Suffix array positions of the buckets that still need refinement.
    positions = suffixes + 1
    while len(suffixes):
        entries = np.sort(keys << _POINTER_BITS | suffixes)
        suffixes = entries & MAX_SUFFIXES
        is_bucket_start = is_run_start(entries >> _POINTER_BITS)
        buckets = np.maximum.accumulate(positions * is_bucket_start)
        pointers[suffixes] = buckets
        if sorted_depth == depth:
            break
        unresolved = np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1)))
        suffixes = suffixes[unresolved]
        positions = positions[unresolved]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = buckets[unresolved] << _POINTER_BITS | pointers[offset:].take(suffixes)
        sorted_depth += offset
    return pointers[: len(data)]


def _find_repeated_windows(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], scratch: ScratchSpace
) -> DataFrame:
    """Return the runs `[first, stop)` of byte offsets at which a repeated window starts in `texts` (key, data)."""
    anchor_length, *longer_anchor_lengths = anchor_lengths
    key = f"key {texts.schema['key'].dataType.simpleString()}"
    segments = _find_candidate_segments(texts, key, length, anchor_length, scratch)

    sorted_segments = (
        segments.filter("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    repeats = map_partitions(
        sorted_segments,
        partial(_process_sorted_segments, length=length),
        f"{key}, first int, stop int",
    )
    skewed_segments = segments.filter("crowded")
    return (
        repeats
        if skewed_segments.isEmpty()
        else union_by_name(
            [
                repeats,
                _find_skewed_anchor_repeats(
                    skewed_segments, length, longer_anchor_lengths, scratch
                ),
            ]
        )
    )


def _find_skewed_anchor_repeats(
    skewed_segments: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    scratch: ScratchSpace,
) -> DataFrame:
    """Find repeats once per distinct segment, then join them back to all occurrences on a salted key to avoid skew."""
    salted = skewed_segments.select(
        "*",
        *named(
            digest="unhex(sha2(data, 256))",
            salt=f"pmod(hash(key, first), {SALT_BUCKETS})",
        ),
    )
    distinct = salted.groupBy("digest", "data").agg(
        *named(n_copies="count(*)", salts="collect_set(salt)")
    )
    distinct = store(distinct.withColumnRenamed("digest", "key"), scratch)

    full_run_expr = (
        f"array(named_struct('first', 0, 'stop', length(data) - {length - 1}))"
    )
    segment_runs = [
        distinct.filter("n_copies > 1").select(
            "key", "salts", *named(runs=full_run_expr)
        )
    ]
    if anchor_lengths:
        repeats = _find_repeated_windows(
            distinct.select("key", "data"), length, anchor_lengths, scratch
        )
        runs = repeats.groupBy("key").agg(
            *named(runs="collect_set(struct(first, stop))")
        )
        segment_runs.append(
            distinct.filter("n_copies = 1").select("key", "salts").join(runs, "key")
        )
    return (
        salted.join(
            union_by_name(segment_runs).select(
                *named(digest="key", salt="explode(salts)"), "runs"
            ),
            ["digest", "salt"],
        )
        .select("key", "first", *named(run="explode(runs)"))
        .select("key", *named(first="first + run.first", stop="first + run.stop"))
    )


def _find_candidate_segments(
    texts: DataFrame, key: str, length: int, anchor_length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the bytes of each run of windows whose anchor occurs more than once, flagging skewed anchors as `crowded`."""
    max_segments = CROWD_BYTES // (3 * length)

    def hash_anchors(batch: pa.RecordBatch) -> Columns:
        runs = find_anchor_runs(*unpack_ragged(batch["data"]), length, anchor_length)
        offsets = lengths_to_offsets(np.bincount(runs.row, minlength=len(batch)))
        bounds = np.column_stack([runs.first, runs.stop]).astype(np.int32).ravel()
        return {
            "key": batch["key"],
            "hashes": pack_ragged(runs.anchor, offsets),
            "bounds": pack_ragged(bounds, 2 * offsets),
        }

    def filter_candidates(rows: pa.RecordBatch, counts: np.ndarray) -> Columns:
        anchors, offsets = unpack_ragged(rows["hashes"], np.int64)
        is_candidate = counts > 1
        first, stop = (
            unpack_ragged(rows["bounds"], np.int32)[0].reshape(-1, 2)[is_candidate].T
        )
        fields = [
            first,
            stop,
            anchors[is_candidate],
            counts[is_candidate] > max_segments,
        ]
        runs = pa.StructArray.from_arrays(
            fields, ["first", "stop", "anchor", "crowded"]
        )
        return {
            "key": rows["key"],
            "runs": pa.ListArray.from_arrays(
                lengths_to_offsets(is_candidate)[offsets], runs
            ),
        }

    with ScratchSpace(texts.sparkSession) as hash_scratch:
        hashed = hash_rows(texts, hash_anchors, f"{key}, bounds binary", hash_scratch)
        schema = f"{key}, runs array<struct<first: int, stop: int, anchor: bigint, crowded: boolean>>"
        candidates = (
            map_with_counts(hashed, filter_candidates, schema)
            .filter("size(runs) > 0")
            .dropDuplicates(["key"])
        )
        runs = texts.join(candidates, "key").selectExpr("key", "data", "inline(runs)")
        segment_expr = f"substring(data, first + 1, stop - first + {length - 1})"
        return store(
            runs.select("key", "first", "anchor", "crowded", *named(data=segment_expr)),
            scratch,
        )


def _process_sorted_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Find repeats in segments sorted by anchor, processing them in chunks that never split an anchor."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        segments = pa.concat_batches([*pending, batch])
        anchor_starts = np.flatnonzero(is_run_start(segments["anchor"].to_numpy()))
        chunk_bounds = anchor_starts[
            is_run_start(
                unpack_ragged(segments["data"])[1][anchor_starts] // SORT_BYTES
            )
        ]
        if len(chunk_bounds) > 1:
            yield _find_segment_repeats(segments, chunk_bounds, length)
        pending = [segments.slice(chunk_bounds[-1])]
    for segments in pending:
        yield _find_segment_repeats(segments, [0, len(segments)], length)


def _find_segment_repeats(
    segments: pa.RecordBatch, chunk_bounds: Sequence[int], length: int
) -> Columns:
    repeats = []
    for start, end in pairwise(chunk_bounds):
        rows, first, stop = _find_repeated_runs(segments["data"][start:end], length)
        repeats.append((start + rows, first, stop))
    rows, first, stop = map(np.concatenate, zip(*repeats))
    segment_starts = segments["first"].to_numpy()[rows]
    return {
        "key": segments["key"].take(rows),
        "first": segment_starts + first,
        "stop": segment_starts + stop,
    }


def _find_repeated_runs(
    segments: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index and bounds of each run of repeated windows. Duplicate segments are sorted only once."""
    encoded = segments.dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    data, offsets = unpack_ragged(encoded.dictionary)
    n_windows = np.diff(offsets) - length + 1
    windows = ranges(offsets[:-1], n_windows)
    buckets = compute_bucket_pointers(data, length)[windows]
    occurrences = np.bincount(buckets, np.repeat(np.bincount(dict_indices), n_windows))

    # Leave a one-byte gap between segments so that runs cannot cross a segment boundary.
    padded_offsets = offsets + np.arange(len(offsets))
    repeated = ranges(padded_offsets[:-1], n_windows)[occurrences[buckets] > 1]
    run_start_mask = is_run_start(repeated - np.arange(len(repeated)))
    first = repeated[run_start_mask]
    stop = repeated[np.roll(run_start_mask, -1)] + 1

    run_offsets = np.searchsorted(first, padded_offsets)
    n_runs = np.diff(run_offsets)[dict_indices]
    runs = ranges(run_offsets[dict_indices], n_runs)
    rows = np.repeat(np.arange(len(segments)), n_runs)
    return (
        rows,
        first[runs] - padded_offsets[dict_indices[rows]],
        stop[runs] - padded_offsets[dict_indices[rows]],
    )


def _remove_spans(batch: pa.RecordBatch, length: int) -> Columns:
    """Merge each text's sorted runs of repeated windows into byte spans, and remove those bytes."""
    data, offsets = unpack_ragged(batch["data"])
    rows = np.repeat(np.arange(len(batch)), batch["first"].value_lengths().fill_null(0))
    starts = offsets[rows] + batch["first"].flatten().to_numpy()
    stops = np.maximum.accumulate(
        offsets[rows] + batch["stop"].flatten().to_numpy() + length - 1
    )
    is_span_start = is_run_start(rows) | (starts > np.roll(stops, 1))
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    stops = stops[np.roll(is_span_start, -1)]

    span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
    )
    retained_bytes = np.concatenate(
        np.split(data, np.column_stack([starts, stops]).ravel())[::2]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": pack_ragged(
            retained_bytes, offsets - lengths_to_offsets(stops - starts)[span_offsets]
        ),
    }
