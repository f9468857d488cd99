"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs with one entry per distinct text. In each binomial round, partitions
whose ids differ in one bit exchange entries based on the corresponding bit of the digest. After one round per
bit, all entries for a text have been merged along a binomial tree. Each digest range has its own root, which
keeps partitions balanced, and even a heavily duplicated text takes only one entry per run.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stridelake.functions.sql import named
from stridelake.llm.batches import (
    GOLDEN_RATIO_64,
    Columns,
    map_batches,
    map_groups,
    lengths_to_offsets,
    is_run_start,
    pack_ragged,
    unpack_ragged,
)
from stridelake.llm.documents import ROW_KEY, TEXT, filter_by_row_keys
from stridelake.llm.steps import get_shuffle_partitions, store

ENTRIES_PER_PARTITION = 500_000

# Per text: SHA-256 digest, length and checksum to verify matches, smallest identifier so far, and row count.
ENTRY_DTYPE = np.dtype(
    [
        ("digest", "S32"),
        ("n_bytes", "i4"),
        ("checksum", "i8"),
        ("unnamed", "?"),
        ("doc_id", "i8"),
        ("row", "i8"),
        ("group_size", "i8"),
    ]
)
_DEDUP_KEYS = ("digest", "n_bytes", "checksum")
_TIEBREAK_KEYS = ("unnamed", "doc_id", "row")


def find_exact_duplicates(docs: DataFrame, rounds_per_shuffle: int = 3) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each row of `docs` (doc_id, text).

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to a single space. Null text
    is treated as empty. Exactly one row per group is kept: the one with the smallest id (nulls last), with ties
    broken by read order. Empty input returns no rows.

    Each shuffle covers `rounds_per_shuffle` binomial rounds, giving a merge fan-in of 2 ** rounds_per_shuffle.
    """
    return (
        _flag_duplicates(docs, rounds_per_shuffle).select("key.doc_id", "*").drop("key")
    )


def drop_exact_duplicates(docs: DataFrame, rounds_per_shuffle: int = 3) -> DataFrame:
    """Deduplicate `docs`, returning the rows that `find_exact_duplicates` marks as kept, unchanged."""
    return filter_by_row_keys(
        docs, _flag_duplicates(docs, rounds_per_shuffle).filter("kept"), once=True
    )


def merge_sorted_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs into a single run with one entry per text.

    Entries with the same digest are merged only if their lengths and independent checksums also match. The merged
    entry has the smallest identifier and the sum of the group sizes.
    """
    # NumPy's stable sort detects and merges presorted runs.
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    digest_rank = np.cumsum(is_run_start(entries["digest"]))
    dup_indices = np.flatnonzero(np.bincount(digest_rank)[digest_rank] > 1)
    sort_keys = [
        digest_rank[dup_indices],
        *(entries[field][dup_indices] for field in (*_DEDUP_KEYS[1:], *_TIEBREAK_KEYS)),
    ]
    entries[dup_indices] = entries[dup_indices[np.lexsort(sort_keys[::-1])]]

    group_starts = np.flatnonzero(
        np.logical_or.reduce([is_run_start(entries[field]) for field in _DEDUP_KEYS])
    )
    merged = entries[group_starts]
    merged["group_size"] = np.add.reduceat(entries["group_size"], group_starts)
    return merged


def _flag_duplicates(docs: DataFrame, rounds_per_shuffle: int) -> DataFrame:
    if rounds_per_shuffle < 1:
        raise ValueError(
            f"rounds_per_shuffle must be at least 1, got {rounds_per_shuffle}"
        )
    normalised = docs.select(
        *named(
            key=ROW_KEY, text=rf"regexp_replace({TEXT}, r'[ \t-\r]{{2,}}|[\t-\r]', ' ')"
        )
    )
    dedup_columns = named(
        digest="unhex(sha2(text, 256))",
        n_bytes="octet_length(text)",
        checksum="xxhash64(text)",
    )
    rows = store(
        normalised.select(
            "key", *dedup_columns, *named(row="monotonically_increasing_id()")
        )
    )
    return rows.join(
        _find_duplicate_groups(rows, rounds_per_shuffle), list(_DEDUP_KEYS), "left"
    ).select(
        "key",
        *named(
            keep_id="IF(keep_row IS NULL, key.doc_id, keep_id)",
            group_size="coalesce(group_size, 1)",
            kept="coalesce(keep_row = row, true)",
            text_sha256="lower(hex(digest))",
        ),
    )


def _find_duplicate_groups(rows: DataFrame, rounds_per_shuffle: int) -> DataFrame:
    """Return one row per duplicated text, identifying the row to keep."""
    n_partitions = max(
        2, get_shuffle_partitions(rows), -(-rows.count() // ENTRIES_PER_PARTITION)
    )
    n_rounds = (n_partitions - 1).bit_length()
    leaf_partitioner, *merge_partitioners = (
        partial(
            _partition_run,
            n_rounds=n_rounds,
            rounds_done=min(start_round + rounds_per_shuffle, n_rounds),
        )
        for start_round in range(0, n_rounds, rounds_per_shuffle)
    )

    schema = "partition bigint, run binary"
    leaves = rows.select(
        *_DEDUP_KEYS,
        "key.unnamed",
        "row",
        *named(doc_id="coalesce(key.doc_id, 0)", group_size="1"),
    )
    runs = map_batches(
        leaves,
        lambda batch: leaf_partitioner(*_build_leaf_run(batch, n_rounds)),
        schema,
    )
    for partitioner in merge_partitioners:
        runs = map_groups(
            runs,
            ["partition"],
            lambda received, partitioner=partitioner: partitioner(
                *_merge_received_runs(received)
            ),
            schema,
        )
    output_schema = "digest binary, n_bytes int, checksum bigint, keep_id bigint, keep_row bigint, group_size bigint"
    return map_groups(runs, ["partition"], _finalize_groups, output_schema)


def _build_leaf_run(batch: pa.RecordBatch, n_rounds: int) -> tuple[int, np.ndarray]:
    entries = np.empty(len(batch), ENTRY_DTYPE)
    entries["digest"] = unpack_ragged(batch["digest"], ENTRY_DTYPE["digest"])[0]
    for field in ENTRY_DTYPE.names[1:]:
        entries[field] = batch[field].to_numpy(zero_copy_only=False)
    return int(entries["row"][0]) * int(GOLDEN_RATIO_64) % 2**64 >> (
        64 - n_rounds
    ), merge_sorted_runs(entries)


def _merge_received_runs(received: pa.RecordBatch) -> tuple[int, np.ndarray]:
    return received["partition"][0].as_py(), merge_sorted_runs(
        unpack_ragged(received["run"], ENTRY_DTYPE)[0]
    )


def _partition_run(
    partition: int, run: np.ndarray, n_rounds: int, rounds_done: int
) -> Columns:
    """Split a run by target partition.

    Each target id takes its top `rounds_done` bits from the digest and the remaining bits from `partition`.
    """
    high_bits = np.ascontiguousarray(run["digest"]).view(">u8")[::4] >> np.uint64(
        64 - rounds_done
    )
    prefixes, lengths = np.unique(high_bits.astype(np.int64), return_counts=True)
    partitions_per_prefix = 1 << (n_rounds - rounds_done)
    return {
        "partition": prefixes * partitions_per_prefix
        + partition % partitions_per_prefix,
        "run": pack_ragged(run, lengths_to_offsets(lengths)),
    }


def _finalize_groups(received: pa.RecordBatch) -> Columns:
    _, run = _merge_received_runs(received)
    groups = run[run["group_size"] > 1]
    columns = {name: np.ascontiguousarray(groups[name]) for name in ENTRY_DTYPE.names}
    return columns | {
        "digest": pack_ragged(columns["digest"], np.arange(len(groups) + 1)),
        "keep_id": pa.array(columns["doc_id"], mask=columns["unnamed"]),
        "keep_row": columns["row"],
    }
