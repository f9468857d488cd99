"""Compute the corpus-wide frequency of each row's hashes.

Rows are processed in blocks. Each block pre-aggregates its hashes and shuffles the partial counts to
hash-partitioned buckets, which return totals only for hashes that occur more than once. This avoids skew:
even a hot hash costs only one entry per block, and no task processes more than one block or bucket at a time.
"""

import secrets
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stridelake.llm.batches import (
    GOLDEN_RATIO_64,
    Columns,
    map_batches,
    map_groups,
    lengths_to_offsets,
    pack_ragged,
    unpack_ragged,
)
from stridelake.llm.steps import get_shuffle_partitions, store
from stridelake.operators.frames import union_by_name
from stridelake.sources.scratch import ScratchSpace

HASHES_PER_BUCKET = 1_000_000


def hash_rows(
    df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], Columns],
    columns: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Apply `hash_fn` to each batch and materialize its output: packed 64-bit `hashes` plus the declared `columns`."""

    def build_block(batch: pa.RecordBatch) -> Columns:
        hashed = hash_fn(batch)
        n_hashes = np.diff(unpack_ragged(hashed["hashes"], np.uint64)[1])
        return {
            **hashed,
            "n_hashes": n_hashes,
            "block": np.full(len(n_hashes), secrets.randbits(63)),
        }

    return store(
        map_batches(
            df, build_block, f"{columns}, hashes binary, n_hashes bigint, block bigint"
        ),
        scratch,
    )


def map_with_counts(
    hashed: DataFrame,
    transform: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each block from `hash_rows`, passing the corpus-wide count of each of its hashes."""
    (n_hashes,) = hashed.selectExpr("coalesce(sum(n_hashes), 0)").first()
    n_buckets = max(get_shuffle_partitions(hashed), -(-n_hashes // HASHES_PER_BUCKET))
    requests = map_batches(
        hashed.select("block", "hashes"),
        partial(_build_count_requests, n_buckets=n_buckets),
        "bucket bigint, block bigint, spread binary, counts binary",
    )
    responses = map_groups(
        requests,
        ["bucket"],
        _count_bucket_duplicates,
        "block bigint, spread binary, counts binary",
    )

    def transform_block(block: pa.RecordBatch) -> Columns:
        rows = block.filter(block["hashes"].is_valid())
        return transform(
            rows, _lookup_counts(unpack_ragged(rows["hashes"], np.uint64)[0], block)
        )

    return map_groups(
        union_by_name([hashed, responses]), ["block"], transform_block, schema
    )


def _build_count_requests(batch: pa.RecordBatch, n_buckets: int) -> Columns:
    """Build one row of partial counts per block and bucket.

    Hashes are remixed before bucketing, because those selected for being small are not uniformly distributed.
    """
    hashes, offsets = unpack_ragged(batch["hashes"], np.uint64)
    hash_block_ids = np.repeat(batch["block"].to_numpy(), np.diff(offsets))
    parts = []
    for block_id in np.unique(batch["block"]):
        mixed_hashes, counts = np.unique(
            hashes[hash_block_ids == block_id] * GOLDEN_RATIO_64, return_counts=True
        )
        buckets, lengths = np.unique(
            (mixed_hashes >> 32) * np.uint64(n_buckets) >> 32, return_counts=True
        )
        parts.append(
            (
                buckets,
                np.full(len(buckets), block_id),
                lengths,
                mixed_hashes,
                counts.astype(np.uint32),
            )
        )
    buckets, blocks, lengths, mixed_hashes, counts = map(np.concatenate, zip(*parts))
    offsets = lengths_to_offsets(lengths)
    return {
        "bucket": buckets,
        "block": blocks,
        "spread": pack_ragged(mixed_hashes, offsets),
        "counts": pack_ragged(counts, offsets),
    }


def _count_bucket_duplicates(bucket: pa.RecordBatch) -> Columns:
    mixed_hashes, offsets = unpack_ragged(bucket["spread"], np.uint64)
    _, inverse = np.unique(mixed_hashes, return_inverse=True)
    totals = np.bincount(inverse, unpack_ragged(bucket["counts"], np.uint32)[0]).astype(
        np.int64
    )[inverse]
    is_duplicate = totals > 1
    lengths = np.diff(lengths_to_offsets(is_duplicate)[offsets])
    offsets = lengths_to_offsets(lengths[lengths > 0])
    return {
        "block": bucket["block"].filter(lengths > 0),
        "spread": pack_ragged(mixed_hashes[is_duplicate], offsets),
        "counts": pack_ragged(totals[is_duplicate], offsets),
    }


def _lookup_counts(hashes: np.ndarray, responses: pa.RecordBatch) -> np.ndarray:
    unique_hashes, inverse = np.unique(hashes * GOLDEN_RATIO_64, return_inverse=True)
    counts = np.ones(len(unique_hashes), np.int64)
    counts[
        np.searchsorted(unique_hashes, unpack_ragged(responses["spread"], np.uint64)[0])
    ] = unpack_ragged(responses["counts"], np.int64)[0]
    return counts[inverse]
