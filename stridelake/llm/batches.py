"""Utilities for running NumPy code on size-bounded Arrow batches and working with ragged arrays.

A ragged array is a flat `values` array plus `offsets`, where row i is `values[offsets[i]:offsets[i + 1]]`. It is
serialized as a binary column between tasks, which avoids per-element processing in Spark.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target bytes of string or binary data per transform call. Intermediate arrays can be tens of times larger.
SLICE_BYTES = 2 << 20

# 2 ** 64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

Columns = Mapping[str, Any]


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Apply `transform` to each partition, passed as non-empty slices of at most `slice_bytes` plus one row."""
    spark_schema, arrow_schema = _parse_schemas(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(_slice_batches(batches, slice_bytes or SLICE_BYTES)):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(transform_partition, spark_schema)


def map_batches(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a stateless `transform` to each batch slice. See `map_partitions`."""
    return map_partitions(df, lambda slices: map(transform, slices), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each group as a single batch. The caller must bound the group size."""
    spark_schema, arrow_schema = _parse_schemas(schema)

    def transform_group(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return pa.Table.from_batches([_to_record_batch(transform(batch), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(transform_group, spark_schema)


def columns_of(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a batch's columns by name for pass-through. Columns not in the output schema are dropped on output."""
    return dict(zip(batch.schema.names, batch.columns))


def unpack_ragged(
    column: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into read-only ragged `values` and their `offsets`."""
    offsets = _get_byte_offsets(column)
    values = np.frombuffer(
        memoryview(column.buffers()[2] or b"")[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into a binary column."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first element is always True."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def chain_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each sequence's 64-bit hash `state` with its next value and return the new hashes."""
    mixed = (state ^ values) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed *= GOLDEN_RATIO_64
    return mixed


def _parse_schemas(ddl: str) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType.fromDDL(ddl)
    return spark_schema, to_arrow_schema(spark_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _get_byte_offsets(column: pa.Array) -> np.ndarray:
    offset_dtype = (
        np.int64 if column.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(
        column.buffers()[1], offset_dtype, column.offset + len(column) + 1
    )
    return offsets[column.offset :].astype(np.int64)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        row_byte_offsets = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.binary(),
                pa.string(),
                pa.large_binary(),
                pa.large_string(),
            ):
                row_byte_offsets += _get_byte_offsets(column)[:-1]
        starts = np.flatnonzero(is_run_start(row_byte_offsets // slice_bytes))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
