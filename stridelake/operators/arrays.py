"""Apply NumPy functions per series, for the few searches that window functions cannot express."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridelake.functions.sql import named, over

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])

_ROWS_PER_BATCH = 10_000

Series = Mapping[str, np.ndarray]


def apply_per_series(
    df: DataFrame,
    key: str,
    time_col: str,
    func: Callable[[Series], Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Apply `func` to each series' columns in time order. `func` must return rows matching the `result_ddl` schema.

    Each task streams its sorted partition and holds one series in memory at a time. This has far less
    per-series overhead than a grouped UDF, and needs no shuffle if the rows are already partitioned by `key`.
    """
    schema = StructType([df.schema[key], *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (series[key][0], *row)
            for series in _iter_series(batches, key)
            for row in func(series)
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    # Unlike `repartition`, a window requires a partitioning and sort order that AQE must preserve when it replans.
    partitioned = df.select(
        "*", *named(_place=f"row_number() {over([key], [time_col])}")
    )
    return partitioned.mapInArrow(process_partition, schema)


def _iter_series(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[Series]:
    """Split sorted batches at series boundaries and concatenate the slices of any series that spans batches."""

    def iter_slices() -> Iterator[Series]:
        for batch in filter(len, batches):
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            starts = np.flatnonzero(columns.pop("_place")[1:] == 1) + 1
            for start, stop in pairwise([0, *starts, len(batch)]):
                yield {name: values[start:stop] for name, values in columns.items()}

    for _, group in groupby(iter_slices(), lambda part: part[key][0]):
        parts = list(group)
        yield {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }
