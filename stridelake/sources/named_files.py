"""Text files with deterministic names, for clients that fetch by path and cannot list directories.

Spark's built-in writers generate random file names. Here each task writes its files directly and renames
each one once it is complete. Task retries are idempotent: they overwrite the same files.
"""

import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.sql import named, over
from stridelake.sources import files

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_named_files(
    lines_df: DataFrame, folder: str, order_by: Sequence[str]
) -> None:
    """Write each `line` to its `file`, a path relative to `folder`, then write an index of all files."""
    uri = files.to_arrow_uri(lines_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["line"].to_pylist())
        )
        names = []
        for name, file_rows in groupby(rows, itemgetter(0)):
            write_atomically(
                file_system,
                f"{root}/{name}",
                (f"{line}\n".encode() for _, line in file_rows),
            )
            names.append(name)
        yield pa.record_batch({"file": pa.array(names, pa.string())})

    # Use a window instead of `repartition`: AQE must preserve a window's partitioning and order when it replans.
    sorted_df = lines_df.select(
        "file", "line", *named(_place=f"row_number() {over(['file'], order_by)}")
    )
    sorted_df.mapInArrow(write_partition, "file string").write.parquet(
        f"{folder}/_index"
    )


def read_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files as (`file`, `line`) rows, using the index to avoid listing the directory."""
    uri = files.to_arrow_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with file_system.open_input_stream(f"{root}/{name}") as source:
                lines = source.read().decode().removesuffix("\n").split("\n")
            yield pa.record_batch({"file": [name] * len(lines), "line": lines})

    index_df = spark.read.schema("file string").parquet(f"{folder}/_index/*.parquet")
    return index_df.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        read_partition, "file string, line string"
    )


def write_atomically(
    file_system: FileSystem, path: str, chunks: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file and then rename it, so that readers never see a partial file."""
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as out:
        for chunk in chunks:
            out.write(chunk)
    file_system.move(temp_path, path)
