"""Stream incoming Parquet files from a directory into a store."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stridelake.incremental.tables import Store
from stridelake.sources import files
from stridelake.sources.inbox import prepare_inbox
from stridelake.sources.parquet import ParquetTables
from stridelake.sources.schemas import raw_schema

# Maximum input bytes per micro-batch. A larger file is processed as its own batch.
BATCH_BYTES = 1 << 30

# Minimum batch count and files per batch when streaming new rows from a single-file table.
MIN_BATCHES = 3
FILES_PER_BATCH = 3


def stream_table(
    tables: ParquetTables,
    table: str,
    root: str,
    batch_bytes: int = BATCH_BYTES,
    keep_watching: bool = False,
) -> DataFrame:
    """Stream the rows of a raw table not yet ingested by the store under `root`, using the declared schema.

    A directory is read in place, and new files are picked up. A single file is checked only once, so it cannot
    be watched. Micro-batches consume whole files, so its new rows are first repartitioned into several files.
    """
    # By default Spark ignores files over a week older than the newest, which could drop late-arriving files.
    reader = tables.spark.readStream.schema(raw_schema(table)).option(
        "maxFileAge", "36500d"
    )
    file_status = files.file_status(tables.spark, tables.path(table))
    if not file_status:
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            tables.path(table)
        )
    if keep_watching:
        raise ValueError(
            f"{tables.path(table)} is a single file; only a folder can be watched for new rows"
        )
    n_files = FILES_PER_BATCH * max(
        MIN_BATCHES, math.ceil(file_status.n_bytes / batch_bytes)
    )
    return reader.option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(
        prepare_inbox(tables, table, root, n_files)
    )


def start(
    stream_df: DataFrame, store: Store, root: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates a store every `interval` (e.g. '1 minute'), or with `availableNow` if unset.

    The checkpoint is kept under the store's `root`. On restart, Spark replays the unfinished batch with
    the same batch ID and the store completes it, so no row is lost or duplicated.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: store.apply(batch_id, batch_df))
        .option("checkpointLocation", f"{root}/progress")
        .trigger(**trigger)
        .start()
    )


def feed(
    stream_df: DataFrame, store: Store, root: str, interval: str | None = None
) -> DataFrame:
    """Like `start`, but block until the query terminates and return the store's rows."""
    start(stream_df, store, root, interval).awaitTermination()
    return store.read()
