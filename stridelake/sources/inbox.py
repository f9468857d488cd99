"""Expose a raw table as an append-only directory, so that ingestion progress can be tracked by file name.

Spark's file source records the processed files. There is no timestamp cutoff, so late rows are always ingested.
"""

import uuid

from stridelake.sources import files
from stridelake.sources.parquet import ParquetTables
from stridelake.sources.schemas import raw_schema


class RowsRemovedError(RuntimeError):
    """Raised when rows that a store has already ingested are missing from the source table."""


def prepare_inbox(
    tables: ParquetTables, table: str, root: str, n_files: int | None = None
) -> str:
    """Return the path from which the store under `root` ingests a table. Directories are read in place.

    A single file can only grow by being rewritten. When its size or modification time changes, rows not yet
    in the store's inbox are appended to it as `n_files` files. The comparison preserves duplicate counts,
    so no row is lost or copied twice, even after an interrupted copy.
    """
    spark, source = tables.spark, tables.path(table)
    status = files.file_status(spark, source)
    if status is None:
        return source
    data_dir = f"{root}/inbox/{table}/rows"
    inbox_glob = f"{data_dir}/*"
    marker_path = f"{root}/inbox/{table}/copied/{status.n_bytes}-{status.modified_ms}"
    if files.exists(spark, marker_path):
        return inbox_glob

    reader = spark.read.schema(raw_schema(table))
    new_df = source_df = reader.parquet(source)
    if files.list_names(spark, data_dir):
        inbox_df = reader.parquet(inbox_glob)
        if n_removed := inbox_df.exceptAll(source_df).count():
            raise RowsRemovedError(
                f"{source} has lost {n_removed} rows that {root} holds; build a new store"
            )
        new_df = source_df.exceptAll(inbox_df)
    if n_files:
        # Colocate rows from the same run and sync so that each micro-batch affects few runs.
        new_df = new_df.repartition(
            n_files, "synced_at", *(name for name in source_df.columns if "_id" in name)
        )
    new_df.write.parquet(f"{data_dir}/{uuid.uuid4().hex}")
    files.create_marker(spark, marker_path)
    return inbox_glob
