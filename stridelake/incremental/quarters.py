"""Incrementally load raw tables into a store, in batches of at most one calendar quarter by arrival time."""

from collections.abc import Sequence
from datetime import MAXYEAR

from pyspark.sql import DataFrame

from stridelake.functions.sql import literal, named
from stridelake.incremental.tables import Store
from stridelake.operators.frames import union_by_name
from stridelake.session import map_concurrently
from stridelake.sources.inbox import prepare_inbox
from stridelake.sources.parquet import ParquetTables, empty_table
from stridelake.sources.schemas import raw_schema

_BATCHES_PER_DELIVERY = 4 * (MAXYEAR + 1)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def merge_by_quarter(
    store: Store,
    root: str,
    raw: ParquetTables,
    tables: Sequence[str],
    arrival_col: str = "synced_at",
) -> DataFrame:
    """Ingest the files added since the last call for this `root`, and return the store's rows.

    All new files form one micro-batch, regardless of their row timestamps. Spark checkpoints the file list before
    processing it, so a restart replays the same batches, even if more files have arrived in the meantime.
    """
    spark = raw.spark

    def stream_new_files(table: str) -> DataFrame:
        reader = (
            spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("maxFileAge", "36500d")
        )
        return reader.load(prepare_inbox(raw, table, root)).select(
            "path", *named(raw_table=literal(table))
        )

    def read_files(table: str, paths: list[str]) -> DataFrame:
        return (
            spark.read.schema(raw_schema(table)).parquet(*paths)
            if paths
            else empty_table(spark, table)
        )

    def merge_micro_batch(files_df: DataFrame, micro_batch_id: int) -> None:
        new_files = files_df.collect()
        dfs = [
            read_files(
                table, [file.path for file in new_files if file.raw_table == table]
            )
            for table in tables
        ]
        for index, quarter_filter in enumerate(
            _build_quarter_filters(dfs, arrival_col)
        ):
            store.apply(
                micro_batch_id * _BATCHES_PER_DELIVERY + index,
                *(df.filter(quarter_filter) for df in dfs),
            )

    writer = union_by_name(
        map_concurrently(spark, stream_new_files, tables)
    ).writeStream.foreachBatch(merge_micro_batch)
    writer.option("checkpointLocation", f"{root}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()
    return store.read()


def _build_quarter_filters(dfs: Sequence[DataFrame], arrival_col: str) -> list[str]:
    """Return one predicate per quarter, in order. Empty input yields one empty batch to initialise the store's schema."""
    quarter_bounds = (
        union_by_name(df.select(arrival_col) for df in dfs)
        .groupBy(*named(quarter=f"trunc(date({arrival_col}), 'quarter')"))
        .agg(
            *named(
                first=f"string(min({arrival_col}))", last=f"string(max({arrival_col}))"
            )
        )
    )
    return [
        f"{arrival_col} BETWEEN TIMESTAMP_NTZ '{min_ts}' AND TIMESTAMP_NTZ '{max_ts}'"
        for _, min_ts, max_ts in sorted(quarter_bounds.collect())
    ] or ["false"]
