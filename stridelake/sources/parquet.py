"""Read raw tables from Parquet and write results to it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stridelake.sources import files
from stridelake.sources.schemas import (
    RAW_COLUMNS,
    SourceLayoutError,
    raw_schema,
    require_columns,
)

# Tables that a deployment may omit. If missing, they are read as empty.
OPTIONAL_TABLES = ("athlete_settings", "run_overrides", "rep_hints", "build_logs")


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the raw table's schema."""
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {dtype}) AS {col}"
            for col, dtype in RAW_COLUMNS[table].items()
        )
    )


class ParquetTables(dict[str, DataFrame]):
    """Raw tables stored as `{folder}/{table}.parquet`, lazily loaded with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__()
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        """Return the table's path, which may be a single file or a directory."""
        return f"{self.folder}/{table}.parquet"

    def validate(self, table: str) -> None:
        """Raise if a declared column is missing or has the wrong type. Timestamp types are interchangeable."""
        if self._is_absent(table):
            return
        actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
        require_columns(table, actual_types, self.path(table))
        for name, expected in RAW_COLUMNS[table].items():
            if actual_types[name].replace("_ntz", "") != expected.replace("_ntz", ""):
                raise SourceLayoutError(
                    f"{table}.{name} at {self.path(table)} is {actual_types[name]}, not {expected}"
                )

    def _is_absent(self, table: str) -> bool:
        return table in OPTIONAL_TABLES and not files.exists(
            self.spark, self.path(table)
        )

    def __missing__(self, table: str) -> DataFrame:
        if self._is_absent(table):
            return empty_table(self.spark, table)
        return self.setdefault(
            table, self.spark.read.schema(raw_schema(table)).parquet(self.path(table))
        )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write to `path`, which must not already exist, and return a DataFrame backed by the written files."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df
