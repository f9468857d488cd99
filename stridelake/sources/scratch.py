"""Materialize intermediate results in the shared checkpoint directory, so that they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stridelake.session import is_local
from stridelake.sources import files
from stridelake.sources.parquet import write_parquet


def scratch_folder(spark: SparkSession, prefix: str = "step") -> str:
    """A new path under `spark.checkpoint.dir`. Only a local session may go without that setting."""
    return f"{_scratch_root(spark).rstrip('/')}/stridelake/{prefix}-{uuid.uuid4().hex}"


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stridelake-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    return write_parquet(df, scratch_folder(df.sparkSession))


class ScratchSpace:
    """Temporary tables scoped to a `with` block. Use the module-level `materialize` for longer-lived results."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, "job")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        files.remove(self._spark, self._folder)

    def new_path(self) -> str:
        """Return a unique path that is deleted when the block exits."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to this scratch space and read it back, truncating its lineage."""
        return write_parquet(df, self.new_path())
