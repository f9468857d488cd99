"""Checkpoint job steps to shared storage, so downstream steps can be recomputed if an executor is lost."""

from pyspark.sql import DataFrame

from stridelake.sources.scratch import ScratchSpace, scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Write a frame under `spark.checkpoint.dir` and return the stored rows. With `scratch` they end with its block.

    Nothing can need the step's shuffle files afterwards, so Spark is told to release them at once. They would
    otherwise pile up, each as large as the corpus, until the next garbage collection.
    """
    spark = df.sparkSession
    path = scratch.new_path() if scratch else scratch_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, the minimum number of groups needed for full parallelism."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
