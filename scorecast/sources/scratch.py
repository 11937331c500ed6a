"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from scorecast.sources.files import join_path, make_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = make_temporary_folder(
            spark, tempfile.gettempdir(), "scorecast"
        )
    # Spark applies this setting only at application startup, but a session may set it later.
    if active_dir is None or urlparse(checkpoint_dir).path not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    return make_temporary_folder(spark, shared_folder(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse by downstream steps, preserving partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table on shared storage and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics for join planning.
    """
    path = join_path(scratch_folder(df.sparkSession, prefix), "rows")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
