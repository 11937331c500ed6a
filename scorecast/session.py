"""SparkSession configuration and a helper for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect query results.
SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job's steps share most of their generated code, but it exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state has an entry per author and domain, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "scorecast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def application_memory(spark: SparkSession) -> int:
    """Return the maximum heap size, in bytes, of the driver JVM, which holds the models."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], parallelism: int = 8
) -> list[Result]:
    """Run independent Spark actions in a thread pool to use otherwise idle cores."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
