from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan


@pytest.fixture
def uses_python(monkeypatch):
    """Return a function that checks whether a DataFrame or any intermediate Parquet write runs Python on executors."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return lambda df: any(
        node in plan
        for plan in [*plans, get_physical_plan(df)]
        for node in ("Python", "Arrow", "Pandas")
    )


@pytest.fixture
def largest_task_share(spark, no_broadcast):
    """Yield a function that measures skew as the fraction of rows in a DataFrame's largest partition.

    AQE partition coalescing is disabled while the fixture is active.
    """

    def measure_skew(df) -> float:
        # Collect all columns so that column pruning does not skip the steps that compute them.
        partition_sizes = Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        )
        return max(partition_sizes.values()) / partition_sizes.total()

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield measure_skew
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
