"""Tests for scratch directories and shared storage configuration."""

from types import SimpleNamespace

import pytest
from scorecast.sources.scratch import scratch_folder, shared_folder


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = scratch_folder(spark, "job")
    second_dir = scratch_folder(spark, "job")
    assert first_dir != second_dir and first_dir.startswith(shared_folder(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
