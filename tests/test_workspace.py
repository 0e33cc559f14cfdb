"""Tests for the checkpoint and scratch directories that store intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from hailgrid.workspace import materialize, scratch_path, ensure_checkpoint_dir


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    """Return a mock SparkSession for a YARN cluster."""
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(mock_cluster_session(None))


def test_scratch_paths_are_unique_and_under_shared_dir():
    session = mock_cluster_session("hdfs:///shared/")
    first_path = scratch_path(session, "job")
    second_path = scratch_path(session, "job")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/hailgrid/job-"
    )


def test_materialize_writes_reliable_checkpoint(spark):
    df = materialize(spark.range(10))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert list(checkpoint_dir.glob("rdd-*/part-*"))
    assert df.count() == 10
