"""The shared work folder comes from the session."""

from __future__ import annotations

from shoplens.session import checkpoint_dir, work_path


def test_checkpoint_dir_is_read_from_the_session(spark):
    current = spark.sparkContext.getCheckpointDir()
    assert current and checkpoint_dir(spark) == current
    assert work_path(spark, "a", "b") == current.rstrip("/") + "/a/b"
