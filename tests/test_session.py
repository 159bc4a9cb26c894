"""Tests for scratch paths and concurrent execution of actions."""

from unittest.mock import Mock

import pytest

from skyledger.session import run_concurrently, new_scratch_path


def session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.side_effect = [None, "file:/made/up"]
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "label")
    second_path = new_scratch_path(spark, "label")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir") + "/label-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(session_without_checkpoint_dir("yarn"), "label")


def test_local_session_falls_back_to_temp_dir():
    assert new_scratch_path(
        session_without_checkpoint_dir("local[2]"), "label"
    ).startswith("file:/made/up/label-")


def test_run_concurrently_raises_only_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
