"""Scratch directories are created under the shared checkpoint directory, and each job deletes only its own."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from marketlake.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_checkpoint_dir,
)
from marketlake.threads import run_concurrently


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 5


def test_missing_checkpoint_dir_raises_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(session)


def test_scratch_scope_deletes_only_its_own_dirs_even_on_failure(spark):
    unscoped_dir = create_scratch_dir(spark, "earlier")
    with scratch_scope(spark):
        outer_dir = create_scratch_dir(spark, "outer")
        with pytest.raises(InterruptedError), scratch_scope(spark):
            inner_dirs = [
                create_scratch_dir(spark, "inner"),
                *run_concurrently(spark, lambda: create_scratch_dir(spark, "thread")),
            ]
            assert all(Path(path).exists() for path in inner_dirs)
            raise InterruptedError
        assert not any(Path(path).exists() for path in inner_dirs)
        assert Path(outer_dir).exists()
    assert not Path(outer_dir).exists()
    assert Path(unscoped_dir).exists()
