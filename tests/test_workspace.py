"""Tests for checkpoint locations, checkpoint cleanup and restoring session config."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from snaptide.session import unless_set
from snaptide.workspace import (
    CHECKPOINT_DIR_KEY,
    CheckpointScope,
    materialize,
    materialized,
    get_checkpoint_root,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_materialized_deletes_only_its_own_checkpoint(spark):
    source_df = materialize(spark.range(3))
    with materialized(source_df) as checkpoint_df:
        checkpoint_dir = Path(urlparse(checkpoint_df.inputFiles()[0]).path).parent
        assert checkpoint_dir.exists()
    assert not checkpoint_dir.exists()
    assert source_df.count() == 3


def test_checkpoint_scope_deletes_replaced_checkpoint_and_cleans_up_on_exit(spark):
    with CheckpointScope() as scope:
        first_df = scope.write(spark.range(3))
        second_df = scope.write(first_df, replacing=first_df)
        checkpoint_dirs = [
            Path(urlparse(df.inputFiles()[0]).path).parent
            for df in (first_df, second_df)
        ]
        assert [path.exists() for path in checkpoint_dirs] == [False, True]
    assert not checkpoint_dirs[1].exists()


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_root(cluster_session)


def test_unless_set_preserves_explicit_settings_and_restores_config(spark):
    session = spark.newSession()
    with unless_set(
        session,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "5"},
    ):
        assert session.conf.get("spark.sql.shuffle.partitions") == "8"
        assert session.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert session.conf.get("spark.sql.files.maxRecordsPerFile", None) is None
