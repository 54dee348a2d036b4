"""Tests for checkpoint folders and storage of intermediate results."""

import tempfile
from types import SimpleNamespace

import pytest

from accesslens.sources import filesystem
from accesslens.sources.workspace import (
    RollingTable,
    materialize,
    output_folder,
    session_checkpoint_folder,
)


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_folder():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert session_checkpoint_folder(session) == "hdfs:///shared"


def test_cluster_without_checkpoint_config_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session_checkpoint_folder(fake_cluster_session({}))


def test_local_session_without_checkpoint_config_reuses_one_temp_folder(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=spark_context)
    assert session_checkpoint_folder(session) == session_checkpoint_folder(session)
    assert checkpoint_dirs[1:] == [str(folder) for folder in tmp_path.iterdir()]


def test_materialized_results_are_read_from_checkpoint_folder(spark):
    (input_file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert (
        filesystem.absolute_path(spark, session_checkpoint_folder(spark)) in input_file
    )


def test_output_folder_is_unique_per_run_unless_specified(spark):
    assert output_folder(spark, None, "job") != output_folder(spark, None, "job")
    assert output_folder(spark, "chosen", "job") == "chosen"


def test_rolling_table_deletes_previous_version(spark):
    table = RollingTable()
    first_df = table.store(spark.range(3).coalesce(1))
    (input_file,) = first_df.inputFiles()
    assert table.store(first_df.filter("id > 0")).count() == 2
    assert filesystem.count_matches(spark, input_file) == 0
