"""Tests for checkpoint directory resolution and cleanup of intermediate data."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from caseledger.workspace import materialized, get_checkpoint_dir, temporary_folder


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    checkpoint_dirs = [None]
    spark_context = Mock(master=master, setCheckpointDir=checkpoint_dirs.append)
    spark_context.getCheckpointDir = lambda: checkpoint_dirs[-1]
    return Mock(conf=conf, sparkContext=spark_context)


def test_uses_configured_checkpoint_dir():
    cluster_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_checkpoint_dir(cluster_session) == "hdfs:///scratch"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session(master, {}))


def test_local_mode_creates_and_reuses_one_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = make_mock_session("local[*]", {})
    assert {
        get_checkpoint_dir(local_session),
        get_checkpoint_dir(local_session),
    } == set(map(str, tmp_path.iterdir()))


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
        [temp_dir] = {
            Path(file.removeprefix("file:")).parent.resolve()
            for file in df.inputFiles()
        }
        assert temp_dir.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
    assert not temp_dir.exists()


def test_temporary_folder_is_removed_on_error(spark):
    with pytest.raises(KeyError), temporary_folder(spark, "trial") as temp_dir:
        spark.range(3).write.parquet(temp_dir)
        raise KeyError
    assert not Path(temp_dir.removeprefix("file:")).exists()
