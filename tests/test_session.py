"""Test session defaults, scratch space and concurrent actions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from orderlake.scratch import new_scratch_path, get_scratch_root
from orderlake.session import apply_defaults, run_concurrently
from orderlake.sources.files import HadoopPath, validate_folder_name


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://lake/scratch/"}
    )
    assert new_scratch_path(session, "rows").startswith("hdfs://lake/scratch/rows-")
    assert session.sparkContext.getCheckpointDir() == "hdfs://lake/scratch/"


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn", {}))


def test_local_session_reuses_one_temp_dir():
    session = make_stub_session("local[2]", {})
    assert Path(get_scratch_root(session)).is_dir()
    assert get_scratch_root(session) == get_scratch_root(session)


def test_apply_defaults_preserves_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    apply_defaults(session)
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )


def test_all_concurrent_actions_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(1 / divisor), range(20))
    assert len(results) == 19


def test_working_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "keep.txt").touch()
    with pytest.raises(KeyError), HadoopPath(
        spark, str(tmp_path)
    ).working_folder() as folder:
        (folder / "note").write_text("scratch")
        raise KeyError
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


@pytest.mark.parametrize("name", ["", "..", "a/b", "*", "_hidden", "a\n"])
def test_unsafe_folder_names_are_rejected(name):
    with pytest.raises(ValueError):
        validate_folder_name(name)
