"""Tests for path handling, shared scratch storage and concurrent execution."""

from pathlib import Path
from threading import Barrier
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from tableferry import SettingsError
from tableferry.scratch import Scratch, get_shared_folder
from tableferry.session import run_concurrently
from tableferry.storage import join_uri, read_text


@pytest.mark.parametrize(
    "base, name, joined",
    [
        ("s3://bucket/path/", "/table", "s3a://bucket/path/table"),
        ("S3://bucket", "table", "s3a://bucket/table"),
        ("hdfs://host/s3://x", "", "hdfs://host/s3://x"),
        ("/data", "a/b", "/data/a/b"),
    ],
)
def test_join_uri_uses_single_slash(base, name, joined):
    assert join_uri(base, name) == joined


def test_read_text_accepts_path_or_uri(spark, tmp_path):
    file = tmp_path / "query.sql"
    file.write_text("SELECT 'é'", encoding="utf-8")
    assert (
        read_text(spark, str(file)) == read_text(spark, file.as_uri()) == "SELECT 'é'"
    )
    with pytest.raises(FileNotFoundError):
        read_text(spark, (tmp_path / "missing").as_uri())


def mock_cluster_session(settings):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(conf=Mock(get=settings.get, getAll=settings), sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(mock_cluster_session({"spark.checkpoint.dir": "s3://b/w"}))
        == "s3a://b/w"
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    shared_dir = Path(urlsplit(get_shared_folder(spark)).path)
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        df, odd_count = scratch.store(spark.range(10), counting="id % 2 = 1")
        table_dir = Path(urlsplit(df.inputFiles()[0]).path).parent
        assert (df.count(), odd_count, table_dir.parent) == (10, 5, shared_dir)
        raise ZeroDivisionError
    assert shared_dir.exists() and not table_dir.exists()


def test_threads_run_concurrently_and_inherit_scheduler_pool(spark):
    context = spark.sparkContext
    barrier = Barrier(3, timeout=30)

    def run_task(task_id):
        barrier.wait()
        return task_id, context.getLocalProperty("spark.scheduler.pool")

    context.setLocalProperty("spark.scheduler.pool", "loads")
    try:
        assert run_concurrently(spark, run_task, range(3), 3) == [
            (n, "loads") for n in range(3)
        ]
    finally:
        context.setLocalProperty("spark.scheduler.pool", None)
