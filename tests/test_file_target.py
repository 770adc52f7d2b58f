"""Tests for file targets: lossless round trips, write failures and crash recovery."""

import datetime as dt
import shutil
import threading
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tableferry import (
    CatalogTarget,
    FileTarget,
    Load,
    LoadError,
    SchemaMismatch,
    SettingsError,
    TargetMissing,
    run_load,
)
from tableferry.storage import FileSystem
from tableferry.targets.commits import TableFolder
from tests.odd_tables import TEXTS
from tests.support import collect_multiset, list_data_files, fail_first_task_attempt

FORMATS = ["parquet", "orc", "json", "csv"]
SPARK_ERRORS = (Py4JJavaError, PySparkException)


class SimulatedCrash(BaseException):
    """Raised to simulate abrupt process termination."""


def stop(*_):
    raise SimulatedCrash


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_values_and_types(spark, frame, target, file_format):
    timestamp = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
    df = frame(
        "text string, id bigint, at timestamp_ntz, day date, amount decimal(12,2)",
        *(
            (text, 2**63 - 1, timestamp, dt.date(1900, 1, 1), Decimal("-0.10"))
            for text in TEXTS
        ),
        (None,) * 5,
    )
    target = replace(target, format=file_format)
    assert target.append(df) == len(TEXTS) + 1
    assert target.read(spark).dtypes == df.dtypes
    assert collect_multiset(target.read(spark)) == collect_multiset(df)


def test_append_matches_columns_by_name_and_rejects_extra_columns(spark, frame, target):
    target.create(spark, "a bigint, b string, c date")
    target.append(frame("B string, a int", ("x", 1)))
    assert collect_multiset(target.read(spark)) == {(1, "x", None): 1}
    with pytest.raises(SchemaMismatch, match="no column d"):
        target.append(frame("a int, d int", (1, 2)))


def test_distinguishes_missing_table_from_empty_or_corrupt_table(spark, frame, target):
    assert target.schema(spark) is None
    with pytest.raises(TargetMissing):
        target.read(spark)
    # Write a deliberately corrupt Parquet file.
    Path(target.path).mkdir()
    Path(target.path, "part-0.parquet").write_text("not parquet")
    with pytest.raises(SPARK_ERRORS):
        run_load(spark, Load(frame("k int", 1), target, "delta"))
    assert list_data_files(target) == {"part-0.parquet"}


def test_empty_append_writes_no_data_files(spark, frame, target):
    assert target.append(frame("k int")) == 0
    assert list_data_files(target) == set()
    assert target.read(spark).dtypes == [("k", "int")]


def test_labeled_append_is_idempotent(spark, frame, target):
    df = frame("k int", 1, 2)
    assert [target.append(df, label) for label in ["a/b", "a/b", "a", None]] == [
        2,
        0,
        2,
        2,
    ]
    assert target.has_loaded(spark, "a/b") and not target.has_loaded(spark, "b")


def test_task_retries_do_not_duplicate_rows_or_inflate_row_count(spark, target):
    assert target.append(fail_first_task_attempt(spark.range(0, 1000, 1, 2))) == 1000
    assert collect_multiset(spark.read.parquet(target.path)) == Counter(range(1000))


def test_partition_columns_preserve_type_and_position(spark, frame, target):
    df = frame("code string, k int", ("007", 1), ("a/b c", 2), (None, 3))
    replace(target, partition_by=["code"]).append(df)
    assert collect_multiset(target.read(spark)) == collect_multiset(df)


def test_rejects_empty_string_partition_value(spark, frame, target):
    df = frame("code string, k int", ("", 1), ("a", 2))
    with pytest.raises(LoadError, match="would be stored as null"):
        replace(target, partition_by=["code"]).append(df)
    assert list_data_files(target) == set()
    with pytest.raises(LoadError, match="would be stored as null"):
        CatalogTarget("by_code", partition_by=["code"]).append(df)


def test_moves_files_into_existing_partition_in_parallel(spark, target, monkeypatch):
    target = replace(target, options={"maxRecordsPerFile": "1"}, partition_by=["p"])
    df = spark.range(64).selectExpr("id", "1 AS p")
    original_move = FileSystem.move
    thread_ids = set()
    target.append(df.limit(1))

    def move(*args):
        thread_ids.add(threading.get_ident())
        original_move(*args)

    monkeypatch.setattr(FileSystem, "move", move)
    target.append(df)
    assert len(list_data_files(target)) == 65 and len(thread_ids) > 2


def test_cleanup_deletes_only_replaced_files_from_current_run(
    spark, frame, target, monkeypatch
):
    frame("k int", 1).coalesce(1).write.parquet(target.path)
    (external_file,), target = list_data_files(target), replace(
        target, keep_replaced=False
    )
    for key in 2, 3:
        target.overwrite(frame("k int", key))
    assert [file.name for file in Path(target.path).glob("_replaced/*/part-*")] == [
        external_file
    ]

    orphaned_dir = Path(target.path, "_incoming", "killed")
    orphaned_dir.mkdir()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TableFolder, "move_in", stop)
        target.append(frame("k int", 4))
    assert [uri for uri in target.leftovers(spark) if "_incoming" in uri] == [
        str(orphaned_dir)
    ]
    assert collect_multiset(target.read(spark)) == {3: 1, 4: 1}


def test_append_uses_existing_partition_layout(spark, frame, target):
    df = frame("k int, p int, q int", (1, 1, 1), (2, 2, 2))
    df.write.partitionBy("p", "q").parquet(target.path)
    target.append(df)
    assert collect_multiset(spark.read.parquet(target.path)) == {
        (1, 1, 1): 2,
        (2, 2, 2): 2,
    }
    with pytest.raises(SettingsError, match="partitioned by p, q"):
        replace(target, partition_by=["q"]).append(df)


def test_partition_overwrite_preserves_files_in_other_partitions(spark, frame, target):
    schema, target = "k int, p int, q int", replace(target, partition_by=["p", "q"])
    target.append(frame(schema, (1, 1, 1), (2, 1, 2), (3, 2, 1)))
    untouched_files = {
        file for file in list_data_files(target) if not file.startswith("p=1/q=1/")
    }
    target.overwrite_partitions(frame(schema, (4, 1, 1), (5, 3, 1)))
    assert collect_multiset(target.read(spark).select("k")) == Counter([2, 3, 4, 5])
    assert untouched_files < list_data_files(target)


def test_partition_overwrite_requires_partitioned_table(frame, target):
    with pytest.raises(SettingsError):
        target.overwrite_partitions(frame("k int", 1))


def test_gather_option_writes_one_file_per_small_partition(spark, target):
    df = spark.range(0, 400, 1, 4).selectExpr("id", "id % 40 AS p")
    replace(target, partition_by=["p"], gather=True).append(df)
    assert len(list_data_files(target)) == 40
    assert collect_multiset(target.read(spark)) == collect_multiset(df)


def test_overwrite_supports_reading_from_same_table(spark, frame, target):
    target.append(frame("k int", 1, 2))
    target.overwrite(target.read(spark).selectExpr("string(k + 1) AS next"))
    assert collect_multiset(target.read(spark)) == {"2": 1, "3": 1}


@pytest.mark.parametrize("file_format", FORMATS)
def test_added_columns_read_as_null_without_rewriting_files(
    spark, frame, target, file_format
):
    target = replace(target, format=file_format, partition_by=["p"])
    target.append(frame("k int, p int", (1, 1)))
    original_files = list_data_files(target)
    target.add_columns(spark, StructType.fromDDL("v string"))
    target.append(frame("v string, k int, p int", ("x", 2, 1)))
    assert collect_multiset(target.read(spark)) == {(1, 1, None): 1, (2, 1, "x"): 1}
    assert original_files < list_data_files(target)


EXPECTED_BY_WRITE_METHOD = {
    FileTarget.append: [1, 2, 3, 4],
    FileTarget.overwrite: [3, 4],
    FileTarget.overwrite_partitions: [2, 3, 4],
}


@pytest.fixture
def two_partitions(frame, target):
    replace(target, partition_by=["p"]).append(frame("k int, p int", (1, 1), (2, 2)))
    return target


@pytest.mark.parametrize("write", EXPECTED_BY_WRITE_METHOD)
def test_failed_write_leaves_table_unchanged(spark, two_partitions, write):
    original_files = list_data_files(two_partitions)
    df = spark.range(0, 4, 1, 4).selectExpr(
        "int(if(id = 3, raise_error('bad'), id)) k", "1 p"
    )
    with pytest.raises(SPARK_ERRORS):
        write(two_partitions, df)
    assert list_data_files(two_partitions) == original_files
    assert collect_multiset(two_partitions.read(spark)) == {(1, 1): 1, (2, 2): 1}


def test_write_partitions_commits_all_partitions_atomically(
    spark, frame, two_partitions
):
    failing_df = spark.range(2).selectExpr("int(if(id = 1, raise_error('bad'), id)) k")
    with pytest.raises(SPARK_ERRORS):
        two_partitions.write_partitions({1: frame("k int", 3), 2: failing_df})
    assert two_partitions.leftovers(spark) == {}

    partition_dfs = {
        None: frame("k int", 4, 4),
        2: frame("k int", 5),
        3: frame("k int"),
    }
    assert [
        two_partitions.write_partitions(partition_dfs, label="a") for _ in range(2)
    ] == [3, 0]
    assert collect_multiset(two_partitions.read(spark)) == {
        (1, 1): 1,
        (2, 2): 1,
        (4, None): 2,
        (5, 2): 1,
    }
    assert two_partitions.partition_values(spark) == ["1", "2"]


@pytest.mark.parametrize("write", EXPECTED_BY_WRITE_METHOD)
def test_write_is_atomic_when_crashing_at_each_file_move(
    spark, frame, two_partitions, tmp_path, monkeypatch, write
):
    original_move, states = FileSystem.move, []
    for num_moves in count():
        table = FileTarget(
            str(shutil.copytree(two_partitions.path, tmp_path / f"t{num_moves}"))
        )
        moves = iter([original_move] * num_moves)
        with monkeypatch.context() as patch:
            patch.setattr(FileSystem, "move", lambda *args: next(moves, stop)(*args))
            try:
                write(table, frame("k int, p int", (3, 1), (4, 3)))
                break
            except SimulatedCrash:
                pass
        states.append(sorted(row.k for row in table.read(spark).collect()))

    # The first move publishes the commit record.
    assert len(states) > 3
    assert states == [[1, 2]] + [EXPECTED_BY_WRITE_METHOD[write]] * (len(states) - 1)


def test_crash_between_copy_and_delete_does_not_duplicate_rows(
    spark, frame, target, monkeypatch
):
    def copy_and_crash(folder, staging_dir, file_names):
        shutil.copy(Path(staging_dir, file_names[0]), folder.uri)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TableFolder, "move_in", copy_and_crash)
        target.append(frame("k int", 1, 2, 3))
    assert collect_multiset(target.read(spark)) == Counter([1, 2, 3])
