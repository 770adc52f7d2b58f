"""Tests for landing file ingestion and stream recovery after a crash between write and checkpoint."""

from collections import Counter
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tableferry import Delta, FileSource, FileTarget, Load, SettingsError
from tableferry.functions.lines import CsvLayout, JsonLayout
from tableferry.plans.landing import read_landing_lines, load_lines
from tableferry.streaming import (
    stream_lines,
    stream_load,
    stream_totals,
    stream_versions,
)
from tableferry.streaming.replay import assign_deliveries_by_range, replay
from tableferry.targets.commits import TableFolder
from tests.support import collect_multiset

SCHEMA = "k int, n int"
FIRST = [(1, 1), (1, 1), (2, 2)]
SECOND = [(1, 3), (2, 2), (None, 4)]


def appending(stream, target, progress):
    return stream_load(Load(stream, target), progress)


def delta_loading(stream, target, progress):
    return stream_load(Load(stream, target, "delta", drop_repeats=True), progress)


def upserting(stream, target, progress):
    return stream_load(
        Load(stream, target, "upsert", delta=Delta(["k"]), version=["n"]), progress
    )


def versioning(stream, target, progress):
    return stream_versions(
        stream.withColumn("v", stream.n), target, ["k"], "n", ["v"], progress
    )


def totalling(stream, target, progress):
    def sum_by_key(batch_df):
        return batch_df.groupBy("k").sum("n").toDF("k", "n")

    return stream_totals(stream, sum_by_key, ["k"], target, progress)


@pytest.fixture
def crashing(monkeypatch):
    """Return a helper that runs a query and fails it right after its next write commits."""
    original_commit = TableFolder.commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped")

    def run_until_crash(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(TableFolder, "commit", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                start_query().awaitTermination()

    return run_until_crash


@pytest.mark.parametrize(
    "job, expected",
    [
        (appending, FIRST + SECOND),
        (delta_loading, set(FIRST + SECOND)),
        (upserting, SECOND),
        (versioning, set(FIRST + SECOND)),
        (totalling, [(1, 5), (2, 4), (None, 4)]),
    ],
)
def test_replayed_batch_is_applied_exactly_once(
    spark, frame, target, tmp_path, crashing, job, expected
):
    source = FileSource(str(tmp_path / "in"), schema=SCHEMA)

    def start_query():
        return job(source.stream(spark), target, str(tmp_path / "progress"))

    frame(SCHEMA, *FIRST).write.parquet(source.path)
    start_query().awaitTermination()
    frame(SCHEMA, *SECOND).write.parquet(source.path, mode="append")
    crashing(start_query)
    start_query().awaitTermination()
    assert collect_multiset(target.read(spark).select("k", "n")) == Counter(expected)


def test_late_records_fail_stream_unless_late_target_is_set(
    spark, frame, target, other_target, tmp_path
):
    schema = "k int, n int, v string"
    target.append(frame(f"{schema}, version_no int", (1, 1, "a", 1), (1, 5, "b", 2)))
    source = FileSource(str(tmp_path / "in"))
    checkpoint_dir = str(tmp_path / "progress")
    frame(schema, (1, 1, "a"), (1, 3, "late"), (1, 5, "b"), (1, 6, "c")).write.parquet(
        source.path
    )
    args = source.stream(spark), target, ["k"], "n", ["v"], checkpoint_dir
    with pytest.raises(StreamingQueryException, match="1 rows are older"):
        stream_versions(*args).awaitTermination()
    stream_versions(*args, late=other_target).awaitTermination()
    assert collect_multiset(other_target.read(spark)) == {(1, 3, "late"): 1}
    assert collect_multiset(target.read(spark).select("n", "version_no")) == Counter(
        [(1, 1), (5, 2), (6, 3)]
    )


def test_stream_with_new_checkpoint_is_not_treated_as_replay(
    spark, frame, target, tmp_path
):
    source = FileSource(str(tmp_path / "in"))
    frame("k int", 1).write.parquet(source.path)
    for checkpoint_dir in ("first", "second"):
        appending(
            source.stream(spark), target, str(tmp_path / checkpoint_dir)
        ).awaitTermination()
    assert collect_multiset(target.read(spark)) == {1: 2}


def test_stream_load_rejects_overwrite_mode(frame, target):
    with pytest.raises(SettingsError):
        stream_load(Load(frame("k int"), target, "overwrite"), "unused")


def test_replay_delivers_all_rows_in_order(frame):
    df = frame("task string", *"fbdbcae", None)
    batches = []

    def start_query(stream, progress):
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_multiset(batch_df))
        )
        return writer.trigger(availableNow=True).start(checkpointLocation=progress)

    replay(df, assign_deliveries_by_range(df, "task", 3), start_query)
    assert batches == [Counter([None, *"abb"]), Counter("cd"), Counter("ef")]


@pytest.fixture
def land(tmp_path):
    """Return a helper that adds a file to a dataset's landing folder. Malformed lines are synthetic."""
    file_numbers = count(1)
    (tmp_path / "landing").mkdir()

    def write_file(dataset, *lines):
        dataset_dir = tmp_path / "landing" / f"dataset={dataset}"
        dataset_dir.mkdir(exist_ok=True)
        (dataset_dir / f"{next(file_numbers)}.txt").write_text("\n".join(lines))

    return write_file


def test_malformed_json_is_quarantined_with_raw_text(
    spark, land, target, other_target, tmp_path
):
    malformed = [
        '{"k": 1}{"k": 2}',
        '{"k": 1} x',
        '{"k": "1"}',
        '[{"k": 1}]',
        '{"k": 1,}',
        '{"k":',
    ]
    land("007", '{"k": 1, "in": {"v": "a"}}', "{ }", " ", *malformed)
    load = Load(read_landing_lines(spark, str(tmp_path / "landing")), target)
    assert load_lines(
        spark, load, JsonLayout("k int, in struct<v:string>"), other_target
    ) == (2, 6)
    assert collect_multiset(target.read(spark)) == {
        ("007", "1.txt", 1, "a"): 1,
        ("007", "1.txt", None, None): 1,
    }
    assert collect_multiset(other_target.read(spark)) == Counter(
        ("007", "1.txt", line) for line in malformed
    )


def test_landing_files_are_routed_exactly_once_after_crash(
    spark, land, tmp_path, crashing
):
    def get_target(name):
        return FileTarget(str(tmp_path / name))

    lines_df = read_landing_lines(spark, str(tmp_path / "landing"), stream=True)

    def start_query():
        layout = CsvLayout(["k", "v"])
        checkpoint_dir = str(tmp_path / "progress")
        return stream_lines(
            lines_df,
            layout,
            get_target,
            get_target("rejects"),
            get_target("tallies"),
            checkpoint_dir,
        )

    land("north", "k,v", '1,"a,b"', '2,"cut')
    land("south", "3,", "", "4,5,6")
    crashing(start_query)
    start_query().awaitTermination()

    assert collect_multiset(get_target("north").read(spark)) == {("1", "a,b"): 1}
    assert collect_multiset(get_target("south").read(spark)) == {("3", None): 1}
    expected_rejects = [("north", "1.txt", '2,"cut'), ("south", "2.txt", "4,5,6")]
    assert collect_multiset(get_target("rejects").read(spark)) == Counter(
        expected_rejects
    )
    expected_counts = [("north", "1.txt", 1, 1, 1), ("south", "2.txt", 1, 1, 1)]
    assert collect_multiset(get_target("tallies").read(spark)) == Counter(
        expected_counts
    )
