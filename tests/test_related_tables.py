"""Tests for loads that keep two tables consistent, including interruptions before each commit."""

from collections import Counter
from contextlib import contextmanager, suppress

import pytest

from tableferry import CatalogTarget, FileTarget, SettingsError
from tableferry.plans.summaries import Summary, refresh_summary
from tableferry.plans.waiting import PendingRowBuffer
from tableferry.targets.commits import TableFolder
from tests.support import collect_multiset, list_data_files, measure_peak_task_memory

LINES_SCHEMA = "k int, n int, g string, amount int"
SUMMARY = Summary(["k"], ["n"], ["g"], {"total": "amount"})


@pytest.fixture
def stopped_after(monkeypatch):
    """Return a context manager that allows ``num_commits`` commits and aborts at the next one."""
    original_commit = TableFolder.commit

    def interrupt(*_):
        raise KeyboardInterrupt

    @contextmanager
    def interrupt_after(num_commits):
        commits = iter([original_commit] * num_commits)
        with monkeypatch.context() as patch, suppress(KeyboardInterrupt):
            patch.setattr(
                TableFolder, "commit", lambda *args: next(commits, interrupt)(*args)
            )
            yield

    return interrupt_after


def test_correction_retracts_previous_amount(
    spark, frame, target, other_target, any_size
):
    first_batch = [(1, None, "a", 10), (2, 1, "b", 5), (2, 1, "b", 5)]
    first_batch += [(3, 2, None, None), (None, 1, "b", 1)]
    second_batch = [(1, 1, "b", 20), (3, 1, "old", 9), (None, 2, "b", 2)]
    entry_counts = [
        refresh_summary(frame(LINES_SCHEMA, *batch), SUMMARY, target, other_target)
        for batch in ([], first_batch, second_batch, first_batch)
    ]
    assert entry_counts == [0, 4, 4, 0]
    assert collect_multiset(target.read(spark)) == {("b", 3, 27): 1, (None, 1, 0): 1}


def test_interrupted_refresh_recovers_on_next_run(
    spark, frame, target, other_target, stopped_after
):
    refresh_summary(frame(LINES_SCHEMA, (1, 1, "a", 1)), SUMMARY, target, other_target)
    with stopped_after(1):
        refresh_summary(
            frame(LINES_SCHEMA, (1, 2, "b", 2)), SUMMARY, target, other_target
        )
    assert collect_multiset(target.read(spark)) == {("a", 1, 1): 1}
    refresh_summary(frame(LINES_SCHEMA, (2, 1, "b", 4)), SUMMARY, target, other_target)
    assert collect_multiset(target.read(spark)) == {("b", 2, 6): 1}


@pytest.mark.parametrize("writes", range(4))
def test_pending_rows_are_released_exactly_once_despite_interruption(
    spark, frame, target, other_target, tmp_path, stopped_after, writes
):
    parents = FileTarget(str(tmp_path / "parents"))
    buffer = PendingRowBuffer(target, other_target, parents, ["k"])
    assert buffer.release(spark) == 0
    assert [
        buffer.load(frame("k int", None, 1, 1, 2), label="a") for _ in range(2)
    ] == [1, 0]
    initial_files = list_data_files(other_target)
    buffer.load(frame("k int", 3))
    unaffected_files = list_data_files(other_target) - initial_files

    parents.append(frame("k int", 1, 1, None))
    with stopped_after(writes):
        buffer.release(spark)
    parents.append(frame("k int", 2))
    buffer.release(spark)
    assert buffer.release(spark) == 0
    assert collect_multiset(target.read(spark)) == Counter([None, 1, 1, 2])
    assert (
        collect_multiset(other_target.read(spark)) == {(3, None): 1}
        and list_data_files(other_target) == unaffected_files
    )


def test_buffer_load_task_memory_does_not_scale_with_row_count(spark, frame, tmp_path):
    parents = FileTarget(str(tmp_path / "parents"))
    parents.append(frame("k bigint", 0))

    def measure_load_memory(num_rows):
        df = spark.range(0, num_rows, 1, 1).selectExpr(
            "id % 2 AS k", "repeat('x', 2000) AS note"
        )
        target, pending = (
            FileTarget(str(tmp_path / f"{name}-{num_rows}")) for name in "tw"
        )
        peak_memory = measure_peak_task_memory(
            spark, lambda: PendingRowBuffer(target, pending, parents, ["k"]).load(df)
        )
        assert (
            target.read(spark).count() == pending.read(spark).count() == num_rows // 2
        )
        return peak_memory

    assert measure_load_memory(100_000) < 1.5 * measure_load_memory(100)


def test_rows_stay_pending_until_parent_matches_full_composite_key(
    spark, frame, as_files, target, other_target, tmp_path, any_size
):
    keys = [(a, b) for a in [None, *range(10)] for b in [None, "", "x", "y"]]
    parents = FileTarget(str(tmp_path / "parents"))
    buffer = PendingRowBuffer(target, other_target, parents, ["A", "b"])
    parents.append(frame("a bigint, b string", *keys[::3] * 2))
    buffer.load(as_files(frame("a int, b string", *keys * 3)), {"run": 1})
    parents.append(frame("a bigint, b string", *keys[1::3]))
    buffer.release(spark, {"run": 2})

    run_by_key = {
        key: 1 if None in key else [1, 2, None][i % 3] for i, key in enumerate(keys)
    }
    assert collect_multiset(target.read(spark)) == {
        (*key, run): 3 for key, run in run_by_key.items() if run
    }
    assert collect_multiset(other_target.read(spark)) == {
        (*key, None, None): 3 for key in keys if not run_by_key[key]
    }


def test_buffer_requires_target_with_commit_label_support(target):
    with pytest.raises(SettingsError):
        PendingRowBuffer(CatalogTarget("t"), target, target, ["k"])
