"""Tests for versioned tables, merges, load waves and constraints against Python reference results."""

import datetime as dt
import random
from collections import Counter
from dataclasses import replace

import pytest

from tableferry.operators.hierarchy import assign_waves
from tableferry.operators.merge import sync_with_snapshot
from tableferry.operators.validation import Constraints, validate_rows
from tableferry.operators.versions import (
    as_of,
    latest_per_key,
    get_new_versions,
    build_version_intervals,
)
from tableferry.plans.screening import load_parents_first
from tableferry.scratch import Scratch
from tests.support import collect_multiset, get_physical_plan

VERSION_SCHEMA = "k string, day date, h string"


def day(day_of_month):
    return dt.date(2024, 1, day_of_month)


@pytest.fixture
def history():
    rng = random.Random(1)
    column_values = [[None, "", *"abcdef"], [day(n) for n in range(2, 12)], "xyz"]
    return [tuple(map(rng.choice, column_values)) for _ in range(60)]


def test_latest_per_key_applies_partial_limit_before_shuffle(frame, as_files, history):
    plan = get_physical_plan(
        latest_per_key(
            as_files(frame(VERSION_SCHEMA, *history)), ["k"], "day desc", ["h"]
        )
    )
    assert "row_number(), 1, Partial" in plan


def test_snapshots_match_brute_force(frame, history):
    snapshot_dates = [day(n) for n in (9, 1, 2, 5, 5, 6, 20)]
    expected = {
        (snapshot_date, row[0]): (snapshot_date, *row)
        for snapshot_date in snapshot_dates
        for row in sorted(history, key=lambda row: row[1:])
        if row[1] <= snapshot_date
    }
    df = frame(VERSION_SCHEMA, *history, ("undated", None, "x"))
    assert collect_multiset(as_of(df, ["k"], "day", "h", snapshot_dates)) == Counter(
        expected.values()
    )


def test_version_intervals_match_daily_snapshots(frame, history):
    df = frame(VERSION_SCHEMA, *history)
    snapshot_dates = [day(n) for n in range(1, 13)]
    intervals = build_version_intervals(df, ["k"], "day", "h").collect()
    daily_rows = [
        (snapshot_date, row.k, row.h)
        for row in intervals
        for snapshot_date in snapshot_dates
        if row.valid_from <= snapshot_date < (row.valid_to or dt.date.max)
    ]
    assert Counter(daily_rows) == collect_multiset(
        as_of(df, ["k"], "day", "h", snapshot_dates).drop("day")
    )
    values_by_version = {(row.k, row.version_no): row.h for row in intervals}
    assert all(
        n == 1 or values_by_version[k, n - 1] != h
        for (k, n), h in values_by_version.items()
    )


def test_new_versions_continue_numbering_and_leave_late_records_unnumbered(frame):
    existing_df = frame(
        "k int, run int, v string, version_no int", (1, 1, "a", 1), (1, 3, "b", 2)
    )
    updates = [
        (1, 2, "old"),
        (1, 4, "b"),
        (1, 5, "a"),
        (1, 5, "a"),
        (1, 6, None),
        (1, 7, None),
    ]
    batch_df = frame("k int, run int, v string", *updates, (None, 4, None))
    new_versions_df = get_new_versions(batch_df, existing_df, ["k"], "run", ["v"])
    expected_versions = [(1, 5, "a", 3), (1, 6, None, 4), (None, 4, None, 1)]
    expected_late = [(1, 2, "old", None)]
    assert collect_multiset(new_versions_df) == Counter(
        expected_versions + expected_late
    )


def test_successive_snapshot_syncs_label_each_row_with_merge_action(frame):
    schema = "k int, v string"
    existing_df = frame(
        schema, (1, "a"), (1, "a"), (2, "a"), (2, None), (3, "a"), (3, "a"), (None, "a")
    )
    first_sync_df = sync_with_snapshot(
        frame(schema, (1, "a"), (2, "a"), (4, "a")), existing_df, ["k"]
    )
    actions = {
        1: "unchanged",
        2: "updated",
        3: "deleted",
        None: "deleted",
        4: "inserted",
    }
    assert collect_multiset(first_sync_df) == Counter(
        (key, "a", action) for key, action in actions.items()
    )

    second_sync_df = sync_with_snapshot(
        frame(schema, (2, "a"), (3, "a")), first_sync_df, ["k"]
    )
    actions = {
        1: "deleted",
        2: "unchanged",
        3: "inserted",
        None: "deleted",
        4: "deleted",
    }
    assert collect_multiset(second_sync_df) == Counter(
        (key, "a", action) for key, action in actions.items()
    )


def test_assigned_waves_match_hierarchy_depth(spark, frame):
    rng = random.Random(2)
    long_chain = {0: None, **{n: n - 1 for n in range(1, 70)}}
    cycles_and_orphans = {100: 100, 101: 102, 102: 103, 103: 101, 104: 999}
    parents = {**long_chain, **cycles_and_orphans}
    for node in range(200, 300):
        parents[node] = rng.choice([None, *cycles_and_orphans, *parents])

    def get_depth(node):
        for depth in range(len(parents)):
            if node in parents and parents[node] is None:
                return depth
            node = parents.get(node)
        return None

    with Scratch(spark) as scratch:
        waves_df = assign_waves(
            frame("id int, boss int", *parents.items()), "id", "boss", scratch
        )
        assert collect_multiset(waves_df) == Counter(
            (node, parent, get_depth(node)) for node, parent in parents.items()
        )


def test_deep_hierarchy_writes_one_partition_per_wave(spark, target, other_target):
    chain_df = spark.range(60).selectExpr("id", "nullif(id - 1, -1) AS boss")
    partitioned_target = replace(target, partition_by=["wave"])
    assert load_parents_first(
        chain_df, "id", "boss", partitioned_target, other_target
    ) == (60, 0)
    assert sorted(map(int, partitioned_target.partition_values(spark))) == list(
        range(60)
    )


def test_validate_rows_assigns_first_matching_outcome(frame):
    cases = [
        ((None, None, None, None), "bad_key"),
        ((1, None, None, None), "bad_date"),
        ((1, day(1), None, None), "missing_text"),
        ((1, day(1), "abc", None), "missing_value"),
        ((1, day(1), "ab ", 0), "too_long"),
        ((9, day(1), "a", 0), "known_key"),
        ((1, day(1), "🙂🙂", 0), "loaded"),
        ((1, day(1), "", 0), "repeated_key"),
    ]
    df = frame(
        "seq int, k int, born date, name string, grade int",
        *((seq, *row) for seq, (row, _) in enumerate(cases)),
    )
    constraints = Constraints(["k"], ["grade", "name", "born"], {"name": 2})
    validated_df = validate_rows(
        df, frame("k int", 9, 9, None), constraints, "seq"
    ).orderBy("seq")
    assert [row.outcome for row in validated_df.collect()] == [
        outcome for _, outcome in cases
    ]
