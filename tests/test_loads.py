"""Tests for write modes on each target type and for multi-dataset jobs."""

import uuid
from collections import Counter
from dataclasses import replace

import pytest

from tableferry import (
    CatalogTarget,
    DatabaseTarget,
    Delta,
    FileSource,
    FileTarget,
    IncompleteJob,
    Load,
    SchemaMismatch,
    SettingsError,
    TargetExists,
    Watermark,
    run_job,
    run_load,
)
from tableferry.plans.job import JobJournal
from tests.support import collect_multiset, get_physical_plan


@pytest.fixture
def catalog_target():
    return CatalogTarget(f"t{uuid.uuid4().hex}")


@pytest.fixture(params=["files", "catalog", "database"])
def any_target(request, target, catalog_target):
    if request.param == "database":
        return DatabaseTarget(request.getfixturevalue("database"), "t")
    return target if request.param == "files" else catalog_target


@pytest.fixture
def absent(tmp_path):
    return FileSource(str(tmp_path / "absent"))


def get_statuses(report):
    return [
        (outcome.dataset, outcome.status, outcome.rows_written)
        for outcome in report.outcomes
    ]


def test_write_modes_are_consistent_across_targets(spark, frame, any_target):
    def load_and_collect(mode, *keys):
        run_load(spark, Load(frame("k int", *keys), any_target, mode))
        return collect_multiset(any_target.read(spark))

    assert load_and_collect("error", 1, None) == Counter([1, None])
    assert load_and_collect("Append", 1) == Counter([1, 1, None])
    assert load_and_collect("DELTA", 1, 2, 2, None) == Counter([1, 1, 2, 2, None])
    assert load_and_collect("overwrite", 3) == {3: 1}
    with pytest.raises(TargetExists):
        load_and_collect("errorifexists", 4)
    assert load_and_collect("ignore", 4) == {3: 1}
    assert load_and_collect("overwrite") == {}


def test_new_columns_are_rejected_dropped_or_added(spark, frame, catalog_target):
    catalog_target.append(frame("k int", 1))
    load = Load(frame("v string, k int", ("x", 2)), catalog_target)
    with pytest.raises(SchemaMismatch):
        run_load(spark, load)
    run_load(spark, replace(load, trim_to_target=True))
    run_load(spark, replace(load, widen_target=True))
    assert collect_multiset(catalog_target.read(spark)) == Counter(
        [(1, None), (2, None), (2, "x")]
    )


def test_schema_evolution_does_not_add_hash_column(spark, frame, target):
    target.append(frame("k int", 1))
    source_df = frame("k int, v string, row_hash string", (1, "a", "h"), (2, "b", "h"))
    run_load(
        spark, Load(source_df, target, "delta", delta=Delta(["k"]), widen_target=True)
    )
    assert collect_multiset(target.read(spark)) == {(1, None): 1, (2, "b"): 1}


def test_delta_load_does_not_shuffle_bucketed_target(
    spark, catalog_target, conf, monkeypatch
):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    target = replace(catalog_target, bucket_by=["k"], buckets=8)
    target.append(spark.range(1000).toDF("k"))
    payload_exprs = [f"string(id + {n}) AS c{n}" for n in range(9)]
    source_df = spark.range(1002).selectExpr("nullif(id, -1) AS k", *payload_exprs)
    appended_dfs = []
    monkeypatch.setattr(
        CatalogTarget, "append", lambda _, df, label: appended_dfs.append(df)
    )
    run_load(
        spark, Load(source_df, target, "delta", delta=Delta(["k"]), trim_to_target=True)
    )

    (new_df,) = appended_dfs
    assert (
        "Bucketed: true" in get_physical_plan(new_df)
        and get_physical_plan(new_df).count("hashpartitioning") == 1
    )
    assert len(target.read(spark).inputFiles()) == 8
    assert collect_multiset(new_df) == {1000: 1, 1001: 1}


def test_load_applies_transformations_in_order(spark, frame, target):
    load = Load(
        frame(
            "id string, day string",
            ("1", "02/01/2024"),
            ("1", "02/01/2024"),
            ("x", None),
        ),
        target,
        row_filter="day IS NOT NULL",
        formats={"day": "dd/MM/yyyy"},
        renames={"id": "k", "day": "on"},
        constants={"run": "7"},
        casts={"k": "int", "on": "string", "run": "int"},
        strict_casts=True,
        drop_repeats=True,
    )
    result = run_load(spark, load, count_source=True)
    assert (result.rows_read, result.rows_written) == (2, 1)
    assert collect_multiset(target.read(spark)) == {(1, "2024-01-02", 7): 1}


@pytest.mark.parametrize(
    "options",
    [
        {"mode": "merge"},
        {"mode": "upsert", "delta": Delta(["k"])},
        {"mode": "reload", "target": CatalogTarget("t")},
        {"mode": "overwrite", "watermark": Watermark("at")},
        {"trim_to_target": True, "widen_target": True},
    ],
)
def test_invalid_load_options_are_rejected(absent, target, options):
    with pytest.raises(SettingsError):
        Load(absent, **{"target": target, **options})


def test_watermark_includes_late_rows_within_lookback_window(spark, frame, target):
    def load_batch(*change_times):
        load = Load(
            frame("at int", *change_times),
            target,
            "delta",
            watermark=Watermark("at", "2"),
        )
        return run_load(spark, load).rows_written

    assert [load_batch(), load_batch(10, None), load_batch(8, 9, 10, 11, None)] == [
        0,
        1,
        2,
    ]
    assert collect_multiset(target.read(spark).select("at")) == Counter([9, 10, 11])


def test_watermark_filter_is_pushed_down_and_exact_during_dst_overlap(
    spark, as_files, conf
):
    conf("spark.sql.session.timeZone", "America/New_York")
    dst_overlap_timestamp = "TIMESTAMP '2024-11-03 06:30:00Z'"
    changed_at_expr = f"timestampadd(MICROSECOND, id, {dst_overlap_timestamp}) AS at"
    df = spark.range(2).selectExpr("id", changed_at_expr)
    recent_df = as_files(df).filter(Watermark("at").is_recent(df.filter("id = 0")))
    assert "GreaterThan(at," in get_physical_plan(recent_df)
    assert collect_multiset(recent_df.select("id")) == {1: 1}


@pytest.mark.parametrize("parallelism", [1, 4])
def test_job_attempts_all_datasets_before_failing(
    spark, frame, absent, tmp_path, parallelism
):
    sources = {
        "z": absent,
        "second": frame("k int", 1, 2),
        "a": absent,
        "last": frame("k int", 3),
    }
    loads = {
        name: Load(source, FileTarget(str(tmp_path / name)))
        for name, source in sources.items()
    }
    with pytest.raises(IncompleteJob, match="2 of 4 datasets failed") as exc_info:
        run_job(spark, loads, parallelism)

    expected_loaded = [("second", "loaded", 2), ("last", "loaded", 1)]
    assert get_statuses(exc_info.value.report) == [
        *expected_loaded,
        ("a", "failed", 0),
        ("z", "failed", 0),
    ]
    assert "PATH_NOT_FOUND" in str(exc_info.value.__cause__)
    assert collect_multiset(loads["last"].target.read(spark)) == {3: 1}


def test_datasets_with_shared_target_load_sequentially(spark, frame, target):
    loads = {
        name: Load(frame("k int", *keys), target, "delta", constants={"sender": name})
        for name, keys in {"b": [1, 1], "a": [1, 2]}.items()
    }
    run_job(spark, loads, parallelism=2)
    assert collect_multiset(target.read(spark).select("k", "sender")) == {
        (1, "b"): 2,
        (2, "a"): 1,
    }


def test_shared_target_is_overwritten_once_across_restarts(
    spark, frame, absent, target, tmp_path
):
    target.append(frame("k int", 0))
    sources = {"a": absent, "b": frame("k int", 2), "c": frame("k int", 3)}
    loads = {
        name: Load(source, target, "overwrite") for name, source in sources.items()
    }
    with pytest.raises(IncompleteJob):
        run_job(spark, loads, journal=str(tmp_path / "journal"))
    frame("k int", 1).write.parquet(absent.path)
    report = run_job(spark, loads, journal=str(tmp_path / "journal"))
    assert get_statuses(report) == [
        ("a", "loaded", 1),
        ("b", "skipped", 0),
        ("c", "skipped", 0),
    ]
    assert collect_multiset(target.read(spark)) == Counter([1, 2, 3])


def test_interrupt_between_write_and_journal_entry_does_not_duplicate_rows(
    spark, frame, target, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    loads = {"a": Load(frame("k int", 1), target)}
    journal_path = str(tmp_path / "journal")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(JobJournal, "record", interrupt)
        run_job(spark, loads, journal=journal_path)
    run_job(spark, loads, journal=journal_path)
    assert collect_multiset(target.read(spark)) == {1: 1}
    run_job(spark, loads, journal=str(tmp_path / "next-job"))
    assert collect_multiset(target.read(spark)) == {1: 2}
