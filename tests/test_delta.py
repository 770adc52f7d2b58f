"""Tests for change detection in delta (incremental) loads."""

import datetime as dt
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from tableferry import (
    CatalogTarget,
    Delta,
    Load,
    LoadError,
    SchemaMismatch,
    SettingsError,
    run_load,
)
from tableferry.operators.columns import add_row_hash
from tableferry.operators.delta import (
    get_computed_hash_record,
    delta_rows,
    get_target_hashes,
)
from tableferry.plans.backfill import backfill_extracts
from tableferry.plans.repairs import backfill_hashes, compact
from tests.support import collect_multiset, get_physical_plan, rows_read

RECORD_SCHEMA = "k string, v string, day int"
STORED_ROWS = [
    ("same", "a", 1),
    ("changed", "a", 1),
    ("back", "a", 1),
    ("back", "b", 2),
]
STORED_ROWS += [("gone", "a", 1), (None, "a", 1)]
SOURCE_ROWS = [
    ("same", "a"),
    ("changed", "b"),
    ("back", "a"),
    ("new", "a"),
    ("new", "a"),
    (None, "a"),
]


@pytest.mark.parametrize(
    "hashes", ["recorded", "unrecorded", "null", "foreign", "none"]
)
@pytest.mark.parametrize(
    "delta, loaded",
    [
        (Delta(keys=["k"]), ["new", "new"]),
        (Delta(), ["new", "new", "changed"]),
        (Delta(keys=["k"], hashed=["v"]), ["new", "new", "changed"]),
        (
            Delta(keys=["K"], hashed=["V"], order_by="day desc"),
            ["new", "new", "changed", "back"],
        ),
    ],
    ids=["by key", "whole row", "any version", "latest version"],
)
def test_hashed_columns_determine_new_rows(frame, any_size, hashes, delta, loaded):
    target_df = frame(
        RECORD_SCHEMA, *STORED_ROWS, *((f"other {n}", "a", 1) for n in range(100))
    )
    if hashes in ("recorded", "unrecorded"):
        target_df = add_row_hash(target_df, delta.hashed or delta.keys or ["k", "v"])
    elif hashes != "none":
        target_df = target_df.selectExpr(
            "*", f"if({hashes == 'null'}, NULL, md5(v)) AS row_hash"
        )
    source_df = frame(RECORD_SCHEMA, *((*row, 3) for row in SOURCE_ROWS))
    has_record = hashes in ("recorded", "null")
    hash_record = (
        get_computed_hash_record(source_df, target_df, delta, ["day"])
        if has_record
        else None
    )
    new_df = delta_rows(source_df, target_df, delta, stamps=["day"], record=hash_record)
    assert collect_multiset(new_df.select("k")) == Counter(loaded)
    assert ("row_hash" in new_df.columns) == (hashes != "none")


def test_compares_on_key_and_source_provided_hash(frame):
    schema = "k int, v string, Row_Hash string"
    source_df = frame(schema, (1, "changed", "h"), (1, "a", "other"), (2, "a", "h"))
    new_df = delta_rows(
        source_df, frame(schema, (1, "a", "h")), Delta(["k"], hash_column="ROW_HASH")
    )
    assert collect_multiset(new_df) == {(1, "a", "other"): 1, (2, "a", "h"): 1}


def test_null_target_hash_falls_back_to_column_comparison(frame):
    schema = "k int, v string, row_hash string"
    source_df = frame(schema, (1, "a", "h"), (1, "b", "i"))
    target_df = frame(schema, (1, "a", None))
    assert collect_multiset(delta_rows(source_df, target_df, Delta(["k"]))) == {
        (1, "b", "i"): 1
    }


def run_delta_load(spark, source_df, target, **options):
    return run_load(spark, Load(source_df, target, "delta", **options)).rows_written


def test_delta_load_supports_externally_hashed_target(spark, frame, target, any_size):
    target.append(spark.range(1000).selectExpr("id", "md5(string(id)) AS row_hash"))
    for delta in Delta(["id"]), Delta(), Delta(["id"], trust_stored_hash=False):
        run_delta_load(spark, spark.range(998, 1003), target, delta=delta)
    assert collect_multiset(target.read(spark).select("id")) == Counter(range(1003))
    assert target.hash_record(spark) is None


def test_reads_recorded_hashes_and_shuffles_only_their_prefix(spark, target, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    source_df, delta = spark.range(100), Delta(["id"])
    run_delta_load(spark, source_df, target, delta=delta)
    plan = get_physical_plan(
        delta_rows(
            source_df, target.read(spark), delta, record=target.hash_record(spark)
        )
    )
    exchanges = re.findall(r"\) Exchange\nInput.*", plan)
    assert "ReadSchema: struct<id:bigint,row_hash:string>" in plan
    assert len(exchanges) == 2 and "row_hash" not in exchanges[1]


def test_hash_only_load_scans_source_at_most_twice(spark, as_files, target, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    target.append(spark.range(100))
    backfill_hashes(spark, target, ["id"])
    source_df = as_files(spark.range(50, 10_050))
    assert rows_read(spark, lambda: run_delta_load(spark, source_df, target)) <= 2 * (
        10_000 + 100
    )
    assert collect_multiset(target.read(spark).select("id")) == Counter(range(10_050))


def test_hash_comparison_handles_nulls_duplicates_and_empty_strings(
    spark, frame, target, any_size
):
    schema = "k int, v string"
    target_rows = [
        (None, None),
        (None, None),
        (1, ""),
        (1, ""),
        *((n, "a") for n in range(100)),
    ]
    new_rows = [(None, ""), (1, None), (1, None), (1, "A")]
    target.append(frame(schema, *target_rows))
    backfill_hashes(spark, target, ["k", "v"])
    target.append(frame(schema, (2, None)))
    assert run_delta_load(spark, frame(schema), target) == 0
    assert run_delta_load(
        spark, frame(schema, *target_rows, *new_rows, (2, None)), target
    ) == len(new_rows)
    assert collect_multiset(target.read(spark).drop("row_hash")) == Counter(
        [*target_rows, *new_rows, (2, None)]
    )


def test_hash_record_persists_until_incompatible_hashes_are_written(
    spark, frame, target
):
    run_delta_load(spark, frame("k int, v int", (1, 1)), target)
    hash_record = target.hash_record(spark)
    assert (hash_record.column, hash_record.covers) == ("row_hash", "`k` int, `v` int")
    target.append(frame("k int, v int", (2, 2)))
    compact(spark, target, ["k"])
    assert run_delta_load(spark, frame("k int, v int", (2, 2), (3, 3)), target) == 1
    assert target.hash_record(spark) == hash_record

    assert (
        run_delta_load(
            spark, frame("k int, v int", (3, 0), (4, 4)), target, delta=Delta(["k"])
        )
        == 1
    )
    assert target.hash_record(spark) is None
    assert run_delta_load(spark, frame("k int, v int", (1, 1), (4, 4)), target) == 0
    backfill_hashes(spark, target, ["k", "v"])
    assert target.hash_record(spark) == hash_record
    target.append(frame("k int, v int, row_hash string", (5, 5, "foreign")))
    assert run_delta_load(spark, frame("k int, v int", (5, 5)), target) == 0


def test_full_row_hash_ignores_source_column_order(spark, frame, target):
    assert run_delta_load(spark, frame("a string, b string", ("x", "y")), target) == 1
    assert run_delta_load(spark, frame("B string, a string", ("y", "x")), target) == 0
    assert run_delta_load(spark, frame("b string, a string", ("x", "y")), target) == 1
    assert (
        target.hash_record(spark)
        and len(collect_multiset(target.read(spark).select("row_hash"))) == 2
    )


@pytest.mark.parametrize("kind", ["files", "catalog"])
def test_keyless_load_with_schema_evolution_does_not_reload_rows(
    spark, frame, target, kind
):
    target = target if kind == "files" else CatalogTarget("widened_without_keys")

    def load_and_widen(schema, *rows):
        return run_delta_load(spark, frame(schema, *rows), target, widen_target=True)

    assert load_and_widen("k int", 1, 2) == 2
    assert [
        load_and_widen("k int, v int", (1, 5), (2, None), (3, None)) for _ in range(2)
    ] == [1, 0]
    assert load_and_widen("k int, v int", (3, 7)) == 1
    assert load_and_widen("k int, w int, v int", (1, 9, 5), (3, 9, 7), (3, 9, 8)) == 1


@pytest.mark.parametrize("width", [8, 9])
def test_version_tie_breaking_is_independent_of_column_count(spark, width):
    value_columns = [f"c{n}" for n in range(width)]
    value_exprs = [f"id AS {name}" for name in value_columns]
    target_df = spark.range(40).selectExpr("id div 2 AS k", "1 AS day", *value_exprs)
    new_df = delta_rows(
        target_df, target_df, Delta(["k"], value_columns, order_by="day desc")
    )
    assert collect_multiset(new_df.select("c0")) == Counter(range(0, 40, 2))


def test_version_ranking_supports_map_columns(spark):
    target_df = spark.range(2).selectExpr("1 AS k", "id AS day", "map('n', id) AS m")
    new_df = delta_rows(target_df, target_df, Delta(["k"], ["m"], order_by="day desc"))
    assert collect_multiset(new_df.select("day")) == {0: 1}


def test_long_string_target_keys_are_not_shuffled(spark, as_files, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    source_df = add_row_hash(
        spark.range(100).selectExpr("hex(id) AS keycol", "bin(id) AS valuecol")
    )
    new_df = delta_rows(
        source_df,
        as_files(source_df.filter("keycol <> '7'")),
        Delta(["keycol", "valuecol"]),
    )
    source_exchange, target_exchange = re.findall(
        r"\) Exchange\nInput.*", get_physical_plan(new_df)
    )
    assert "valuecol" in source_exchange and "valuecol" not in target_exchange
    assert collect_multiset(new_df.select("keycol")) == {"7": 1}


@pytest.mark.parametrize("key", ["unix_micros(now()) + id", "xxhash64(uuid(), now())"])
@pytest.mark.parametrize("mode", ["delta", "upsert", "backfill"])
def test_nondeterministic_source_loses_no_rows(spark, target, any_size, mode, key):
    target.append(spark.range(500).selectExpr("id AS k", "1 AS day", "'h' AS row_hash"))
    source_df = spark.range(5).selectExpr(f"{key} AS k", "2 AS day", "'h' AS row_hash")
    load = Load(source_df, target, "delta", delta=Delta(["k"]), version=["day"])
    if mode == "backfill":
        backfill_extracts(spark, load, "feed", "day")
    else:
        run_load(spark, replace(load, mode=mode))
    assert collect_multiset(target.read(spark).select("day")) == {1: 500, 2: 5}


def test_existing_key_with_null_hash_is_not_reloaded(frame):
    target_df = frame("k int, row_hash string", (1, None))
    assert collect_multiset(
        delta_rows(frame("k int", 1, 2), target_df, Delta(["k"])).select("k")
    ) == {2: 1}


def test_matches_by_hash_when_target_has_no_key_column(frame):
    target_df = add_row_hash(frame("k int", 1)).drop("k")
    assert collect_multiset(
        delta_rows(frame("k int", 1, 2), target_df, Delta(["k"])).select("k")
    ) == {2: 1}


@pytest.mark.parametrize(
    "content",
    [["map('n', v) AS m"], [f"v + {n} AS c{n}" for n in range(20)]],
    ids=["map", "wide"],
)
def test_wide_or_nested_rows_are_compared_by_temporary_hash(frame, content):
    source_df, target_df = (
        frame("v int", *v).selectExpr(*content) for v in ([None, 1, 2], [None, 1])
    )
    new_df = delta_rows(source_df, target_df, Delta())
    assert new_df.collect() == frame("v int", 2).selectExpr(*content).collect()


def test_target_filter_limits_compared_rows(frame):
    target_df = frame("k int, day int", (1, 1), (2, 2))
    new_df = delta_rows(target_df, target_df, Delta(["k"], target_filter="day > 1"))
    assert collect_multiset(new_df) == {(1, 1): 1}


def test_order_by_defaults_to_ascending_and_breaks_ties_by_max_hash(frame):
    target_df = frame(
        "k int, row_hash string, day int", (1, "a", 1), (1, "b", 1), (1, "c", 2)
    )
    assert collect_multiset(
        get_target_hashes(target_df, target_df, Delta(["k"], order_by="day"))
    ) == {(1, "b"): 1}
    assert collect_multiset(
        get_target_hashes(target_df, target_df, Delta(["k"], order_by="day desc"))
    ) == {(1, "c"): 1}
    assert collect_multiset(
        get_target_hashes(target_df, target_df.drop("row_hash"), Delta(["k"]))
    ) == {1: 1}
    delta_by_value = Delta(["k"], ["day"], trust_stored_hash=False)
    assert collect_multiset(
        get_target_hashes(target_df, target_df, delta_by_value)
    ) == {(1, 1): 1, (1, 2): 1}


def test_rejects_invalid_settings_and_mismatched_schemas(frame):
    with pytest.raises(SettingsError):
        Delta(order_by="day desc")
    with pytest.raises(SchemaMismatch):
        delta_rows(frame("k int"), None, Delta(["typo"]))
    with pytest.raises(SchemaMismatch):
        delta_rows(frame("k int"), frame("other int"), Delta())
    with pytest.raises(SchemaMismatch):
        delta_rows(
            frame("k int, v int"), frame("v int, row_hash string"), Delta(["k"], ["v"])
        )


@pytest.mark.parametrize("columns", ["at date", "at date, row_hash string"])
def test_delta_load_is_idempotent_when_target_downcasts_key(
    spark, frame, target, columns
):
    source_df = frame("at timestamp_ntz", dt.datetime(2024, 1, 2, 9, 30))
    load = Load(source_df, target.create(spark, columns), "delta", delta=Delta(["at"]))
    assert [run_load(spark, load).rows_written for _ in range(2)] == [1, 0]


def test_full_row_comparison_ignores_batch_id_constant(spark, frame, target):
    loads = [
        Load(frame("k int", 1, 2), target, "delta", constants={"batch": n})
        for n in (1, 2)
    ]
    assert [run_load(spark, load).rows_written for load in loads] == [2, 0]


def simulate_daily_loads(source_rows, target_rows):
    target_rows = list(target_rows)
    for day in sorted({row[1] for row in source_rows}):
        latest = {
            key: row_hash
            for key, _, row_hash in sorted(target_rows, key=lambda row: row[1:])
        }
        target_rows += [
            row for row in source_rows if row[1] == day and latest.get(row[0]) != row[2]
        ]
    return Counter(target_rows)


@pytest.mark.parametrize(
    "stored_days", [[], [1, 2], [1, 4, 6]], ids=["new", "older", "mixed"]
)
def test_backfill_matches_sequential_daily_delta_loads(
    spark, frame, target, stored_days
):
    rng = random.Random(len(stored_days))
    schema = "k int, day int, row_hash string"
    keys = [None, *range(40)]

    def generate_rows(days, count):
        return [tuple(map(rng.choice, [keys, days, "abc"])) for _ in range(count)]

    source_rows = generate_rows([3, 4, 5, 6, 7], 400)
    target_rows = generate_rows(stored_days, 20 * len(stored_days))
    if target_rows:
        target.append(frame(schema, *target_rows))
    load = Load(frame(schema, *source_rows), target, "delta", delta=Delta(["k"]))

    assert list(backfill_extracts(spark, load, "feed", "day", through=4)) == ["3", "4"]
    assert list(backfill_extracts(spark, load, "feed", "day")) == ["5", "6", "7"]
    assert backfill_extracts(spark, load, "feed", "day") == {}
    assert collect_multiset(target.read(spark)) == simulate_daily_loads(
        source_rows, target_rows
    )


def test_backfill_rejects_non_resumable_loads(spark, frame, target):
    null_day_df = frame("k int, day int", (1, None))
    with pytest.raises(LoadError, match="have no day"):
        backfill_extracts(
            spark, Load(null_day_df, target, "delta", delta=Delta(["k"])), "feed", "day"
        )
    with pytest.raises(SettingsError, match="remembers"):
        backfill_extracts(
            spark,
            Load(null_day_df, CatalogTarget("t"), "delta", delta=Delta(["k"])),
            "f",
            "day",
        )
