"""Tests that check join results against brute force and physical plans for scalability."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tableferry.operators import missing
from tableferry.operators.columns import add_row_hash
from tableferry.operators.joins import find_match_candidates, lookup_join
from tableferry.operators.missing import missing_rows
from tableferry.operators.sizing import (
    KeyStats,
    get_broadcast_threshold,
    fits_broadcast,
    hot_key_test,
    is_auto_broadcastable,
)
from tests.support import (
    RecordingScratch,
    collect_multiset,
    fail_first_task_attempt,
    get_physical_plan,
    rows_read,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
NUM_ROWS = 240_000


@pytest.fixture
def uncoalesced(conf):
    """Disable broadcast joins, and disable AQE so shuffle partitions are not coalesced."""
    conf(BROADCAST_THRESHOLD_KEY, "-1")
    conf("spark.sql.adaptive.enabled", "false")


@pytest.fixture(params=[True, False], ids=["keys first", "one join"])
def by_either_large_plan(request, monkeypatch, scratch):
    """Return ``missing_rows``, forced to use one of its two join strategies for large inputs."""
    monkeypatch.setattr(missing._AntiJoin, "is_mostly_payload", lambda _: request.param)
    return partial(missing_rows, scratch=scratch)


def make_skewed_df(spark, hot_key):
    """Return a DataFrame where a third of the rows share ``hot_key`` and the rest are distinct."""
    return spark.range(0, NUM_ROWS, 1, 32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS k"
    )


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "limit, by_either_large_plan",
    [("10m", True), ("6k", True), ("-1", True), ("-1", False)],
    indirect=["by_either_large_plan"],
    ids=["small", "few keys", "keys first", "one join"],
)
@pytest.mark.parametrize(
    "keys", [["n"], ["text"], ["N", "text", "day"], ["amount", "day"]]
)
def test_missing_rows_match_brute_force(
    frame, as_files, conf, limit, by_either_large_plan, keys
):
    rng = random.Random(len(keys))
    pools = {
        "n": [None, -(2**63), 0, 1, 2**63 - 2, 2**63 - 1],
        "text": [None, "", "a", "A", "a ", "🙂"],
        "day": [None, dt.date(1970, 1, 1), dt.date(2024, 2, 29)],
        "amount": [None, Decimal("-0.01"), Decimal(0), Decimal("999.99")],
    }
    schema = "n bigint, text string, day date, amount decimal(5,2), filler string"
    source_rows = [
        (*(rng.choice(pool) for pool in pools.values()), "") for _ in range(100)
    ]
    target_pools = [rng.sample(pool, len(pool) - 1) for pool in pools.values()]
    target_rows = [
        (*map(rng.choice, target_pools), rng.randbytes(999).hex()) for _ in range(60)
    ]

    def get_join_key(row):
        return tuple(row[list(pools).index(key.lower())] for key in keys)

    conf(BROADCAST_THRESHOLD_KEY, limit)
    input_dfs = (as_files(frame(schema, *rows)) for rows in (source_rows, target_rows))
    missing_df = by_either_large_plan(*input_dfs, keys)
    target_keys = set(map(get_join_key, target_rows))
    assert collect_multiset(missing_df) == Counter(
        row for row in source_rows if get_join_key(row) not in target_keys
    )
    assert missing_df.columns == [*pools, "filler"]
    assert ("LeftSemi" in get_physical_plan(missing_df)) == (limit == "6k")


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_new_hot_key_is_spread_across_partitions(
    spark, uncoalesced, by_either_large_plan, hot_key
):
    missing_df = by_either_large_plan(
        make_skewed_df(spark, hot_key), spark.range(300).toDF("k"), ["k"]
    )
    assert missing_df.count() == NUM_ROWS - 200
    assert max_partition_share(missing_df) < 0.2


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_hot_key_on_both_sides_is_matched(
    spark, uncoalesced, by_either_large_plan, hot_key
):
    df = make_skewed_df(spark, hot_key)
    assert collect_multiset(
        by_either_large_plan(df, df.filter("NOT k <=> 7"), ["k"])
    ) == {7: 1}


@pytest.mark.parametrize("latest_by, new_rows", [(None, 40_000), ("v", 60_000)])
def test_hot_key_with_multiple_versions_is_spread_across_partitions(
    spark, uncoalesced, by_either_large_plan, latest_by, new_rows
):
    source_df = spark.range(0, NUM_ROWS, 1, 32).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", "id % 4 AS v"
    )
    target_df = source_df.filter("k >= 0 OR v < 2")
    missing_df = by_either_large_plan(
        source_df, target_df, ["k"], ["v"], latest_by=latest_by
    )
    assert missing_df.count() == new_rows
    assert max_partition_share(missing_df) < 0.25


def test_salted_lookup_does_not_drop_or_duplicate_rows(spark, uncoalesced):
    lookup_df = spark.range(-1, NUM_ROWS // 2).selectExpr("id AS k", "id * 2 AS twice")
    joined_df = lookup_join(make_skewed_df(spark, -1), lookup_df, ["k"], "left")
    counts_df = joined_df.selectExpr(
        "count(*)", "count_if(twice = 2 * k)", "count_if(twice IS NULL)"
    )
    assert tuple(counts_df.first()) == (NUM_ROWS, 2 * NUM_ROWS // 3, NUM_ROWS // 3)
    assert max_partition_share(joined_df.filter("twice IS NULL OR twice > -5")) < 0.2


def test_salting_tolerates_task_retries(spark, uncoalesced, by_either_large_plan):
    source_df = fail_first_task_attempt(make_skewed_df(spark, -1).coalesce(4))
    assert (
        by_either_large_plan(source_df, spark.range(300).toDF("k"), ["k"]).count()
        == NUM_ROWS - 200
    )


def test_hot_keys_match_when_key_types_differ(spark, uncoalesced, by_either_large_plan):
    target_df = spark.range(-1, NUM_ROWS).selectExpr("int(id) AS k")
    assert by_either_large_plan(make_skewed_df(spark, -1), target_df, ["k"]).isEmpty()


def test_hot_keys_are_salted_when_key_types_differ(spark, uncoalesced):
    df = make_skewed_df(spark, 7).selectExpr("lpad(k, 8, '0') AS k")
    joined_df = lookup_join(
        df, spark.range(10).selectExpr("int(id) AS k", "1 AS v"), ["k"], "left"
    )
    assert joined_df.filter("v = 1").count() == NUM_ROWS // 3 + 6
    assert max_partition_share(joined_df.filter("v IS NULL OR v > 0")) < 0.2


def test_missing_rows_does_not_write_without_scratch(
    spark, as_files, conf, monkeypatch
):
    conf(BROADCAST_THRESHOLD_KEY, "-1")
    source_df = as_files(
        spark.range(100).selectExpr("id", *(f"md5(hex(id)) c{n}" for n in range(9)))
    )
    target_df = as_files(spark.range(99))
    monkeypatch.setattr(type(source_df), "write", None)
    assert collect_multiset(
        missing_rows(source_df, target_df, ["id"]).select("id")
    ) == {99: 1}


def test_source_key_outside_measured_range_raises(spark, conf):
    conf(BROADCAST_THRESHOLD_KEY, "-1")
    candidates = find_match_candidates(spark.range(100), spark.range(5), ["id"])
    assert candidates.checked(spark.range(5)).count() == 5
    with pytest.raises(SparkRuntimeException, match="the source changed"):
        candidates.checked(spark.range(6)).collect()


def test_frequent_but_uniform_keys_are_not_hot(spark):
    assert hot_key_test(spark.range(5_000_000).selectExpr("id % 100 AS k")) is None


def test_large_inputs_are_shuffled_and_hashed_once(spark, as_files, conf):
    conf(BROADCAST_THRESHOLD_KEY, "-1")
    source_df = spark.range(100).selectExpr("id AS k", "string(id) AS payload")
    target_df = as_files(add_row_hash(source_df))
    plan = get_physical_plan(
        missing_rows(add_row_hash(as_files(source_df)), target_df, ["k"], ["row_hash"])
    )
    assert plan.count("hashpartitioning") == 2
    assert plan.count("sha2") == 1
    assert "ReadSchema: struct<k:bigint,row_hash:string>" in plan


def test_large_batch_is_scanned_once_before_join(spark, as_files, conf):
    conf(BROADCAST_THRESHOLD_KEY, "-1")
    source_df = as_files(spark.range(10_000))
    target_df = as_files(spark.range(100))
    assert (
        rows_read(spark, lambda: missing_rows(source_df, target_df, ["id"]))
        <= 10_000 + 100
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_key_stats_detect_hot_keys_without_extra_scan(spark, hot_key):
    source_df = make_skewed_df(spark, hot_key or "NULL").selectExpr("int(k)")
    target_df = spark.range(9).toDF("k")
    stats = KeyStats.of(source_df, joined_to=target_df)
    is_hot = partial(
        hot_key_test, source_df, joined_to=target_df, hot_in_first=stats.hot_keys
    )
    assert stats.row_count == NUM_ROWS
    assert rows_read(spark, is_hot) == 0
    assert collect_multiset(source_df.filter(is_hot())) == {hot_key: NUM_ROWS // 3}


@pytest.mark.parametrize(
    "rows, never_null, matched",
    [
        ([], ("key", "count"), []),
        ([(None, None)], (), [None, 1, 2, 3, 4]),
        ([(2, ""), (2, ""), (3, None)], ("key",), [2, 3]),
        ([(None, "a"), (4, "a")], ("count",), [None, 4]),
    ],
    ids=["empty", "all null", "repeats", "null key"],
)
def test_hot_key_detection_does_not_change_key_stats(frame, rows, never_null, matched):
    schema = "key int, count string"
    source_df = frame(schema, *rows)
    target_df = frame(schema, *((k, "") for k in [None, 1, 2, 3, 4]))
    for stats in KeyStats.of(source_df), KeyStats.of(source_df, joined_to=target_df):
        assert (stats.row_count, stats.never_null) == (len(rows), never_null)
        assert collect_multiset(
            target_df.filter(stats.condition).select("key")
        ) == Counter(matched)


def test_full_extract_with_few_new_rows_shuffles_only_keys(spark, as_files, conf):
    conf(BROADCAST_THRESHOLD_KEY, "10k")
    payload_exprs = [f"md5(string(id * {n})) AS payload_{n}" for n in range(1, 5)]
    source_df = as_files(spark.range(20_000).selectExpr("id AS k", *payload_exprs))
    target_df = as_files(spark.range(19_998).toDF("k"))
    with RecordingScratch(spark) as scratch:
        missing_df = missing_rows(source_df, target_df, ["k"], scratch=scratch)
        assert "hashpartitioning" in scratch.plans and "payload" not in scratch.plans
        assert "hashpartitioning" not in get_physical_plan(missing_df)
        assert "GreaterThanOrEqual(k,19998)" in get_physical_plan(missing_df)
        assert collect_multiset(missing_df) == collect_multiset(
            source_df.filter("k >= 19998")
        )


def test_small_batch_key_range_is_pushed_down_to_target_scan(spark, as_files, conf):
    conf(BROADCAST_THRESHOLD_KEY, "10k")
    target_df = as_files(spark.range(50_000).toDF("k"))
    missing_df = missing_rows(spark.range(49_990, 50_002).toDF("k"), target_df, ["k"])
    plan = get_physical_plan(missing_df)
    assert "GreaterThanOrEqual(k,49990), LessThanOrEqual(k,50001)" in plan
    assert "SortMergeJoin" not in plan
    assert collect_multiset(missing_df) == {50_000: 1, 50_001: 1}


def test_keys_are_broadcast_only_if_measured_size_fits_threshold(spark, as_files, conf):
    conf(BROADCAST_THRESHOLD_KEY, "10k")
    target_df = as_files(spark.range(50_000).selectExpr("sha2(string(id), 512) AS k"))
    assert find_match_candidates(target_df, target_df.limit(10), ["k"]).few_keys
    assert not find_match_candidates(target_df, target_df.limit(100), ["k"]).few_keys
    assert not fits_broadcast(spark.range(1000), 1000)


def test_large_target_key_set_is_not_broadcast_despite_small_files(
    spark, as_files, conf, by_either_large_plan
):
    conf(BROADCAST_THRESHOLD_KEY, "200k")
    target_df = as_files(spark.range(0, 20_000, 1, 1).toDF("k"))
    assert is_auto_broadcastable(target_df)
    with RecordingScratch(spark) as scratch:
        missing_df = by_either_large_plan(
            spark.range(20_002).toDF("k"), target_df, ["k"], scratch=scratch
        )
        assert "BroadcastHashJoin LeftAnti" not in scratch.plans + get_physical_plan(
            missing_df
        )
        assert collect_multiset(missing_df) == {20_000: 1, 20_001: 1}


def test_broadcast_check_uses_uncompressed_string_size(spark, as_files, conf):
    conf(BROADCAST_THRESHOLD_KEY, "100k")
    compressible_df = as_files(
        spark.range(0, 1000, 1, 1).selectExpr("repeat('x', 5000) AS k")
    )
    assert not fits_broadcast(compressible_df, 1000)


def test_key_range_filter_keeps_nulls_only_if_batch_has_null_keys(frame):
    target_df = frame("k int", None, 1, 2, 3, 4)
    assert collect_multiset(
        target_df.filter(KeyStats.of(frame("k int", 2, 3)).condition)
    ) == {2: 1, 3: 1}
    assert collect_multiset(
        target_df.filter(KeyStats.of(frame("k int", 2, None)).condition)
    ) == {2: 1, None: 1}
    assert target_df.filter(KeyStats.of(frame("k int")).condition).isEmpty()


@pytest.mark.parametrize(
    "text, size", [("-1", -1), ("7", 7), ("7b", 7), ("2MB", 2 * 1024**2)]
)
def test_broadcast_threshold_is_parsed_to_bytes(spark, conf, text, size):
    conf(BROADCAST_THRESHOLD_KEY, text)
    assert get_broadcast_threshold(spark) == size
