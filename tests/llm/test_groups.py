"""Test the shared grouping operations for correctness and skew handling."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tableferry.llm.documents import identity, replicate_documents
from tableferry.llm.groups import (
    CHUNK_ROWS,
    mark_group_representatives,
    chunk_duplicates,
    salted_left_join,
    with_prefix_sums,
)
from tableferry.llm.tasks import get_parallelism, repartition_for_write
from tests.support import collect_multiset, get_physical_plan

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, conf):
    """Create a DataFrame with a third of its rows on one key. Disables AQE and auto-broadcast."""
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.enabled", "false")
    conf("spark.sql.shuffle.partitions", "32")
    return spark.range(NUM_ROWS).selectExpr("id", "if(id % 3 = 0, -1, id) AS k")


def max_partition_share(df, required_col):
    """Return the largest partition's share of rows, forcing ``required_col`` to be computed."""
    counts = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(required_col))
        .collect()
    )
    return max(count for _, count, _ in counts) / NUM_ROWS


def test_marks_one_representative_for_hot_key_without_skew(skewed):
    marked_df = mark_group_representatives(skewed, "k", "id", "id")
    hot_key_df = marked_df.filter("k = -1").select("least", "group_size", "elected")
    assert collect_multiset(hot_key_df) == {
        (0, NUM_ROWS // 3, True): 1,
        (0, NUM_ROWS // 3, False): NUM_ROWS // 3 - 1,
    }
    assert max_partition_share(marked_df, "elected") < 0.1


def test_marks_one_representative_for_hot_key_with_all_null_ranks(skewed):
    marked_df = mark_group_representatives(
        skewed.withColumn("rank", F.nullif("k", F.lit(-1))), "k", "rank", "id"
    )
    hot_key_df = marked_df.filter("k = -1").select("least", "elected")
    assert collect_multiset(hot_key_df) == {
        (None, True): 1,
        (None, False): NUM_ROWS // 3 - 1,
    }
    assert max_partition_share(marked_df, "elected") < 0.1


def test_chunks_duplicates_without_skew(skewed):
    chunked_df = chunk_duplicates(skewed.select("k"), "k")
    assert collect_multiset(chunked_df.select("k")) == collect_multiset(
        skewed.select("k")
    )
    assert collect_multiset(chunked_df.filter("k = -1").drop("k")) == dict.fromkeys(
        range(0, NUM_ROWS // 3, CHUNK_ROWS), CHUNK_ROWS
    )
    assert collect_multiset(chunked_df.filter("k != -1").drop("k")) == {
        0: 2 * NUM_ROWS // 3
    }
    assert max_partition_share(chunked_df, "first_copy") < 0.1


def test_skips_shuffle_when_duplicates_fit_in_one_chunk(skewed):
    chunked_df = chunk_duplicates(skewed.selectExpr(f"id div {CHUNK_ROWS} AS k"), "k")
    assert "Exchange" not in get_physical_plan(chunked_df)


def test_salted_join_spreads_hot_key_across_partitions(skewed, frame):
    joined_df = salted_left_join(
        skewed, frame("k long, v int", (-1, 7), (1, 8), (3, 9)), "k", "id"
    )
    assert collect_multiset(joined_df.select("v")) == {
        7: NUM_ROWS // 3,
        8: 1,
        None: 2 * NUM_ROWS // 3 - 1,
    }
    assert max_partition_share(joined_df, "v") < 0.1


def test_prefix_sums_span_range_partitions(skewed, scratch):
    df = skewed.filter("id < 500")
    summed_df = with_prefix_sums(
        df, [F.col("id")], {"before": F.col("id")}, scratch
    ).sort("id")
    assert [row.before for row in summed_df.collect()] == list(
        accumulate(range(499), initial=0)
    )


def test_replicate_documents_shuffles_text_once(skewed, as_files):
    docs_df = as_files(skewed.selectExpr("id AS doc_id", "string(k) AS text"))
    copy_counts_df = as_files(
        docs_df.select(identity("text"), (F.col("doc_id") % 3).alias("copies"))
    )
    replicated_df = replicate_documents(docs_df, identity("text"), copy_counts_df)
    assert replicated_df.count() == NUM_ROWS
    assert get_physical_plan(replicated_df).count("hashpartitioning") == 2


def test_only_small_tables_are_repartitioned_for_write(skewed, scratch):
    counts_df = skewed.groupBy("k").count().withColumn("task", F.spark_partition_id())
    stored_df, _ = scratch.store(repartition_for_write(counts_df, 1 << 20))
    assert collect_multiset(stored_df) == collect_multiset(counts_df)
    assert (
        len(stored_df.inputFiles())
        == get_parallelism(counts_df)
        < len(collect_multiset(stored_df.select("task")))
    )
    assert repartition_for_write(counts_df, 1 << 30) is counts_df
