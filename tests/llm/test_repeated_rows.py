"""Data skew tests in which a third of the rows have the same ID and text.

Results must stay complete, and no single task may receive all of the duplicates.
"""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableferry import llm
from tableferry.llm.jobs import load_vocabulary
from tableferry.llm.repeats import TaskSizes
from tests.llm.corpora import random_text
from tests.llm.test_packing import extract_examples, assemble_sequences
from tests.llm.test_repeats import (
    collect_results,
    without_repeated_bytes,
    without_repeated_words,
)
from tests.support import collect_multiset, get_physical_plan

_rng = random.Random(3)
NUM_DUPLICATES = 601
DUPLICATE_ROW = None, random_text(_rng, 12)
DISTINCT_ROWS = [
    (doc_id, random_text(_rng, 12)) for doc_id in range(2 * NUM_DUPLICATES)
]
ROWS = DISTINCT_ROWS + [DUPLICATE_ROW] * NUM_DUPLICATES


@pytest.fixture
def docs(documents, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.enabled", "false")
    conf("spark.sql.shuffle.partitions", "16")
    return documents(ROWS)


def assert_balanced_partitions(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    assert max(partition_sizes.values()) < 0.15 * partition_sizes.total()


@pytest.mark.parametrize(
    "remove, brute_force, window",
    [
        (llm.remove_repeated_words, without_repeated_words, 6),
        (llm.remove_repeated_bytes, without_repeated_bytes, 50),
    ],
)
def test_substring_deduplication_handles_skew(docs, remove, brute_force, window):
    result_df = remove(docs, window, TaskSizes(shard_bytes=5000))
    assert collect_results(result_df) == Counter(brute_force(ROWS, window))
    assert_balanced_partitions(result_df)


@pytest.mark.parametrize("find", [llm.find_exact_duplicates, llm.find_near_duplicates])
def test_duplicate_detection_handles_skew(docs, find):
    result_df = find(docs)
    duplicates_df = result_df.filter("doc_id IS NULL").select("group_size", "kept")
    assert collect_multiset(duplicates_df) == {
        (NUM_DUPLICATES, True): 1,
        (NUM_DUPLICATES, False): NUM_DUPLICATES - 1,
    }
    assert_balanced_partitions(result_df)


@pytest.mark.parametrize("drop", [llm.drop_exact_duplicates, llm.drop_near_duplicates])
def test_drops_duplicates_before_shuffling_text(docs, drop):
    deduplicated_df = drop(docs)
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [*DISTINCT_ROWS, DUPLICATE_ROW]
    )
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)


def test_source_mixing_handles_skew(docs, frame):
    docs = docs.withColumn("source", F.lit("a"))
    weights = frame("source string, weight int", ("a", 1))
    plans = [
        llm.plan_mix(df, weights, 1.5, fan_in=64) for df in (docs, docs.repartition(5))
    ]
    assert collect_multiset(plans[0]) == collect_multiset(plans[1])
    copies = collect_multiset(plans[0].filter("doc_id IS NULL").select("copies"))
    assert (
        set(copies) == {1, 2}
        and abs(copies[2] - NUM_DUPLICATES / 2) < 0.1 * NUM_DUPLICATES
    )
    mixed = collect_multiset(
        llm.mix_sources(docs, weights, share=1.5, fan_in=64).select("doc_id", "text")
    )
    assert mixed[DUPLICATE_ROW] == NUM_DUPLICATES + copies[2]
    assert abs(mixed.total() - 1.5 * len(ROWS)) <= 0.5


def test_sequence_packing_handles_skew(spark, docs, encode):
    limits = llm.Limits(512, 16, 512)
    vocabulary = load_vocabulary(spark, 1)
    packed_df = llm.pack_sequences(docs, vocabulary, limits, pool_pieces=70)
    pieces = packed_df.collect()
    assemble_sequences(pieces, limits)
    assert extract_examples(pieces) == Counter(
        (doc_id, (*encode(text), 1), len(encode(text)) + 1) for doc_id, text in ROWS
    )
    assert sorted(piece.copy for piece in pieces if piece.doc_id is None) == list(
        range(NUM_DUPLICATES)
    )
    assert_balanced_partitions(packed_df)
    repacked_df = llm.pack_sequences(
        docs.repartition(5), vocabulary, limits, pool_pieces=70
    )
    assert collect_multiset(repacked_df) == Counter(map(tuple, pieces))


def test_token_file_writer_handles_skew(spark, docs, encode, tmp_path):
    llm.write_token_files(docs, str(tmp_path), load_vocabulary(spark, 0))
    written_df = llm.read_token_files(spark, str(tmp_path)).select(
        "doc_id", "n_tokens", "start"
    )
    assert [
        row[:2] for row in sorted(written_df.collect(), key=lambda row: row.start)
    ] == [(doc_id, len(encode(text)) + 1) for doc_id, text in ROWS]
    docs_per_part = collect_multiset(
        spark.read.parquet(str(tmp_path / "manifest")).select("documents")
    )
    assert max(docs_per_part) < 0.15 * len(ROWS)
