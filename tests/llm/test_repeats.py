"""Test substring and suffix-array deduplication against brute-force reference implementations."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import remove_repeated_bytes, remove_repeated_words
from tableferry.llm.arrays import unpack_binary
from tableferry.llm.census import DuplicateFingerprintFinder
from tableferry.llm.repeats import TaskSizes
from tableferry.llm.run_index import (
    RunIndex,
    build_suffix_array,
    concat_with_terminators,
)
from tableferry.llm.substring_dedup import BlockAnchors
from tableferry.llm.units import WordUnits
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_by_id,
    random_text,
    make_repetitive_corpus,
    words_of,
)
from tests.support import fail_first_task_attempt

# Small enough to force many shards and buckets, and to treat most repeats as high-frequency.
TINY_SIZES = TaskSizes(
    shard_bytes=2000, bucket_seeds=2000, compared_bytes=3000, crowd=3
)


def to_spans(removal_mask):
    spans, offset = [], 0
    for removed, run in groupby(removal_mask):
        start, offset = offset, offset + len(list(run))
        spans += [(start, offset)] * removed
    return tuple(spans)


def without_repeated_words(rows, window):
    tokenized_docs = [(doc_id, words_of(text)) for doc_id, text in rows]
    ngram_counts = Counter(
        tuple(w[i : i + window])
        for _, w in tokenized_docs
        for i in range(len(w) - window + 1)
    )
    for doc_id, words in tokenized_docs:
        mask = [False] * len(words)
        for i in range(len(words) - window + 1):
            if ngram_counts[tuple(words[i : i + window])] > 1:
                mask[i : i + window] = [True] * window
        yield doc_id, len(words), to_spans(mask), " ".join(
            w for w, removed in zip(words, mask) if not removed
        )


def without_repeated_bytes(rows, window):
    seen = set()
    for doc_id, text in sort_by_id(rows):
        data = (text or "").encode()
        mask = [False] * len(data)
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                mask[i : i + window] = [True] * window
            seen.add(data[i : i + window])
        yield doc_id, len(data), to_spans(mask), bytes(
            b for b, removed in zip(data, mask) if not removed
        )


def collect_results(df):
    return Counter(
        (doc_id, length, tuple(map(tuple, spans)), text)
        for doc_id, length, spans, text in df.collect()
    )


@pytest.mark.parametrize(
    "window, sizes",
    [(35, TaskSizes()), (35, TINY_SIZES), (6, TINY_SIZES), (1, TINY_SIZES)],
)
def test_repeated_words_match_brute_force(documents, conf, window, sizes):
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rows = make_repetitive_corpus(window) + EDGE_CASE_DOCUMENTS
    result_df = remove_repeated_words(documents(rows), window, sizes)
    assert collect_results(result_df) == Counter(without_repeated_words(rows, window))


@pytest.mark.parametrize(
    "window, sizes",
    [(100, TaskSizes()), (100, TINY_SIZES), (33, TINY_SIZES), (8, TINY_SIZES)],
)
def test_repeated_bytes_match_brute_force(documents, conf, window, sizes):
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rows = make_repetitive_corpus(window) + EDGE_CASE_DOCUMENTS
    result_df = remove_repeated_bytes(documents(rows), window, sizes)
    assert collect_results(result_df) == Counter(without_repeated_bytes(rows, window))


def test_handles_long_texts_and_frequent_passage_with_task_retries(documents):
    rng = random.Random(5)
    long_text = random_text(rng, 30_000, vocabulary=10**6)
    passage = random_text(rng, 50)
    rows = [(0, long_text), (1, long_text[150_000:] + " " + passage)]
    for doc_id in range(2, 400):
        rows.append(
            (
                doc_id,
                f"{random_text(rng, 9)} {passage * (doc_id % 3 == 0)} {random_text(rng, 9)}",
            )
        )
    docs = fail_first_task_attempt(documents(rows).select("doc_id", "text"))
    assert collect_results(remove_repeated_words(docs)) == Counter(
        without_repeated_words(rows, 35)
    )
    assert collect_results(remove_repeated_bytes(docs)) == Counter(
        without_repeated_bytes(rows, 100)
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_handles_empty_input_and_null_text(documents, remove):
    assert remove(documents([])).collect() == []
    assert [row[:3] for row in remove(documents([(1, None)])).collect()] == [(1, 0, [])]


def test_texts_are_shuffled_once(documents, as_files):
    result_df = remove_repeated_words(
        as_files(documents(make_repetitive_corpus(1))), sizes=TINY_SIZES
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan parquet") == 1


def test_word_excerpts_normalize_whitespace():
    words = WordUnits(pa.array(["a \t b\nc", " a b c "]))
    assert (
        words.excerpts(words.bounds[:-1], words.bounds[1:]).to_pylist()
        == [b"a b c"] * 2
    )


def test_caps_frequent_fingerprint_occurrences_per_shard():
    fingerprints = np.full(10_000, 7, np.uint64)
    requests = DuplicateFingerprintFinder(buckets=4, crowd=5).ask(
        0, fingerprints, np.zeros(len(fingerprints), np.uint32), fingerprints
    )
    assert requests.num_rows == 1 and requests.nbytes < 100


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=60), min_size=1, max_size=5), st.integers(1, 6))
def test_extended_anchors_find_exactly_the_repeated_windows(texts, window):
    windows = [
        tuple(w[i : i + window]) for w in map(words_of, texts) for i in range(len(w))
    ]
    expected = [
        i for i, w in enumerate(windows) if len(w) == window and windows.count(w) > 1
    ]
    actual = BlockAnchors(window).repeated(
        WordUnits(pa.array(texts)), np.arange(len(texts))
    )
    assert actual.tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", max_size=30), min_size=1, max_size=5))
def test_matching_statistics_agree_with_sorted_suffixes(texts):
    text, ends = concat_with_terminators(*unpack_binary(pa.array(texts)))
    symbols = text.tolist()
    suffix_array = sorted(range(len(text)), key=lambda i: symbols[i:])
    assert build_suffix_array(text).tolist() == suffix_array
    predecessors, lcp_lengths = RunIndex(text).matching_statistics(text, ends, 7)
    for previous, position in zip(suffix_array, suffix_array[1:]):
        assert predecessors[position] == previous
        assert lcp_lengths[position] == min(
            7, len(commonprefix([symbols[previous:], symbols[position:]]))
        )


def test_suffix_array_handles_symbols_too_wide_to_pack():
    assert build_suffix_array(np.array([2**30, 5, 2**30, 5, 0])).tolist() == [
        4,
        3,
        1,
        2,
        0,
    ]


def test_duplicate_texts_add_few_runs_to_index():
    passage = random_text(random.Random(1), 100)
    single_index, repeated_index = (
        RunIndex(concat_with_terminators(*unpack_binary(pa.array([passage] * n)))[0])
        for n in (1, 50)
    )
    assert len(repeated_index.heads) <= len(single_index.heads) + 50
