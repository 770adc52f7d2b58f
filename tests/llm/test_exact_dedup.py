"""Test exact deduplication against a brute-force reference."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tableferry.llm import drop_exact_duplicates, exact_dedup, find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, sort_by_id, make_repetitive_corpus
from tests.support import collect_multiset

WHITESPACE_VARIANTS = [
    (1001, "a b"),
    (1002, "a \t\n b"),
    (1003, " a b"),
    (1004, "a\u00a0b"),
    (1005, "A b"),
]
ROWS = (
    make_repetitive_corpus(2)
    + EDGE_CASE_DOCUMENTS
    + WHITESPACE_VARIANTS
    + [(2000 + i, "hot") for i in range(70)]
)


def expected_dedup_results(rows):
    groups = defaultdict(list)
    for doc_id, text in sort_by_id(rows):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    for normalised_text, members in groups.items():
        digest = hashlib.sha256(normalised_text.encode()).hexdigest()
        for index, (doc_id, text) in enumerate(members):
            yield (doc_id, members[0][0], len(members), index == 0, digest), text


@pytest.mark.parametrize("filter_bytes", [1 << 20, 64, 0])
def test_duplicate_groups_are_independent_of_filter_size(documents, filter_bytes):
    result_df = find_exact_duplicates(documents(ROWS).repartition(5), filter_bytes)
    assert collect_multiset(result_df) == Counter(
        result for result, _ in expected_dedup_results(ROWS)
    )


def test_drop_exact_duplicates_preserves_all_columns(documents):
    docs_df = documents(ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df.select("doc_id", "text")) == Counter(
        (result[0], text) for result, text in expected_dedup_results(ROWS) if result[3]
    )


def test_multi_segment_filter_has_low_false_positive_rate(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SEGMENT_WORDS", 512)
    df = spark.range(20_000).selectExpr(
        "id", "xxhash64(if(id < 2000, id % 1000, id)) AS key"
    )
    maybe_duplicate = exact_dedup.build_duplicate_filter(
        df.select("key"), 20_000, 1 << 20
    )
    candidate_ids = collect_multiset(df.filter(maybe_duplicate(df.key)).select("id"))
    assert set(range(2000)) <= set(candidate_ids) and len(candidate_ids) < 2400


def test_empty_input(documents):
    assert find_exact_duplicates(documents([])).collect() == []
    assert drop_exact_duplicates(documents([])).collect() == []
