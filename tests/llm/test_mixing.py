"""Test per-source target sizes and how closely the rounded mix matches them."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tableferry.llm import mix_sources, plan_mix, repeating_weights
from tableferry.llm.mixing import round_pair
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, words_of
from tests.support import collect_multiset

SCHEMA = "doc_id long, text string, source string"


def make_corpus():
    rng = random.Random(3)
    sources = (
        ["hot"] * 700
        + ["Z"] * 9
        + ["a"] * 200
        + ["é"] * 60
        + ["😀"] * 150
        + ["\uff21"] * 90
    )
    rows = [
        (1000 + i, "w " * rng.randrange(60), source) for i, source in enumerate(sources)
    ]
    return (
        rows
        + [(*row, None) for row in EDGE_CASE_DOCUMENTS]
        + [(1, "", ""), (2, "w " * 9000, "hot")]
    )


def compute_target_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name for name in weights if weights[name] * scale > 3 * sizes[name]
        ]
        if not capped_sources:
            return sizes, targets | {
                name: weight * scale for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


@pytest.mark.parametrize("fan_in", [4096, 12])
def test_each_source_is_within_half_a_document_of_target_size(
    frame, clashing, conf, fan_in
):
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rows = make_corpus()
    docs_df = clashing(frame(SCHEMA, *rows))
    plan = plan_mix(
        docs_df, repeating_weights(docs_df, (5, 2, 1)), fan_in=fan_in
    ).collect()
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text, _ in rows
    )
    sizes, targets = compute_target_sizes(rows)
    by_source = defaultdict(list)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.copies <= 3
        )
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_mix_matches_plan_regardless_of_partitioning(frame, clashing, conf):
    docs_df = clashing(frame(SCHEMA, *make_corpus()))
    weights_df = repeating_weights(docs_df, (5, 2, 1))
    planned_copies = Counter()
    for row in plan_mix(docs_df, weights_df).collect():
        planned_copies[row.doc_id] += row.copies
    conf("spark.sql.shuffle.partitions", "3")
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    mixed_df = mix_sources(docs_df.repartition(5), weights_df)
    assert mixed_df.columns == docs_df.columns
    assert collect_multiset(mixed_df.select("doc_id")) == +planned_copies


def test_excludes_sources_without_a_weight(frame):
    docs_df = frame(
        SCHEMA, (1, "a b", "wanted"), (2, "c d", "unlisted"), (3, "e f g h i j", None)
    )
    weights_df = frame("source string, weight double", ("wanted", 1.0), (None, None))
    assert collect_multiset(mix_sources(docs_df, weights_df).select("doc_id")) == {1: 3}


@pytest.mark.parametrize(
    "a, size_a, b, size_b", [(0.3, 10, 0.3, 10), (0.9, 3, 0.6, 500)]
)
def test_round_pair_preserves_word_count_and_expected_values(a, size_a, b, size_b):
    outcomes = np.array(
        [round_pair(a, size_a, b, size_b, draw) for draw in np.arange(1000) / 1000]
    )
    assert np.isin(outcomes, (0, 1)).any(axis=1).all()
    assert outcomes @ (size_a, size_b) == pytest.approx(a * size_a + b * size_b)
    assert outcomes.mean(axis=0) == pytest.approx((a, b), abs=0.002)


def test_empty_input(frame):
    docs_df = frame(SCHEMA)
    assert mix_sources(docs_df, repeating_weights(docs_df, (5, 2, 1))).collect() == []
