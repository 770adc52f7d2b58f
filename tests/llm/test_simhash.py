"""Test SimHash fingerprints, Hamming search and connected components against brute force."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from tableferry.llm import drop_near_duplicates, find_near_duplicates, pigeonhole
from tableferry.llm.components import connected_components
from tableferry.llm.pigeonhole import (
    BitPartitioning,
    allocate_thresholds,
    partition_bits,
    link_near_duplicates,
)
from tableferry.scratch import Scratch
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_by_id,
    random_text,
    make_repetitive_corpus,
    words_of,
)
from tests.support import collect_multiset


def fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    value = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return value - (value >> 63 << 64)


def find_component_roots(fingerprints, distance):
    roots = {}
    for start in sorted(fingerprints):
        stack = [] if start in roots else [start]
        while stack:
            roots[current := stack.pop()] = start
            neighbors = [
                fp
                for fp in fingerprints
                if ((fp ^ current) % 2**64).bit_count() <= distance
            ]
            stack += [fp for fp in neighbors if fp not in roots]
            roots |= dict.fromkeys(neighbors, start)
    return roots


def make_clustered_fingerprints():
    """Generate chains of fingerprints with up to five bit flips per step.

    A third of the fingerprints differ only in their lowest 20 bits.
    """
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(20) for _ in range(400)] + [
        rng.getrandbits(64) for _ in range(80)
    ]
    while len(fingerprints) < 1200:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints[300:]) ^ flip_mask)
    return list({value - 2**63 for value in fingerprints})


def test_near_duplicate_groups_match_brute_force(documents):
    rng = random.Random(10)
    words = random_text(rng, 400).split()
    rows = (
        make_repetitive_corpus(10)
        + EDGE_CASE_DOCUMENTS
        + [(800, "Two WORDS"), (801, random_text(rng, 70_000))]
    )
    for doc_id in range(1000, 1080):
        words[rng.randrange(400)] = random_text(rng, 1)
        rows.append((doc_id, " ".join(words)))
    rows = sort_by_id(rows)
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = find_component_roots(set(fingerprints), 3)
    groups = [roots[value] for value in fingerprints]
    assert len(set(groups)) < len(set(fingerprints)) - 20

    docs = documents(rows)
    assert collect_multiset(find_near_duplicates(docs).drop("identity")) == Counter(
        (
            rows[i][0],
            fingerprints[i],
            rows[groups.index(g)][0],
            groups.count(g),
            groups.index(g) == i,
        )
        for i, g in enumerate(groups)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        rows[groups.index(g)] for g in set(groups)
    )


@pytest.mark.parametrize(
    "distance, probe_cost, broadcast",
    [(3, 64, 1000), (3, 0.01, 0), (5, 0.01, 1000), (0, 64, 0)],
)
def test_thresholds_and_tiling_preserve_connected_components(
    spark, frame, monkeypatch, distance, probe_cost, broadcast
):
    monkeypatch.setattr(pigeonhole, "BROADCAST_BUCKETS", broadcast)
    fingerprints = make_clustered_fingerprints()
    with Scratch(spark) as scratch:
        fingerprints_df = frame("fingerprint long", *fingerprints)
        edges_df = link_near_duplicates(
            fingerprints_df, len(fingerprints), distance, scratch, 16, probe_cost
        )
        actual = dict(connected_components(edges_df, scratch).collect())
    assert actual == {
        fp: root
        for fp, root in find_component_roots(fingerprints, distance).items()
        if fp != root
    }


def test_threshold_allocation_skips_unselective_bit_partitions(frame):
    fingerprints = make_clustered_fingerprints()
    partitioning = BitPartitioning.fit(
        frame("fingerprint long", *fingerprints), len(fingerprints), 3, probe_cost=0.01
    )
    thresholds = allocate_thresholds(
        partitioning.costs(np.array(fingerprints).view(np.uint64))
    )
    assert (thresholds.sum(axis=0) == 3 - len(partitioning.parts) + 1).all()
    assert (
        thresholds.min() == -1 and len({tuple(column) for column in thresholds.T}) > 1
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(2).random((3, 5, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda a: costs[range(3), a, query].sum()
        )


def test_groups_correlated_bits_into_same_partition():
    bits = np.tile(np.random.default_rng(3).integers(0, 2, (500, 4)), 16)
    bit_partitions = partition_bits(bits.T @ bits / 500, 4)
    assert sorted(map(sorted, bit_partitions)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_connects_path_and_star_graphs_across_partitions(spark, frame, conf):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path_nodes = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1250, leaf) for leaf in range(1000, 1500) if leaf != 1250),
    ]
    edges_df = frame("high long, low long", *((max(edge), min(edge)) for edge in edges))
    with Scratch(spark) as scratch:
        actual = dict(connected_components(edges_df, scratch).collect())
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        range(1001, 1500), 1000
    )


def test_handles_empty_input(documents):
    assert drop_near_duplicates(documents([])).collect() == []
