"""Test the block matrix nearest-neighbour join against a brute-force reference."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tableferry.llm import nearest_neighbours
from tableferry.llm.neighbours import QuantisedVectors
from tests.support import collect_multiset

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-[*accumulate(a * b for a, b in zip(query, vector))][-1], vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("count, block_values", [(300, 40), (20_000, 1 << 21)])
def test_matches_brute_force_with_ties_and_varying_norms(
    frame, clashing, count, block_values
):
    rng = np.random.default_rng(count)
    vectors = (rng.normal(size=(count, 6)) * rng.lognormal(size=(count, 1))).astype(
        np.float32
    )
    vectors[::3] = 40 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    queries = rows[:14]
    input_dfs = (clashing(frame(SCHEMA, *input_rows)) for input_rows in (queries, rows))
    neighbours_df = nearest_neighbours(*input_dfs, k=20, block_values=block_values)
    assert collect_multiset(neighbours_df) == Counter(brute_force(queries, rows, 20))


def test_ignores_invalid_vectors(frame):
    valid = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 2.0**100]),
        (3, [2.0**-140, 0.0]),
        (4, [1.0]),
        (5, [2.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    ignored_rows = [
        *enumerate(invalid, 10),
        (None, [1.0, 1.0]),
        valid[0],
        (1, [0.5, 9.0]),
    ]
    vectors_df = frame(SCHEMA, *valid, *ignored_rows)
    assert collect_multiset(nearest_neighbours(vectors_df, vectors_df)) == Counter(
        brute_force(valid, valid, 20)
    )


def test_exclude_self_controls_self_matches(frame):
    vectors_df = frame(SCHEMA, (1, [2.0]))
    assert collect_multiset(
        nearest_neighbours(vectors_df, vectors_df, exclude_self=False)
    ) == {(1, 1, 1, 4.0): 1}
    assert nearest_neighbours(vectors_df, vectors_df).collect() == []


def test_empty_queries_or_candidates(frame):
    vectors_df = frame(SCHEMA, (1, [1.0]))
    empty_df = frame(SCHEMA)
    assert nearest_neighbours(vectors_df, empty_df).collect() == []
    assert nearest_neighbours(empty_df, vectors_df).collect() == []


@pytest.mark.parametrize("dimension", [1, 64, 2000])
def test_dot_product_bounds_are_valid_and_tight(dimension):
    vectors = np.random.default_rng(1).normal(size=(200, dimension))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    quantised = QuantisedVectors.of(np.arange(200), vectors)
    lower, upper = quantised.bounds(quantised)
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()
    assert (upper - lower).max() < 0.06
