"""Find nearest neighbours by inner product, using a block matrix join on 8-bit codes.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is processed by one
task, which quantises the vectors to int8 and multiplies them tile by tile. The known quantisation
error gives lower and upper bounds on every product, which prune nearly all pairs; the rest are
rescored in double precision. As the bounds always hold, no true neighbour is lost.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import ranges, run_offsets
from tableferry.llm.groups import hash_bucket
from tableferry.llm.tasks import (
    Batches,
    get_parallelism,
    repartition_for_write,
    map_batches,
    map_cogroups,
)
from tableferry.operators.sizing import estimate_size_bytes
from tableferry.scratch import Scratch

BLOCK_VALUES = 1 << 21
TILE_QUERIES = 256
TILE_CANDIDATES = 2048
# Maximum dimension for which the dot product of two code vectors is exact in float32.
MAX_EXACT_FLOAT32_DIM = 2**24 // 127**2
# Added to each quantisation error to cover floating-point rounding in the bounds themselves.
ROUNDING_TOLERANCE = 1e-6
LISTS_PER_BATCH = 4096

NEIGHBOUR_LIST_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    exclude_self: bool = True,
    block_values: int = BLOCK_VALUES,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all if there are fewer.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, 1-based ``rank``,
    ``vec_id`` and ``score``, the inner product of the original vectors in double precision. Ties go
    to the smaller id. With ``exclude_self``, a query skips the candidate with the same id. A block
    holds about ``block_values`` vector components, and each side is shuffled once per block of the
    other.

    A row is dropped if its id is null, or its vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically greatest vector. Only
    vectors of equal dimension are compared. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    scratch = scratch or Scratch(queries.sparkSession)
    queries, num_query_blocks = _prepare_vectors(queries, block_values, scratch)
    candidates, num_candidate_blocks = _prepare_vectors(
        candidates, block_values, scratch
    )
    num_candidate_blocks = max(
        num_candidate_blocks, -(-get_parallelism(candidates) // num_query_blocks)
    )

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1))
        ).alias("other")

    def cogroup_columns(
        query_block: Column, candidate_block: Column
    ) -> list[Column | str]:
        return [
            "vec_id",
            "embedding",
            (query_block * num_candidate_blocks + candidate_block).alias("meeting"),
        ]

    other_block = F.col("other")
    neighbour_lists = map_cogroups(
        queries.select("*", explode_block_ids(num_candidate_blocks)).select(
            cogroup_columns(hash_bucket(num_query_blocks, "vec_id"), other_block)
        ),
        candidates.select("*", explode_block_ids(num_query_blocks)).select(
            cogroup_columns(other_block, hash_bucket(num_candidate_blocks, "vec_id"))
        ),
        "meeting",
        num_query_blocks * num_candidate_blocks,
        partial(_join_blocks, k=k, exclude_self=exclude_self),
        NEIGHBOUR_LIST_SCHEMA,
    )
    neighbour_lists = neighbour_lists.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    return (
        map_batches(neighbour_lists, partial(_merge_top_k, k=k), NEIGHBOUR_LIST_SCHEMA)
        .select("query_id", F.posexplode(F.arrays_zip("ids", "scores")))
        .selectExpr(
            "query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
        )
    )


def _prepare_vectors(
    vectors: DataFrame, block_values: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id, and the number of blocks they need."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    valid_df = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    valid_df = valid_df.agg(F.max("embedding").alias("embedding"))
    valid_df, _ = scratch.store(
        repartition_for_write(valid_df, estimate_size_bytes(vectors))
    )
    num_values = valid_df.agg(F.sum(F.size("embedding"))).first()[0] or 1
    return valid_df, -(-num_values // block_values)


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``scales`` times int8 ``codes``. Norms are in units of the scale."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantisedVectors:
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled)
        norms = np.linalg.norm(codes, axis=1)
        errors = np.linalg.norm(scaled - codes, axis=1) + ROUNDING_TOLERANCE
        return cls(ids, vectors, codes.astype(np.int8), max_abs / 127, norms, errors)

    def bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each inner product, using Cauchy-Schwarz."""
        # The product is an integer; the cast to floating point is only needed to use BLAS.
        dtype = (
            np.float32 if self.codes.shape[1] <= MAX_EXACT_FLOAT32_DIM else np.float64
        )
        product = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        error_factors = np.column_stack((self.norms + self.errors, self.errors))
        error_bound = error_factors @ np.vstack((other.errors, other.norms))
        scales = np.outer(self.scales, other.scales)
        return (product - error_bound) * scales, (product + error_bound) * scales


def _build_quantised_tiles(
    block: pa.Table, dimension: int, tile_size: int
) -> list[QuantisedVectors]:
    block = block.filter(pc.equal(pc.list_value_length(block["embedding"]), dimension))
    ids = block["vec_id"].to_numpy()
    vectors = (
        pc.list_flatten(block["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(-1, dimension)
    )
    tiles = (slice(start, start + tile_size) for start in range(0, len(ids), tile_size))
    return [QuantisedVectors.of(ids[tile], vectors[tile]) for tile in tiles]


def _join_blocks(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [NEIGHBOUR_LIST_SCHEMA.empty_table()]
    for dimension in pc.list_value_length(queries["embedding"]).unique().to_pylist():
        candidate_tiles = _build_quantised_tiles(candidates, dimension, TILE_CANDIDATES)
        for query_tile in _build_quantised_tiles(queries, dimension, TILE_QUERIES):
            results.append(_search_top_k(query_tile, candidate_tiles, k, exclude_self))
    return pa.concat_tables(results)


def _search_top_k(
    queries: QuantisedVectors,
    candidate_tiles: list[QuantisedVectors],
    k: int,
    exclude_self: bool,
) -> pa.Table:
    """Find each query's top ``k`` candidates, pruning by a lower bound on the k-th best score."""
    rows, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    thresholds = np.full(len(queries.ids), -np.inf)
    for tile in candidate_tiles:
        lower, upper = queries.bounds(tile)
        is_excluded = (queries.ids[:, None] == tile.ids) & exclude_self
        if len(tile.ids) >= k and np.isinf(thresholds).any():
            lower[is_excluded] = -np.inf
            thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
        query_indices, candidate_indices = np.nonzero(
            ~(is_excluded | (upper < thresholds[:, None]))
        )
        # Sum in a fixed order so that equal vectors get equal scores in every tile.
        exact_scores = np.zeros(len(query_indices))
        for left, right in zip(queries.vectors.T, tile.vectors.T):
            exact_scores += left[query_indices] * right[candidate_indices]

        rows, ids = np.append(rows, query_indices), np.append(
            ids, tile.ids[candidate_indices]
        )
        scores = np.append(scores, exact_scores)
        order = np.lexsort((ids, -scores, rows))
        ranks = ranges(1, np.diff(run_offsets(rows[order])))
        thresholds[rows[order[ranks == k]]] = scores[order[ranks == k]]
        rows, ids, scores = (
            values[order[ranks <= k]] for values in (rows, ids, scores)
        )
    offsets = run_offsets(rows).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in (ids, scores)
    ]
    return pa.table(
        [queries.ids[rows[offsets[:-1]]], *list_arrays], NEIGHBOUR_LIST_SCHEMA
    )


def _merge_top_k(batches: Batches, k: int) -> Batches:
    """Heap-merge each query's sorted lists, one per candidate block, into its overall top ``k``."""

    def merge_row(top_k: list[tuple[float, int]], row: dict) -> list[tuple[float, int]]:
        entries = zip((-score for score in row["scores"]), row["ids"])
        return list(islice(heapq.merge(top_k, entries), k))

    def iter_merged_rows() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for query_id, query_rows in groupby(rows, itemgetter("query_id")):
            neg_scores, ids = zip(*reduce(merge_row, query_rows, []))
            yield {
                "query_id": query_id,
                "ids": ids,
                "scores": [-neg_score for neg_score in neg_scores],
            }

    results = iter_merged_rows()
    while batch_rows := list(islice(results, LISTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, NEIGHBOUR_LIST_SCHEMA)
