"""Link 64-bit fingerprints within a Hamming distance, using the general pigeonhole principle.

Split the bits into ``m`` parts and give them thresholds that sum to ``distance - m + 1``. Two
fingerprints within the distance are then within the threshold of at least one part; a threshold of
-1 skips that part (Qin et al., 2018). Any such allocation is correct, so each fingerprint uses the
one with the fewest expected candidates, which avoids skewed buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import counts_to_offsets, slice_by_size, ranges, mix64
from tableferry.llm.components import EDGE_SCHEMA, contract_to_stars
from tableferry.llm.groups import hash_bucket, salted_left_join
from tableferry.llm.tasks import (
    Batches,
    compute_num_groups,
    map_batches,
    map_groups,
    sum_arrays,
)
from tableferry.scratch import Scratch

Bits = tuple[int, ...]

WIDTH = 64
# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 64
HISTOGRAM_BITS = 16
TILE_SIDE = 1024
CELL_ENTRIES = 1 << 18
PAIRS_AT_ONCE = 1 << 18
# Broadcast join threshold. Each bucket row is three numbers, so this is a few megabytes.
BROADCAST_BUCKETS = 200_000

ENTRIES = pa.schema(
    {"bucket": pa.int64(), "fingerprint": pa.int64(), "probe": pa.bool_()}
)


def link_near_duplicates(
    fingerprints: DataFrame,
    count: int,
    distance: int,
    scratch: Scratch,
    tile_side: int = TILE_SIDE,
    probe_cost: float = PROBE_COST,
) -> DataFrame:
    """Return edges that connect, directly or transitively, all pairs within ``distance`` bits.

    ``fingerprints`` holds ``count`` distinct values of ``fingerprint``. Every candidate pair is
    verified, but each task emits only a spanning forest of its matches, which preserves the
    connected components.
    """
    partitioning = BitPartitioning.fit(fingerprints, count, distance, probe_cost)
    broadcast_partitioning = fingerprints.sparkSession.sparkContext.broadcast(
        partitioning
    )

    def generate_entries(batches: Batches) -> Batches:
        for batch in batches:
            yield from broadcast_partitioning.value.entries(
                _fingerprints_as_uint64(batch)
            )

    entries = _tile_skewed_buckets(
        map_batches(fingerprints, generate_entries, ENTRIES), tile_side, scratch
    )
    num_parts = len(partitioning.parts)
    num_cells = compute_num_groups(
        fingerprints,
        count * (num_parts + _count_uniform_probes(num_parts, distance)),
        CELL_ENTRIES,
    )
    entries = entries.withColumn("cell", hash_bucket(num_cells, "bucket"))
    return map_groups(
        entries,
        "cell",
        num_cells,
        partial(_verify_candidates, distance=distance),
        EDGE_SCHEMA,
    )


@dataclass(frozen=True)
class BitPartitioning:
    """A partitioning of the bit positions, with the fingerprint distribution within each part.

    ``shares[bits][value, d]`` is the fraction of fingerprints that differ from ``value`` in ``d``
    of those bits. A part wider than ``HISTOGRAM_BITS`` uses several histograms, which are assumed
    to be independent.
    """

    count: int
    distance: int
    probe_cost: float
    parts: list[Bits]
    shares: dict[Bits, np.ndarray]

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, count: int, distance: int, probe_cost: float
    ) -> BitPartitioning:
        """Fit the partitioning in two passes. The collected statistics do not grow with the corpus."""

        def estimate_uniform_cost(num_parts: int) -> float:
            return _count_uniform_probes(num_parts, distance) * (
                probe_cost + count / 2 ** (WIDTH // num_parts)
            )

        cooccurrence = sum_arrays(
            fingerprints, _count_bit_pairs, WIDTH * WIDTH
        ).reshape(WIDTH, WIDTH)
        # Larger corpora get fewer, wider parts, which keeps buckets small.
        best_num_parts = min(range(1, distance + 2), key=estimate_uniform_cost)
        parts = partition_bits(cooccurrence / max(count, 1), best_num_parts)
        blocks = [block for part in parts for block in _blocks(part)]
        offsets = counts_to_offsets(np.array([1 << len(block) for block in blocks]))
        counts = sum_arrays(
            fingerprints, partial(_count_values, blocks=blocks), int(offsets[-1])
        )
        histograms = np.split(counts / max(count, 1), offsets[1:-1])
        shares = {
            block: _histogram_by_distance(h, distance)
            for block, h in zip(blocks, histograms)
        }
        return cls(count, distance, probe_cost, parts, shares)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate plus probe cost, indexed by part, threshold + 1 and fingerprint."""
        num_levels = self.distance + 1
        costs = np.zeros((len(self.parts), num_levels + 1, len(fingerprints)))
        for cost, part in zip(costs, self.parts):
            distance_probs = [np.ones(len(fingerprints)), *[0.0] * self.distance]
            for block in _blocks(part):
                block_probs = self.shares[block][_extract_bits(fingerprints, block)].T
                distance_probs = [
                    sum(distance_probs[d - e] * block_probs[e] for e in range(d + 1))
                    for d in range(num_levels)
                ]
            probe_counts = np.array(
                [[comb(len(part), d)] for d in range(num_levels)], float
            )
            cost[1:] = np.cumsum(
                self.count * np.array(distance_probs) + self.probe_cost * probe_counts,
                axis=0,
            )
        return costs

    def entries(self, fingerprints: np.ndarray) -> Batches:
        """Yield an index entry per fingerprint and part, plus probes up to that part's threshold."""
        thresholds = allocate_thresholds(self.costs(fingerprints))
        for part_index, part in enumerate(self.parts):
            keys = fingerprints & _bit_mask(part)
            yield _build_entry_batch(part_index, keys, fingerprints, probe=False)
            for radius in range(thresholds[part_index].max(initial=-1) + 1):
                masks = _flip_masks(part, radius)
                probe_indices = np.flatnonzero(thresholds[part_index] >= radius)
                for chunk in slice_by_size(
                    np.full(len(probe_indices), len(masks)), PAIRS_AT_ONCE
                ):
                    probe_keys = (keys[probe_indices[chunk], None] ^ masks).ravel()
                    probe_fingerprints = fingerprints[probe_indices[chunk]].repeat(
                        len(masks)
                    )
                    yield _build_entry_batch(
                        part_index, probe_keys, probe_fingerprints, probe=True
                    )


def partition_bits(cooccurrence: np.ndarray, num_parts: int) -> list[Bits]:
    """Split the bits into evenly sized parts, greedily adding the most correlated bit to each.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set. Concentrating the
    skew in a few parts lets a fingerprint skip the parts in which its value is common.
    """
    bit_freqs = np.diag(cooccurrence)
    stddev = np.sqrt(bit_freqs * (1 - bit_freqs)).clip(1e-9)
    correlation = np.abs(cooccurrence - np.outer(bit_freqs, bit_freqs)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(correlation, 0)
    unassigned, parts = list(range(WIDTH)), []
    for remaining_parts in range(num_parts, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            scores = correlation[np.ix_(unassigned, part or unassigned)].sum(axis=1)
            part.append(unassigned.pop(int(scores.argmax())))
        parts.append(tuple(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per part and fingerprint by dynamic programming.

    ``costs[part, u]`` is the cost of threshold ``u - 1``. The chosen ``u`` values must sum to the
    largest possible ``u``, which is the distance plus one.
    """
    num_parts, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[total::-1] + cost[: total + 1] for total in range(num_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.empty((num_parts, num_fingerprints), np.int64)
    remaining = np.full(num_fingerprints, num_levels - 1)
    for part in range(num_parts - 1, 0, -1):
        allocation[part] = choices[part - 1][remaining, np.arange(num_fingerprints)]
        remaining -= allocation[part]
    allocation[0] = remaining
    return allocation - 1


def _count_uniform_probes(num_parts: int, distance: int) -> int:
    """Count the probes per fingerprint when thresholds are allocated as evenly as possible."""
    return sum(
        comb(WIDTH // num_parts, unit // num_parts) for unit in range(distance + 1)
    )


def _tile_skewed_buckets(entries: DataFrame, side: int, scratch: Scratch) -> DataFrame:
    """Split each skewed bucket into a grid of tiles, with every probe/index pair in exactly one."""
    is_probe = F.col("probe")
    grid_sizes = entries.groupBy("bucket").agg(
        F.ceil(F.count_if(is_probe) / side).alias("rows"),
        F.ceil(F.count_if(~is_probe) / side).alias("columns"),
    )
    skewed_buckets, num_skewed = scratch.store(
        grid_sizes.filter("rows > 1 OR columns > 1")
    )
    if num_skewed <= BROADCAST_BUCKETS:
        entries = entries.join(F.broadcast(skewed_buckets), "bucket", "left")
    else:
        entries = salted_left_join(entries, skewed_buckets, "bucket", "fingerprint")

    def when_probe(value: Column, otherwise: Column) -> Column:
        return F.when(is_probe, value).otherwise(otherwise)

    num_rows, num_columns = (F.greatest(name, F.lit(1)) for name in ("rows", "columns"))
    salt = hash_bucket(when_probe(num_rows, num_columns), "fingerprint")
    replica = F.col("other")
    tile_key = F.xxhash64(
        "bucket", when_probe(salt, replica), when_probe(replica, salt)
    ).alias("bucket")
    replica_ids = F.explode(F.sequence(F.lit(0), when_probe(num_columns, num_rows) - 1))
    return entries.withColumn("other", replica_ids).select(
        tile_key, "fingerprint", "probe"
    )


def _verify_candidates(cell: pa.Table, distance: int) -> pa.Table:
    cell = cell.sort_by("bucket")
    buckets, fingerprints, is_probe = (cell[name].to_numpy() for name in ENTRIES.names)
    probes = fingerprints[is_probe]
    indexed = fingerprints[~is_probe]
    starts = np.searchsorted(buckets[~is_probe], buckets[is_probe])
    counts = (
        np.searchsorted(buckets[~is_probe], buckets[is_probe], side="right") - starts
    )
    edges = np.empty((2, 0), np.int64)
    for chunk in slice_by_size(counts, PAIRS_AT_ONCE):
        left = probes[chunk].repeat(counts[chunk])
        right = indexed[ranges(starts[chunk], counts[chunk])]
        # Each pair is found in both directions, so keep only one.
        is_match = (left > right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= distance
        )
        edges = contract_to_stars(
            np.hstack((edges, np.vstack((left[is_match], right[is_match]))))
        )
    return pa.table(list(edges), EDGE_SCHEMA)


def _build_entry_batch(
    part: int, keys: np.ndarray, fingerprints: np.ndarray, probe: bool
) -> pa.RecordBatch:
    buckets = (mix64(keys) + np.uint64(part)).view(np.int64)
    return pa.record_batch(
        [buckets, fingerprints.view(np.int64), np.full(len(keys), probe)], ENTRIES
    )


@cache
def _flip_masks(bits: Bits, count: int) -> np.ndarray:
    """Return every mask with exactly ``count`` of the given bits set."""
    return np.array(list(map(_bit_mask, combinations(bits, count))))


def _bit_mask(bits: Bits) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _blocks(part: Bits) -> Iterator[Bits]:
    return (part[i : i + HISTOGRAM_BITS] for i in range(0, len(part), HISTOGRAM_BITS))


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _extract_bits(fingerprints: np.ndarray, bits: Bits) -> np.ndarray:
    """Pack the given bits of each fingerprint into an integer."""
    return sum(
        (fingerprints.view(np.int64) >> bit & 1) << position
        for position, bit in enumerate(bits)
    )


def _count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
    bits = np.unpackbits(
        _fingerprints_as_uint64(batch).view(np.uint8), bitorder="little"
    )
    bits = bits.reshape(-1, WIDTH).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _count_values(batch: pa.RecordBatch, blocks: Sequence[Bits]) -> np.ndarray:
    fingerprints = _fingerprints_as_uint64(batch)
    return np.concatenate(
        [
            np.bincount(_extract_bits(fingerprints, b), minlength=1 << len(b))
            for b in blocks
        ]
    )


def _histogram_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Compute the histogram mass at each Hamming distance from each value, one bit at a time."""
    values = np.arange(len(histogram))
    shares = np.zeros((len(histogram), distance + 1), np.float32)
    shares[:, 0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        shares[:, 1:] += shares[values ^ 1 << bit, :-1]
    return shares
