"""Deduplicate long byte strings using run-length indexes, keeping the first occurrence.

An index of the full corpus would not fit on one machine and would mostly hold unique text.
Instead, minimizers select candidate passages and group those that could match. Each group is
highly repetitive, which makes a run-length index small and fast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tableferry.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    find_roots,
    mix64,
    sliding_min,
)
from tableferry.llm.repeats import Seeds, TaskSizes, remove_repeats
from tableferry.llm.run_index import RunIndex, concat_with_terminators
from tableferry.llm.units import ByteUnits, sliding_uint64

# Minimizers are computed for this many windows at a time, so that a position fits in 16 bits.
STRIDE = 1 << 15
POSITION_MASK = np.uint32(0xFFFF)


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that also occurs earlier in the corpus.

    The corpus is ordered by document id, then offset; matches may overlap but never cross
    documents. Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal byte
    spans, ``stop`` exclusive) and ``kept``. The ``kept`` column is binary because a span boundary
    may fall inside a multi-byte character.

    A null text is treated as empty, and null ids sort last. Rows that share an id are separate
    documents in a deterministic order, so one of two duplicate rows keeps its text. Other columns
    are ignored, and empty input produces empty output. Texts of any length are searched in full.
    """
    if not 8 <= window <= STRIDE:
        raise ValueError(f"a window holds between 8 and {STRIDE} bytes")
    return remove_repeats(docs, RunMatches(window), sizes).withColumnRenamed(
        "units", "n_bytes"
    )


@dataclass(frozen=True)
class RunMatches:
    window: int

    units = ByteUnits
    keeps_first = True
    seeds_per_window = 1

    @property
    def seed_bytes(self) -> int:
        return 8 * max(1, self.window // 16)

    @property
    def seeds_per_unit(self) -> float:
        return 2 / (self.window - self.seed_bytes + 2)

    def seeds(self, units: ByteUnits) -> Seeds:
        """Return each window's minimizer: the leftmost seed with the smallest prefix hash."""
        byte_8grams = sliding_uint64(units.data)
        fits = units.fits(self.window)
        num_candidates = self.window - self.seed_bytes + 1
        positions = np.arange(STRIDE + num_candidates, dtype=np.uint32)
        window_starts = [np.empty(0, np.int64)]
        seed_starts = [np.empty(0, np.int64)]
        for start in range(0, len(units) - self.window + 1, STRIDE):
            hashes = byte_8grams[
                start : start + STRIDE + num_candidates - 1
            ] * GOLDEN_RATIO_64 >> np.uint64(32)
            packed_keys = (
                hashes.astype(np.uint32) & ~POSITION_MASK | positions[: len(hashes)]
            )
            minimizers = sliding_min(packed_keys, num_candidates)
            window_fits = fits[start : start + len(minimizers)]
            run_starts = np.flatnonzero(
                window_fits & run_start_mask(minimizers, window_fits)
            )
            window_starts.append(start + run_starts)
            seed_starts.append(
                start + (minimizers[run_starts] & POSITION_MASK).astype(np.int64)
            )
        window_starts = np.concatenate(window_starts)
        seed_starts = np.concatenate(seed_starts)
        fingerprints = np.zeros(len(seed_starts), np.uint64)
        for offset in range(0, self.seed_bytes, 8):
            fingerprints = mix64(fingerprints + byte_8grams[seed_starts + offset])
        return Seeds(window_starts, fingerprints, np.ones(len(window_starts), bool))

    def repeated(self, passages: ByteUnits, starts: np.ndarray) -> np.ndarray:
        text, ends = concat_with_terminators(passages.data, passages.bounds)
        predecessors, lengths = RunIndex(text).matching_statistics(
            text, ends, self.window
        )
        # Full-length matches link all occurrences of a window to one root. Keep the earliest.
        positions = np.arange(len(text))
        roots = find_roots(np.where(lengths >= self.window, predecessors, positions))
        first_positions = positions.copy()
        np.minimum.at(first_positions, roots, positions)
        return np.flatnonzero(np.delete(first_positions[roots] < positions, ends))
