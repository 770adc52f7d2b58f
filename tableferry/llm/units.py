"""Represent a batch of texts as a flat sequence of units (bytes or words)."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    counts_to_offsets,
    pack_binary,
    ranges,
    mix64,
    unpack_binary,
)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full span, in 8-byte blocks. Spans must be non-empty."""
    windows = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
        return mix64(
            (windows[positions] << excess_bits)
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = stops - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_blocks)
    offsets = 8 * ranges(1, extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


def rolling_fingerprints(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit fingerprint of each window of ``length`` symbols using prefix doubling."""
    fingerprints = symbols.astype(np.uint64, copy=False)
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        combined = fingerprints[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * window_size))
        combined ^= combined >> np.uint64(32)
        combined += fingerprints[step:]
        fingerprints = combined
        window_size = window_size + step
    return mix64(fingerprints)


class TextUnits(ABC):
    """A batch of texts indexed by batch-wide unit position. Text ``i`` starts at ``bounds[i]``."""

    data: np.ndarray
    bounds: np.ndarray
    usual_bytes: int

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the start positions where ``length`` units fit within a single text."""
        is_valid_start = np.ones(len(self), bool)
        tail_lengths = np.minimum(np.diff(self.bounds), length - 1)
        is_valid_start[ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = False
        return is_valid_start

    def outside(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of units outside the sorted, disjoint spans, and the adjusted text bounds."""
        edges = np.concatenate(
            ([0], np.column_stack((starts, stops)).ravel(), [len(self)])
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        num_removed = counts_to_offsets(stops - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return keep_mask, self.bounds - num_removed

    @abstractmethod
    def symbols(self) -> np.ndarray:
        """Return an integer for each unit. Equal units get the same value across batches."""

    @abstractmethod
    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the text of each span, with any separators between units normalised."""

    @abstractmethod
    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return each text with the given spans removed. Spans must be sorted and disjoint."""

    def _byte_spans(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        view = memoryview(self.data)
        return (
            bytes(view[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        )


class ByteUnits(TextUnits):
    usual_bytes = 1

    def __init__(self, texts: Texts):
        self.data, self.bounds = unpack_binary(texts)

    def symbols(self) -> np.ndarray:
        return self.data

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        return pa.array(self._byte_spans(starts, stops), pa.binary())

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        keep_mask, bounds = self.outside(starts, stops)
        return pack_binary(self.data[keep_mask], bounds)


class WordUnits(TextUnits):
    """Words delimited by ASCII whitespace: space, and tab through carriage return."""

    usual_bytes = 6

    def __init__(self, texts: Texts):
        self.data, byte_bounds = unpack_binary(texts)
        in_word = (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, byte_bounds)

    def spelled(self, positions: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the bytes of the words at the given positions (all words by default)."""
        edges = np.column_stack((self.starts[positions], self.stops[positions])).ravel()
        words_and_gaps = pack_binary(self.data, np.append(edges, len(self.data)))
        return words_and_gaps.take(np.arange(0, len(edges), 2))

    def symbols(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.stops)

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        spans = self._byte_spans(self.starts[starts], self.stops[stops - 1])
        return pa.array((b" ".join(span.split()) for span in spans), pa.binary())

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        keep_mask, bounds = self.outside(starts, stops)
        words = pa.ListArray.from_arrays(
            bounds.astype(np.int32), self.spelled(keep_mask)
        )
        return pc.binary_join(words, pa.scalar(b" "))
