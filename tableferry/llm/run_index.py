"""Run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run ends.

This is the r-index of Gagie, Navarro and Prezza (2020). Its size scales with the number of BWT
runs, which barely grows as more copies of the same text are added.
"""

from __future__ import annotations

import numpy as np

from tableferry.llm.arrays import counts_to_offsets, run_start_mask, run_offsets


def concat_with_terminators(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Terminate passage ``i`` with symbol ``i``; return the combined text and terminator positions.

    Byte values are shifted above the terminators, so no match crosses a passage boundary.
    """
    terminators = np.arange(len(bounds) - 1)
    text = np.insert(data.astype(np.int32) + len(terminators), bounds[1:], terminators)
    return text, bounds[1:] + terminators


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a terminated text by prefix doubling."""
    bits = max(len(text), int(text.max())).bit_length()
    positions = np.arange(len(text))
    ranks = text.astype(np.int32)
    prefix_len = 1
    while True:
        keys = ranks.astype(np.int64) << bits
        keys[:-prefix_len] |= ranks[prefix_len:]
        order, keys = _sort_by_key(keys, positions, bits)
        is_new_key = run_start_mask(keys)
        if is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key, dtype=np.int32)
        prefix_len *= 2


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(values, keys)`` sorted by key, then value. Values must fit in ``value_bits`` bits."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.lexsort((values, keys))
        return values[order], keys[order]
    # Packing each value into its key and sorting is several times faster than an argsort.
    keys = keys << value_bits
    keys |= values
    keys.sort()
    values = keys & ((1 << value_bits) - 1)
    keys >>= value_bits
    return values, keys


class RunIndex:
    """An r-index storing each BWT run's symbol and last suffix, plus a bit vector of run starts."""

    def __init__(self, text: np.ndarray):
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        bounds = run_offsets(bwt)
        self.heads = bwt[bounds[:-1]]
        self.samples = suffix_array[bounds[1:] - 1]
        is_run_start = np.pad(run_start_mask(bwt), (0, -len(text) % 64))
        self._tops = np.packbits(is_run_start, bitorder="little").view("<i8")
        self._runs_before = counts_to_offsets(
            np.bitwise_count(self._tops.view(np.uint64))
        )

        # The LF mapping sends the runs, sorted by symbol, to consecutive rows.
        runs = np.arange(len(self.heads))
        by_head, _ = _sort_by_key(
            self.heads.astype(np.int64), runs, len(runs).bit_length()
        )
        self._shift = np.empty(len(by_head), np.int32)
        self._shift[by_head] = (
            counts_to_offsets(np.diff(bounds)[by_head])[:-1] - bounds[by_head]
        )
        self._sample_above = np.empty_like(self.samples)
        self._sample_above[by_head] = np.roll(self.samples[by_head], 1)

    def matching_statistics(
        self, text: np.ndarray, ends: np.ndarray, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each suffix's lexicographic predecessor and their match length.

        All passages are traversed backwards through the BWT in lockstep. Within a run, stepping
        back one position extends the current match by one symbol. A match can only break at a run
        start, where the new predecessor is a sampled run end, so text is only compared there.
        Lengths are exact up to ``max_length``.
        """
        predecessors = np.empty(len(text), np.int64)
        restarts = np.ones(len(text), bool)
        passage_lengths = np.diff(ends, prepend=-1) - 1
        by_length = np.argsort(-passage_lengths)
        rows = by_length
        positions = ends[by_length]
        predecessor = ends[by_length - 1]
        predecessors[positions] = predecessor
        for num_active in np.searchsorted(
            -passage_lengths[by_length], -np.arange(passage_lengths.max())
        ).tolist():
            rows = rows[:num_active]
            positions = positions[:num_active] - 1
            runs, is_run_start = self._runs_at(rows)
            predecessor = (
                np.where(
                    is_run_start, self._sample_above[runs], predecessor[:num_active]
                )
                - 1
            )
            rows = rows + self._shift[runs]
            predecessors[positions], restarts[positions] = predecessor, is_run_start
        predecessors %= len(text)

        restarts = np.flatnonzero(restarts)
        match_ends = restarts + _match_lengths(
            text, restarts, predecessors[restarts], max_length
        )
        lengths = np.repeat(match_ends, np.diff(restarts, prepend=-1)) - np.arange(
            len(text)
        )
        return predecessors, np.minimum(lengths, max_length)

    def _runs_at(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the run containing each row, and whether the row starts that run."""
        word_idx = rows >> 6
        prefix_bits = self._tops[word_idx] << (~rows & 63)
        runs = (
            self._runs_before[word_idx]
            + np.bitwise_count(prefix_bits.view(np.uint64))
            - 1
        )
        return runs, prefix_bits < 0


def _match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each pair's common prefix length, capped at ``max_length``; zero for equal positions."""
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(left != right)
    left, right = left[active], right[active]
    for offset in range(max_length):
        matched = np.flatnonzero(text[offset:][left] == text[offset:][right])
        active = active[matched]
        left = left[matched]
        right = right[matched]
        lengths[active] = offset + 1
    return lengths
