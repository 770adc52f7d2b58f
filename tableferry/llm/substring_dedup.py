"""Remove duplicate word sequences from a corpus using fixed-block anchors.

Each text is split into blocks of half a window. Every repeated window fully contains one of these
blocks, so it is enough to index the blocks, probe the index with the block starting at each word,
and extend the hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import index_in, ranges
from tableferry.llm.repeats import Seeds, TaskSizes, remove_repeats
from tableferry.llm.units import WordUnits, rolling_fingerprints


def remove_repeated_words(
    docs: DataFrame, window: int = 35, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and any within the same document. Words are
    compared exactly. Returns one row per input row: ``doc_id``, ``n_words``, ``removed`` (maximal
    spans of word indices, ``stop`` exclusive) and ``text`` (remaining words joined by one space).

    A null text has no words. Rows with null or duplicate ids are treated as separate documents, so
    duplicate rows match each other. Other columns are ignored, and empty input produces empty
    output. Each text is searched in full within one task, regardless of length.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    return remove_repeats(docs, BlockAnchors(window), sizes).select(
        "doc_id",
        F.col("units").alias("n_words"),
        "removed",
        F.col("kept").cast("string").alias("text"),
    )


@dataclass(frozen=True)
class BlockAnchors:
    window: int

    units = WordUnits
    keeps_first = False
    seeds_per_unit = 1.0

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a full aligned block."""
        return (self.window + 1) // 2

    @property
    def seeds_per_window(self) -> int:
        return self.window - self.block + 1

    def seeds(self, units: WordUnits) -> Seeds:
        return self._blocks(units, units.symbols(), 0)

    def repeated(self, passages: WordUnits, starts: np.ndarray) -> np.ndarray:
        word_ids = _factorize(passages.spelled())
        blocks = self._blocks(passages, word_ids, starts)
        anchor_ids = index_in(blocks.prints, blocks.prints[blocks.indexed])
        hits = blocks.places[anchor_ids >= 0]
        anchor_ids = anchor_ids[anchor_ids >= 0]
        is_shared = np.bincount(anchor_ids)[anchor_ids] > 1
        hits = hits[is_shared]
        anchor_ids = _factorize(anchor_ids[is_shared])

        # A window is repeated if another hit matches this one out to both ends of the window.
        left_offsets = range(-1, self.block - self.window - 1, -1)
        right_classes = list(
            _extend_matches(passages, word_ids, hits, anchor_ids, range(self.window))
        )
        is_repeated = np.zeros(len(passages), bool)
        for left_len, left_classes in enumerate(
            _extend_matches(passages, word_ids, hits, anchor_ids, left_offsets)
        ):
            window_classes = _factorize(
                left_classes.astype(np.int64) << 32
                | right_classes[self.window - left_len]
            )
            is_repeated[
                hits[np.bincount(window_classes)[window_classes] > 1] - left_len
            ] = True
        return np.flatnonzero(is_repeated)

    def _blocks(
        self, units: WordUnits, symbols: np.ndarray, starts: np.ndarray | int
    ) -> Seeds:
        """Fingerprint the block at each word. Blocks aligned to the block size are the anchors."""
        lengths = np.diff(units.bounds)
        counts = np.where(lengths >= self.window, lengths - self.block + 1, 0)
        positions = ranges(units.bounds[:-1], counts)
        fingerprints = rolling_fingerprints(symbols, self.block)[positions]
        return Seeds(positions, fingerprints, ranges(starts, counts) % self.block == 0)


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _extend_matches(
    passages: WordUnits,
    word_ids: np.ndarray,
    hits: np.ndarray,
    classes: np.ndarray,
    offsets: range,
) -> Iterator[np.ndarray]:
    """Extend all hits word by word, yielding their equivalence classes after 0, 1, 2, ... words.

    Refining classes avoids pairwise comparison, so a frequent anchor costs no more per hit than a
    rare one. A hit that extends past its passage boundary matches no other hit.
    """
    text_idx = passages.text_at(hits)
    starts = passages.bounds[text_idx]
    stops = passages.bounds[text_idx + 1]
    sentinels = len(word_ids) + np.arange(len(hits))
    yield classes
    for offset in offsets:
        positions = hits + offset
        next_ids = np.where(
            (starts <= positions) & (positions < stops),
            word_ids.take(positions, mode="clip"),
            sentinels,
        )
        classes = _factorize(classes.astype(np.int64) << 32 | next_ids)
        yield classes
