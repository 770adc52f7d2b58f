"""Exact deduplication that shuffles only candidate duplicates.

The first pass inserts a hash of every text into a Bloom filter that also tracks which bits were set
twice. The second pass checks each row against those bits: a row with any bit missing is guaranteed
unique and skips the shuffle. The remaining candidates are grouped by their full SHA-256 digest.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tableferry.llm.arrays import pack_binary, run_offsets, mix64, unpack_binary
from tableferry.llm.documents import doc_id
from tableferry.llm.groups import mark_group_representatives, first_row_per_key, serial
from tableferry.llm.tasks import Batches, map_batches, map_groups, map_text_column
from tableferry.scratch import Scratch

# All bits for a hash fall in one 64-bit word, so an insert or lookup is a single operation.
BITS_PER_HASH = 4
HASHES_PER_WORD = 4
SEGMENT_WORDS = 1 << 18
MAX_FILTER_BYTES = 64 << 20

WORD = np.dtype([("number", "<u4"), ("seen", "<u8"), ("twice", "<u8")])
SEGMENTS = pa.schema({"segment": pa.int64(), "words": pa.binary()})

# Matches whitespace runs, except a single space, which is already normalized.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest() -> Column:
    """Return the SHA-256 of the whitespace-normalized text, treating null as empty."""
    normalized = F.regexp_replace(
        F.coalesce(F.col("text"), F.lit("")), UNEVEN_SPACE, " "
    )
    return F.unhex(F.sha2(normalized, 256)).alias("digest")


def find_exact_duplicates(
    docs: DataFrame,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Group texts that are identical after collapsing each whitespace run to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's minimum id), ``group_size``,
    ``kept`` and ``text_sha256``. Exactly one row per group is kept, even if rows are identical.
    Null text is treated as empty, and null ids sort last. Other columns are ignored, empty input
    produces empty output, and texts are compared in full regardless of length.

    The broadcast Bloom filter never exceeds ``max_filter_bytes``. Allow one or two bytes per
    duplicated text; a smaller filter shuffles more unique rows but produces the same result.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    digests, count = scratch.store(docs.select(doc_id(), text_digest(), serial()))
    key = F.xxhash64("digest")
    is_candidate = build_duplicate_filter(digests.select(key), count, max_filter_bytes)(
        key
    )
    singleton_cols = {
        "least": F.col("doc_id"),
        "group_size": F.lit(1),
        "elected": F.lit(True),
    }
    unique = digests.filter(~is_candidate).withColumns(singleton_cols)
    candidates = mark_group_representatives(
        digests.filter(is_candidate), "digest", "doc_id", "serial"
    )
    return candidates.unionByName(unique).select(
        "doc_id",
        F.col("least").alias("keep_id"),
        "group_size",
        F.col("elected").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged.

    Digests are not part of the output, so the Bloom filter uses a cheaper hash and SHA-256 is
    computed only for candidate duplicates.
    """
    key = map_text_column(F.col("text"), _hash_without_whitespace, pa.int64()).alias(
        "key"
    )
    with Scratch(docs.sparkSession) as scratch:
        is_candidate = build_duplicate_filter(
            *scratch.store(docs.select(key)), max_filter_bytes
        )
    flagged = docs.select(
        F.struct("*").alias("row"), is_candidate(key).alias("may_repeat")
    )
    candidates = flagged.filter("may_repeat").select("row", "row.doc_id", "row.text")
    candidates = candidates.select(
        "row", doc_id(), text_digest(), F.xxhash64("text").alias("spacing")
    )
    deduplicated = first_row_per_key(
        candidates, "digest", F.asc_nulls_last("doc_id"), "spacing"
    )
    return (
        flagged.filter("NOT may_repeat")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def build_duplicate_filter(
    hashes: DataFrame, count: int, max_bytes: int
) -> Callable[[Column], Column]:
    """Build a Bloom filter over a 64-bit column and return a UDF that flags candidate duplicates.

    This is the first pass. The UDF has no false negatives and few false positives.
    """
    layout = _FilterLayout.of(count, max_bytes)
    partials = map_batches(hashes, layout.enter, SEGMENTS)
    segments = map_groups(
        partials, "segment", layout.segments, layout.merge, SEGMENTS
    ).toArrow()
    duplicate_bits = np.zeros((layout.segments, layout.sent_words), np.uint64)
    words, _ = unpack_binary(segments["words"], np.uint64)
    duplicate_bits[segments["segment"].to_numpy()] = words.reshape(
        -1, layout.sent_words
    )
    filter_bc = hashes.sparkSession.sparkContext.broadcast(duplicate_bits)

    @F.arrow_udf("boolean")
    def has_all_bits(values: pa.Array) -> pa.Array:
        word_indices, masks = layout.locate(values.to_numpy())
        segment, offset = np.divmod(word_indices, layout.words)
        return pa.array(
            filter_bc.value[segment, offset % layout.sent_words] & masks == masks
        )

    return has_all_bits


def _hash_without_whitespace(texts: pa.Array) -> pa.Array:
    stripped = (
        (text or b"").translate(None, b" \t\n\v\f\r") for text in texts.to_pylist()
    )
    return pa.array(
        np.fromiter(map(xxh3_64_intdigest, stripped), np.uint64).view(np.int64)
    )


@dataclass(frozen=True)
class _FilterLayout:
    """Layout of a Bloom filter with ``segments`` x ``words`` 64-bit words, sized to the corpus.

    The full filter is never materialized in one place. Each segment's task emits only the bits that
    were set twice, which are sparse enough to be OR-folded into ``sent_words`` words.
    """

    segments: int
    words: int
    sent_words: int

    @classmethod
    def of(cls, count: int, max_bytes: int) -> _FilterLayout:
        total_words = count // HASHES_PER_WORD + 1
        max_broadcast_words = max(1, max_bytes // 8)
        segments = min(-(-total_words // SEGMENT_WORDS), max_broadcast_words)
        words = -(-total_words // segments)
        return cls(segments, words, min(words, max_broadcast_words // segments))

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the filter word index and the bit mask for each hash."""
        mixed = mix64(hashes)
        masks = np.zeros(len(hashes), np.uint64)
        for _ in range(BITS_PER_HASH):
            masks |= np.uint64(1) << (mixed & np.uint64(63))
            mixed >>= np.uint64(6)
        return hashes % (self.segments * self.words), masks

    def enter(self, batches: Batches) -> Batches:
        """Yield a sparse partial filter for each batch, pre-aggregated to one entry per word."""
        for batch in batches:
            word_indices, masks = self.locate(batch.column(0).to_numpy())
            word_indices, seen, twice = _merge_filter_words(
                word_indices, masks, np.zeros_like(masks)
            )
            entries = np.empty(len(word_indices), WORD)
            segments, entries["number"] = np.divmod(word_indices, self.words)
            entries["seen"], entries["twice"] = seen, twice
            offsets = run_offsets(segments)
            yield pa.record_batch(
                [segments[offsets[:-1]], pack_binary(entries, offsets)], SEGMENTS
            )

    def merge(self, partials: pa.Table) -> pa.Table:
        entries, _ = unpack_binary(partials["words"], WORD)
        indices, _, twice = _merge_filter_words(
            entries["number"], entries["seen"], entries["twice"]
        )
        duplicate_bits = np.zeros(self.sent_words, np.uint64)
        np.bitwise_or.at(duplicate_bits, indices % self.sent_words, twice)
        return pa.table([partials["segment"][:1], [duplicate_bits.tobytes()]], SEGMENTS)


def _merge_filter_words(
    words: np.ndarray, seen: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge entries by word index, marking any bit set in two entries as seen twice."""
    order = np.argsort(words)
    words, seen, twice = words[order], seen[order], twice[order]
    parity = 0
    while len(pairs := np.flatnonzero(words[1:] == words[:-1])):
        left = pairs[pairs % 2 == parity]
        twice[left] |= twice[left + 1] | seen[left] & seen[left + 1]
        seen[left] |= seen[left + 1]
        words, seen, twice = (
            np.delete(values, left + 1) for values in (words, seen, twice)
        )
        parity = 1 - parity
    return words, seen, twice
