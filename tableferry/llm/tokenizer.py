"""Encode text with the ``tokenizers`` library, tokenising each distinct word roughly once.

Byte-level BPE never merges across the word boundaries of its split pattern, so texts are split at
a subset of those boundaries and each worker caches the token ids of the resulting segments.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tableferry.llm.arrays import (
    Texts,
    pack_binary,
    slice_texts_by_bytes,
    unpack_binary,
)
from tableferry.llm.units import hash_spans
from tableferry.storage import read_text

# Per-worker cache limit, enough for about 1.5 million words.
CACHE_MAX_BYTES = 40 << 20
CACHE_SLOTS = 1 << 22
IDLE_TIMEOUT_SECONDS = 15
# The library retains about 100 bytes per token until a call's results are released.
BYTES_PER_CALL = 1 << 16

# Possible first bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
BEFORE, BETWEEN = 1, 2


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, location: str, end_id: int) -> Vocabulary:
        """Read a ``tokenizers`` JSON file from a local path or any URI that Spark can access."""
        if not 0 <= end_id < 2**32:
            raise ValueError("end_id must be an unsigned 32-bit number")
        return cls(spark.sparkContext.broadcast(read_text(spark, location)), end_id)

    def encoder(self) -> Encoder:
        """Return the process-wide encoder, which is reused across tasks."""
        return _shared_encoder(self.definition.value, self.end_id)


class Encoder:
    """Produces the same ids as the tokenizer, without special tokens, truncation or padding."""

    def __init__(self, definition: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._safe_cuts = _safe_cuts(json.loads(definition))
        self._remembered = ArrowMemoizer(self._encode_pieces)
        self._end_id = end_id
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = unpack_binary(texts)
        split_types = self._safe_cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        splits = np.zeros(len(data) + 1, bool)
        splits[:-2] = split_types == BEFORE
        # Ignore byte pairs that span two texts: the next text must not affect this one's splits.
        splits[text_offsets - 1] = False
        splits[1:-1] |= split_types == BETWEEN
        splits[text_offsets] = True
        splits = np.flatnonzero(splits)
        segments = pack_binary(data, splits).dictionary_encode()
        encoded = self._remembered(segments.dictionary).take(segments.indices)
        token_ids, segment_offsets = unpack_binary(encoded, self.dtype)
        return token_ids, segment_offsets[np.searchsorted(splits, text_offsets)]

    def encode_documents(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but append the end-of-document id to each text."""
        token_ids, offsets = self.encode(texts)
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        encoded = []
        for batch_slice in slice_texts_by_bytes(segments, BYTES_PER_CALL):
            texts = [
                segment.decode(errors="replace")
                for segment in segments[batch_slice].to_numpy(False)
            ]
            results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            encoded += [
                array(self.dtype.char, result.ids).tobytes() for result in results
            ]
        return pa.array(encoded, pa.binary())


class ArrowMemoizer:
    """Memoizes a function over binary arrays, computing results only for cache misses.

    Values must be non-empty. Values and results are cached in Arrow arrays, which use a quarter of
    the memory of a dict. A lookup finds a candidate row by hash, then checks its value for equality.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_MAX_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._values = self._results = pa.array([b""])
        self._rows = np.zeros(CACHE_SLOTS, np.int32)

    def __call__(self, values: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(values)
        slots = hash_spans(data, offsets[:-1], offsets[1:]) % np.uint64(CACHE_SLOTS)
        row_indices = self._rows[slots]
        misses = np.flatnonzero(pc.not_equal(self._values.take(row_indices), values))
        row_indices[misses] = len(self._values) + np.arange(len(misses))
        self._results = pa.concat_arrays(
            [self._results, self._compute(values.take(misses))]
        )
        self._values = pa.concat_arrays([self._values, values.take(misses)])
        self._rows[slots[misses]] = row_indices[misses]
        results = self._results.take(row_indices)
        self._make_room()
        return results

    def _make_room(self) -> None:
        """Evict the newest entries until the cache fits; earlier values tend to be more frequent."""
        while self._values[1:].nbytes + self._results[1:].nbytes > self._max_bytes:
            new_size = len(self._values) * 3 // 4
            self._values, self._results = (
                self._values[:new_size],
                self._results[:new_size],
            )
            self._rows[self._rows >= new_size] = 0


class _SharedEncoder:
    """Caches a worker's encoder across tasks and releases it after an idle timeout."""

    def __init__(self):
        self._build = lru_cache(maxsize=1)(Encoder)
        self._expiry: Timer | None = None

    def __call__(self, definition: str, end_id: int) -> Encoder:
        if self._expiry:
            self._expiry.cancel()
        self._expiry = Timer(IDLE_TIMEOUT_SECONDS, self._build.cache_clear)
        self._expiry.daemon = True
        self._expiry.start()
        return self._build(definition, end_id)


_shared_encoder = _SharedEncoder()


def _safe_cuts(definition: dict) -> np.ndarray:
    """Build a lookup table of whether splitting before or between two bytes preserves token ids.

    Splitting is safe before the last character of a whitespace run, and between a letter and
    punctuation, unless an added token could be affected. Safe splits are only known for plain
    byte-level tokenizers; with any other tokenizer, texts are not split.
    """
    split_table = np.zeros((256, 256), np.uint8)
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    reserved_bytes = {
        byte for token in added_tokens for byte in token["content"].encode()
    }
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and reserved_bytes.isdisjoint(string.whitespace.encode())
    ):
        added_lead_bytes = {token["content"].encode()[0] for token in added_tokens}
        non_whitespace = sorted(
            set(range(256)) - set(WHITESPACE_LEAD_BYTES) - added_lead_bytes
        )
        punctuation = sorted(set(string.punctuation.encode()) - reserved_bytes)
        split_table[np.ix_(list(string.whitespace.encode()), non_whitespace)] = BEFORE
        split_table[np.ix_(list(string.ascii_letters.encode()), punctuation)] = BETWEEN
    return split_table.ravel()
