"""A distributed index for finding duplicate fingerprints across text shards.

A corpus can have one fingerprint per word, too many to shuffle as individual rows. Instead, each
shard sends one row of packed fingerprints to each index bucket, using four bytes per probe.
Truncating fingerprints can cause false positives, but never false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableferry.llm.arrays import (
    run_start_mask,
    pack_binary,
    index_in,
    run_offsets,
    unpack_binary,
)
from tableferry.llm.tasks import map_groups

REQUEST_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "shard": pa.int64(),
        "entries": pa.binary(),
        "probes": pa.binary(),
    }
)
RESPONSE_SCHEMA = pa.schema({"shard": pa.int64(), "repeats": pa.binary()})
ENTRY_DTYPE = np.dtype([("key", "<u4"), ("label", "<u4"), ("count", "u1")])
REPEAT_DTYPE = np.dtype([("slot", "<u8"), ("label", "<u4")])

LABEL_BITS = 30
HOT_KEY_FLAG = np.uint32(1 << 31)
UNIQUE_LABEL = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class DuplicateFingerprintFinder:
    """Finds the indexed fingerprints that occur more than once, as entries or as probes.

    Each entry has a candidate label, and all occurrences of a fingerprint get the minimum one.
    ``HOT_KEY_FLAG`` is set on the label if there are at least ``crowd`` occurrences. Each shard
    reports at most ``crowd`` occurrences per fingerprint, so a hot key cannot overload a bucket.
    """

    buckets: int
    crowd: int

    def ask(
        self, shard: int, entries: np.ndarray, labels: np.ndarray, probes: np.ndarray
    ) -> pa.Table:
        """Build a shard's request rows, one for each bucket its fingerprints map to."""
        slots = self._slots(entries)
        order = np.argsort(slots)
        slot_offsets = run_offsets(slots[order])
        slots = slots[order[slot_offsets[:-1]]]
        distinct = np.empty(len(slots), ENTRY_DTYPE)
        distinct["key"] = slots
        distinct["label"] = np.minimum.reduceat(labels[order], slot_offsets[:-1])
        distinct["count"] = np.minimum(np.diff(slot_offsets), self.crowd)

        probes = np.sort(self._slots(probes))
        excess_idx = np.flatnonzero(probes[self.crowd :] == probes[: -self.crowd])
        probes = np.delete(probes, excess_idx)

        bucket_ids = [
            (values >> np.uint64(32)).view(np.int64) for values in (slots, probes)
        ]
        buckets = np.union1d(*(ids[run_start_mask(ids)] for ids in bucket_ids))
        offsets = [
            np.append(np.searchsorted(ids, buckets), len(ids)) for ids in bucket_ids
        ]
        packed = [
            pack_binary(distinct, offsets[0]),
            pack_binary(probes.astype("<u4"), offsets[1]),
        ]
        return pa.table(
            [buckets, np.full(len(buckets), shard), *packed], REQUEST_SCHEMA
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return the duplicate fingerprints of each requesting shard."""
        return map_groups(
            requests_df, "bucket", self.buckets, self._answer_bucket, RESPONSE_SCHEMA
        )

    def labels(self, fingerprints: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Look up the labels of a shard's fingerprints, defaulting to ``UNIQUE_LABEL``."""
        duplicates, _ = unpack_binary(responses["repeats"], REPEAT_DTYPE)
        match_idx = index_in(
            self._slots(fingerprints), np.ascontiguousarray(duplicates["slot"])
        )
        return np.append(duplicates["label"], UNIQUE_LABEL)[match_idx]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Encode each fingerprint as its bucket (high 32 bits) and key within it (low 32 bits)."""
        key_mask = np.uint64(2**32 - 1)
        return (hashes >> np.uint64(32)) * np.uint64(
            self.buckets
        ) & ~key_mask | hashes & key_mask

    def _answer_bucket(self, requests: pa.Table) -> pa.Table:
        entries, entry_offsets = unpack_binary(requests["entries"], ENTRY_DTYPE)
        probes, probe_offsets = unpack_binary(requests["probes"], "<u4")
        index = pa.array(np.ascontiguousarray(entries["key"])).dictionary_encode()
        keys = index.dictionary.to_numpy()
        entry_key_idx = index.indices.to_numpy()
        probe_key_idx = index_in(probes, keys)
        hit_idx = np.flatnonzero(probe_key_idx >= 0)

        counts = np.bincount(entry_key_idx, entries["count"], len(keys))
        counts += np.bincount(probe_key_idx[hit_idx], minlength=len(keys))
        labels = np.full(len(keys), UNIQUE_LABEL)
        np.minimum.at(labels, entry_key_idx, np.ascontiguousarray(entries["label"]))
        labels[counts >= self.crowd] |= HOT_KEY_FLAG

        dup_idx = np.flatnonzero(counts[entry_key_idx] > 1)
        matches = (entry_offsets, dup_idx, entry_key_idx), (
            probe_offsets,
            hit_idx,
            probe_key_idx,
        )
        pairs = [
            (np.searchsorted(offsets, match_idx, side="right") - 1) << 32
            | key_idx[match_idx]
            for offsets, match_idx, key_idx in matches
        ]
        pairs = np.sort(np.concatenate(pairs))
        request_idx, key_idx = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
        duplicates = np.empty(len(key_idx), REPEAT_DTYPE)
        duplicates["slot"] = (
            np.uint64(requests["bucket"][0].as_py() << 32) | keys[key_idx]
        )
        duplicates["label"] = labels[key_idx]
        offsets = run_offsets(request_idx)
        shards = requests["shard"].take(request_idx[offsets[:-1]])
        return pa.table([shards, pack_binary(duplicates, offsets)], RESPONSE_SCHEMA)
