"""Spark job that removes repeated windows from a corpus, with a pluggable matching method.

1. Hash-partition the documents into shards of a few megabytes. This is the only shuffle of full
   texts; later steps reuse its output.
2. Extract seeds from each shard and look up which ones are duplicated across the corpus. A window
   without a duplicated seed is unique. Every other window gets a label from its seeds, so equal
   windows have equal labels. Adjacent windows with the same label are shuffled as one passage.
3. Handle hot keys. A very frequent seed, e.g. from a licence line, is not selective and would skew
   one task, so its windows get a second lookup on their full content. Windows that are still hot
   are split by content-defined chunking, and only one of each set of identical chunks is compared.
4. Partition the passages by label and compare their actual content with the matching method.
5. Cogroup the repeated spans with their shards and remove them from the texts.

Fingerprints only select candidates, so a collision costs time but never changes the result. There
is no sampling or broadcasting, and group sizes are bounded regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.arrays import (
    run_start_mask,
    slice_by_size,
    run_offsets,
    mix64,
    sliding_min,
)
from tableferry.llm.census import (
    HOT_KEY_FLAG,
    LABEL_BITS,
    REQUEST_SCHEMA,
    UNIQUE_LABEL,
    DuplicateFingerprintFinder,
)
from tableferry.llm.documents import select_id_and_text, measure_corpus
from tableferry.llm.groups import hash_bucket, chunk_duplicates
from tableferry.llm.tasks import (
    Batches,
    compute_num_groups,
    map_batches,
    map_cogroups,
    map_groups,
)
from tableferry.llm.units import TextUnits, rolling_fingerprints
from tableferry.operators.sizing import get_shuffle_partitions

# Documents are keyed by (shard, row), which also works for null and duplicate ids.
SPAN_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("shard", "row", "start", "stop")}
)
PASSAGE_SCHEMA = pa.schema(
    [
        *SPAN_SCHEMA,
        ("doc_id", pa.int64()),
        ("label", pa.int64()),
        ("crowded", pa.bool_()),
        ("text", pa.binary()),
    ]
)
REMOVED_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "units": pa.int64(),
        "removed": pa.list_(REMOVED_SPAN_TYPE),
        "kept": pa.binary(),
    }
)

# Per-row overhead on top of the text, so that a shard of empty texts is also bounded.
ROW_BYTES = 64
# Maximum extent of one label and one passage, in multiples of the window length.
LABEL_REACH = 18
PASSAGE_REACH = 9


@dataclass(frozen=True)
class TaskSizes:
    """Limits on how much data a task processes at a time. These do not affect results."""

    shard_bytes: int = 2 << 20
    bucket_seeds: int = 1 << 20
    compared_bytes: int = 1 << 19
    crowd: int = 64

    def __post_init__(self):
        if not 2 <= self.crowd <= 255:
            raise ValueError("crowd must lie between 2 and 255")


class Seeds(NamedTuple):
    """Fingerprints sorted by position. Seeds that are not ``indexed`` only probe the index."""

    places: np.ndarray
    prints: np.ndarray
    indexed: np.ndarray


class DedupMethod(Protocol):
    """Strategy for finding repeated sequences of ``window`` units.

    A window's seeds are the last one at or before its position and the ``seeds_per_window - 1``
    that follow. Equal windows must have equal seeds, at least one of which is indexed.
    """

    window: int
    units: type[TextUnits]
    keeps_first: bool
    seeds_per_unit: float
    seeds_per_window: int

    def seeds(self, units: TextUnits) -> Seeds: ...

    def repeated(self, passages: TextUnits, starts: np.ndarray) -> np.ndarray:
        """Return the sorted positions of the windows to remove, given passages in corpus order.

        ``starts`` holds each passage's offset within its document.
        """


def remove_repeats(docs: DataFrame, method: DedupMethod, sizes: TaskSizes) -> DataFrame:
    """Return each document's ``doc_id``, ``units`` count, ``removed`` spans and ``kept`` text."""
    texts = select_id_and_text(docs)
    num_docs, total_bytes = measure_corpus(texts)
    num_units = total_bytes / method.units.usual_bytes

    def make_finder(num_seeds: float) -> DuplicateFingerprintFinder:
        return DuplicateFingerprintFinder(
            compute_num_groups(texts, num_seeds, sizes.bucket_seeds), sizes.crowd
        )

    steps = _DedupSteps(
        method,
        sizes,
        make_finder(num_units * method.seeds_per_unit),
        make_finder(num_units),
    )
    num_shards = compute_num_groups(
        texts, total_bytes + ROW_BYTES * num_docs, sizes.shard_bytes
    )
    shard_col = hash_bucket(num_shards, "doc_id", "text", "first_copy").alias("shard")
    shards = chunk_duplicates(texts, "doc_id").select("doc_id", "text", shard_col)
    by_shard = "shard", num_shards

    requests = map_groups(shards, *by_shard, steps.ask_seeds, REQUEST_SCHEMA)
    responses = steps.seed_census.answer(requests)
    passages = map_cogroups(
        shards, responses, *by_shard, steps.find_passages, PASSAGE_SCHEMA
    )
    requests = map_groups(
        passages, *by_shard, steps.ask_crowded_windows, REQUEST_SCHEMA
    )
    responses = steps.window_census.answer(requests)
    passages = map_cogroups(
        passages, responses, *by_shard, steps.thin_crowds, PASSAGE_SCHEMA
    )

    def find_repeated_spans(candidates: DataFrame) -> DataFrame:
        by_label = candidates.repartition("label").sortWithinPartitions("label")
        return map_batches(by_label, steps.compare, SPAN_SCHEMA)

    passages = passages.withColumn("copied", F.lit(False))
    chunks = _mark_duplicate_pieces(passages.filter("crowded"), method.keeps_first)
    spans = find_repeated_spans(passages.filter("NOT crowded")).union(
        find_repeated_spans(chunks)
    )
    return map_cogroups(shards, spans, *by_shard, steps.cut, RESULT_SCHEMA)


def _mark_duplicate_pieces(chunks: DataFrame, keep_first: bool) -> DataFrame:
    """Flag duplicate chunks to remove as ``copied``, and null the text of all but the first.

    The first pass is salted, so in the second a task sees at most one copy of a chunk per salt.
    A chunk with null text needs no further comparison and gets its own label.
    """
    corpus_order = [F.col("doc_id").asc_nulls_last(), *SPAN_SCHEMA.names]
    for salt in hash_bucket(
        get_shuffle_partitions(chunks.sparkSession), *SPAN_SCHEMA.names
    ), F.lit(0):
        window_spec = Window.partitionBy("label", "text", salt).orderBy(*corpus_order)
        has_prev, has_next = (
            offset_func("row").over(window_spec).isNotNull()
            for offset_func in (F.lag, F.lead)
        )
        chunks = chunks.withColumns(
            {
                "copied": F.col("copied")
                | (has_prev if keep_first else has_prev | has_next),
                "label": F.when(has_prev, F.xxhash64(*SPAN_SCHEMA.names)).otherwise(
                    F.col("label")
                ),
                "text": F.when(~has_prev, F.col("text")),
            }
        )
    return chunks


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side steps, each applied to one shard or one partition of passages."""

    method: DedupMethod
    sizes: TaskSizes
    seed_census: DuplicateFingerprintFinder
    window_census: DuplicateFingerprintFinder

    def ask_seeds(self, shard: pa.Table) -> pa.Table:
        shard = _add_row_numbers(shard)
        units = self.method.units(shard["text"])
        return self._ask(self.seed_census, shard, units, self.method.seeds(units))

    def find_passages(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        if not responses.num_rows:
            return PASSAGE_SCHEMA.empty_table()
        shard = _add_row_numbers(shard)
        units = self.method.units(shard["text"])
        seeds = self.method.seeds(units)
        labels = self.seed_census.labels(seeds.prints, responses)
        labels = sliding_min(labels, self.method.seeds_per_window)
        positions = seeds.places[: len(labels)]
        window_fits = units.fits(self.method.window)[positions]
        return self._passages(shard, units, positions[window_fits], labels[window_fits])

    def ask_crowded_windows(self, passages: pa.Table) -> pa.Table:
        hot_passages = passages.filter(passages["crowded"])
        if not hot_passages.num_rows:
            return REQUEST_SCHEMA.empty_table()
        units = self.method.units(hot_passages["text"])
        return self._ask(
            self.window_census, hot_passages, units, self._whole_windows(units)
        )

    def thin_crowds(self, passages: pa.Table, responses: pa.Table) -> pa.Table:
        passages = passages.cast(PASSAGE_SCHEMA)
        hot_passages = passages.filter(passages["crowded"])
        units = self.method.units(hot_passages["text"])
        positions, fingerprints, _ = self._whole_windows(units)
        labels = self.window_census.labels(fingerprints, responses)
        spacing = np.uint64(self.method.window // 2 + 1)
        splits = np.flatnonzero(
            (fingerprints % spacing == 0) & (labels >= HOT_KEY_FLAG)
        )
        # Avoid splitting periodic text once per period.
        splits = splits[
            run_start_mask(fingerprints[splits], units.text_at(positions[splits]))
        ]
        chunks = self._passages(hot_passages, units, positions, labels, splits)
        return pa.concat_tables(
            [passages.filter(pc.invert(passages["crowded"])), chunks]
        )

    def compare(self, batches: Batches) -> Batches:
        """Yield repeated spans from label-sorted batches, buffering the last label as it may continue."""
        pending = []
        for batch in batches:
            yield batch.filter(batch["copied"]).select(SPAN_SCHEMA.names).cast(
                SPAN_SCHEMA
            )
            passages = pa.Table.from_batches(
                [*pending, batch.filter(batch["text"].is_valid())]
            )
            label_offsets = run_offsets(passages["label"].to_numpy())
            label_bytes = np.add.reduceat(
                pc.binary_length(passages["text"]).to_numpy(), label_offsets[:-1]
            )
            for label_slice in slice_by_size(label_bytes, self.sizes.compared_bytes):
                candidates = passages[
                    label_offsets[label_slice.start] : label_offsets[label_slice.stop]
                ]
                if label_slice.stop < len(label_bytes):
                    yield from self._repeated_spans(candidates).to_batches()
                else:
                    pending = candidates.to_batches()
        if pending:
            yield from self._repeated_spans(pa.Table.from_batches(pending)).to_batches()

    def cut(self, shard: pa.Table, spans: pa.Table) -> pa.Table:
        shard = _add_row_numbers(shard)
        units = self.method.units(shard["text"])
        spans = spans.sort_by([("row", "ascending"), ("start", "ascending")])
        rows, starts, stops = (
            spans[name].to_numpy() for name in ("row", "start", "stop")
        )
        rows, starts, stops = _merge_spans(
            rows, starts + units.bounds[rows], stops + units.bounds[rows]
        )
        span_bounds = [starts - units.bounds[rows], stops - units.bounds[rows]]
        removed_spans = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(units.bounds))).astype(np.int32),
            pa.StructArray.from_arrays(span_bounds, fields=list(REMOVED_SPAN_TYPE)),
        )
        deduped_texts = units.without(starts, stops)
        return pa.table(
            [shard["doc_id"], np.diff(units.bounds), removed_spans, deduped_texts],
            RESULT_SCHEMA,
        )

    def _whole_windows(self, units: TextUnits) -> Seeds:
        positions = np.flatnonzero(units.fits(self.method.window))
        fingerprints = rolling_fingerprints(units.symbols(), self.method.window)[
            positions
        ]
        return Seeds(positions, fingerprints, np.ones(len(positions), bool))

    def _ask(
        self,
        finder: DuplicateFingerprintFinder,
        texts: pa.Table,
        units: TextUnits,
        seeds: Seeds,
    ) -> pa.Table:
        """Build lookup requests. Nearby seeds share a candidate label so that their duplicates do too."""
        shards, rows, starts = (
            texts[name].to_numpy() for name in ("shard", "row", "start")
        )
        positions = seeds.places[seeds.indexed]
        text_idx = units.text_at(positions)
        doc_offsets = positions + (starts - units.bounds[:-1])[text_idx]
        segment_idx = doc_offsets // (LABEL_REACH * self.method.window)
        labels = mix64(
            mix64(shards << 32 | rows)[text_idx] + segment_idx.astype(np.uint64)
        )
        labels = (labels >> np.uint64(64 - LABEL_BITS)).astype(np.uint32)
        entries = seeds.prints[seeds.indexed]
        probes = seeds.prints[~seeds.indexed]
        return finder.ask(shards[0], entries, labels, probes)

    def _passages(
        self,
        texts: pa.Table,
        units: TextUnits,
        positions: np.ndarray,
        labels: np.ndarray,
        splits: np.ndarray | slice = slice(0),
    ) -> pa.Table:
        """Merge adjacent same-label windows into passages. A label applies up to the next position."""
        window, text_idx = self.method.window, units.text_at(positions)
        breaks = run_start_mask(labels, text_idx)
        breaks[splits] = True
        since_break = positions - np.maximum.accumulate(np.where(breaks, positions, 0))
        breaks = np.flatnonzero(
            breaks | run_start_mask(since_break // (PASSAGE_REACH * window))
        )
        next_starts = np.append(positions[breaks], len(units))[1:]
        is_candidate = labels[breaks] != UNIQUE_LABEL
        starts, labels, text_idx = (
            values[breaks[is_candidate]] for values in (positions, labels, text_idx)
        )
        stops = np.minimum(
            next_starts[is_candidate] + window - 1, units.bounds[text_idx + 1]
        )
        columns = {
            **_to_document_spans(texts, units, text_idx, starts, stops),
            "doc_id": texts["doc_id"].take(text_idx),
            "label": labels.astype(np.int64),
            "crowded": labels >= HOT_KEY_FLAG,
            "text": units.excerpts(starts, stops),
        }
        return pa.table(columns, PASSAGE_SCHEMA)

    def _repeated_spans(self, passages: pa.Table) -> pa.Table:
        passages = passages.sort_by(
            [(key, "ascending") for key in ("doc_id", *SPAN_SCHEMA.names)]
        )
        units = self.method.units(passages["text"])
        positions = self.method.repeated(units, passages["start"].to_numpy())
        spans = _merge_spans(
            units.text_at(positions), positions, positions + self.method.window
        )
        return pa.table(_to_document_spans(passages, units, *spans), SPAN_SCHEMA)


def _add_row_numbers(shard: pa.Table) -> pa.Table:
    """Assign deterministic row numbers to a shard's documents, regardless of input order."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    rows = np.arange(shard.num_rows)
    return shard.append_column("row", [rows]).append_column(
        "start", [np.zeros_like(rows)]
    )


def _to_document_spans(
    texts: pa.Table,
    units: TextUnits,
    text_idx: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> dict:
    """Convert spans over ``units`` to spans relative to their source documents."""
    shift = texts["start"].to_numpy()[text_idx] - units.bounds[text_idx]
    doc_keys = {name: texts[name].take(text_idx) for name in ("shard", "row")}
    return {**doc_keys, "start": starts + shift, "stop": stops + shift}


def _merge_spans(
    text_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or are adjacent within the same text."""
    max_stops = np.maximum.accumulate(stops)
    is_new_span = run_start_mask(text_idx)
    is_new_span[1:] |= starts[1:] > max_stops[:-1]
    return (
        text_idx[is_new_span],
        starts[is_new_span],
        max_stops[np.roll(is_new_span, -1)],
    )
