"""Pack training examples into sequences under limits on tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): each sequence is
filled greedily with the piece whose demand vector best matches its remaining capacity. Pieces are
hash-partitioned into pools of a few thousand, each a representative sample of the corpus, and every
pool is packed independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import (
    pack_binary,
    ranges,
    run_offsets,
    rebatch_by_text_size,
    unpack_binary,
)
from tableferry.llm.documents import doc_id, measure_corpus, to_utf8_bytes
from tableferry.llm.groups import hash_bucket, chunk_duplicates
from tableferry.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    repartition_small_input,
)
from tableferry.llm.tokenizer import Vocabulary

POOL_PIECES = 4096
POOL_BYTES = 8 << 20

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "content": pa.int64(),
        "first_copy": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "loss_tokens": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)
PLACED_PIECE_SCHEMA = pa.schema(
    [
        *PIECE_SCHEMA,
        ("copy", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


@dataclass(frozen=True)
class Limits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limits: Limits = Limits(),
    prompt: str | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize and pack documents, assigning every token to exactly one sequence.

    An example consists of the tokens of the optional column named by ``prompt``, followed by the
    tokens of ``text`` and the end token. Only the prompt tokens are excluded from the loss. An
    example is split only if it exceeds a limit on its own.

    Returns one row per piece: ``doc_id``, ``start`` within the example, ``length``, ``loss_tokens``
    (the number of trailing tokens that count towards the loss), ``doc_tokens``, ``token_ids``
    (little-endian uint32), ``sequence_id`` and ``offset`` within the sequence. Sequence ids are
    deterministic but not consecutive.

    A null text or prompt is treated as empty. Rows with null ids and duplicate rows are all packed;
    ``copy`` numbers the duplicates of a piece from 0. Other columns are ignored, and empty input
    gives an empty result.
    """
    prompts = to_utf8_bytes(prompt) if prompt else F.lit(b"")
    examples = docs.select(doc_id(), to_utf8_bytes(), prompts.alias("prompt"))
    num_docs, total_bytes = measure_corpus(
        examples.select(F.concat("prompt", "text").alias("text"))
    )
    # Every token is at least one byte, so this is an upper bound on the number of pieces.
    max_pieces = num_docs + total_bytes // min(limits.tokens, limits.loss_tokens)
    num_pools = max(max_pieces // pool_pieces, total_bytes // POOL_BYTES) + 1

    examples = repartition_small_input(chunk_duplicates(examples, "doc_id"))
    examples = examples.withColumn("content", F.xxhash64(*examples.columns))
    pieces = map_batches(
        examples,
        partial(_tokenize_and_split, vocabulary=vocabulary, limits=limits),
        PIECE_SCHEMA,
    )
    pieces = pieces.withColumn("pool", hash_bucket(num_pools, "content", "start"))
    pack_pool = partial(_pack_pool, limits=limits, pools=num_pools)
    return map_groups(pieces, "pool", num_pools, pack_pool, PLACED_PIECE_SCHEMA).drop(
        "content", "first_copy"
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield the item indices of each packed bin. Every row of ``demands`` must fit an empty bin.

    Dimensions are weighted by their mean demand, so the most constrained one counts most. Items
    with equal demands are scored once and packed in input order.
    """
    order = np.lexsort(demands.T)
    group_offsets = run_offsets(*demands[order].T)
    unique_demands = np.ascontiguousarray(demands[order[group_offsets[:-1]]].T)
    weighted_demands = (
        unique_demands * (demands.mean(axis=0) / capacity.astype(float) ** 3)[:, None]
    )
    cursors = group_offsets[:-1].tolist()
    ends = group_offsets[1:].tolist()
    num_unplaced = len(order)
    while num_unplaced:
        free_capacity, items = capacity.copy(), []
        while (fits := (unique_demands <= free_capacity[:, None]).all(axis=0)).any():
            best = np.where(fits, free_capacity @ weighted_demands, -1.0).argmax()
            items.append(order[cursors[best]])
            free_capacity -= unique_demands[:, best]
            cursors[best] += 1
            if cursors[best] == ends[best]:
                unique_demands[:, best] = capacity + 1
        if not items:
            raise ValueError("an item exceeds the capacity")
        num_unplaced -= len(items)
        yield items


def _tokenize_and_split(
    batches: Batches, vocabulary: Vocabulary, limits: Limits
) -> Batches:
    for chunk in rebatch_by_text_size(batches):
        encoder = vocabulary.encoder()
        encoded = encoder.encode(chunk["prompt"]), encoder.encode_documents(
            chunk["text"]
        )
        prompts, texts = (
            np.split(token_ids, offsets[1:-1]) for token_ids, offsets in encoded
        )
        keys = zip(
            *(chunk[name].to_pylist() for name in ("doc_id", "content", "first_copy"))
        )
        pieces = []
        for key, prompt, text in zip(keys, prompts, texts):
            token_ids, start = np.concatenate((prompt, text)), 0
            while start < len(token_ids):
                loss_start = max(start, len(prompt))
                stop = min(
                    len(token_ids),
                    start + limits.tokens,
                    loss_start + limits.loss_tokens,
                )
                token_counts = stop - start, max(0, stop - loss_start), len(token_ids)
                pieces.append(
                    (*key, start, *token_counts, token_ids[start:stop].tobytes())
                )
                start = stop
        yield pa.record_batch(list(zip(*pieces)), PIECE_SCHEMA)


def _pack_pool(pool: pa.Table, limits: Limits, pools: int) -> pa.Table:
    pool = pool.sort_by([("content", "ascending"), ("start", "ascending")])
    content_hashes, starts, lengths, loss_tokens = (
        pool[name].to_numpy() for name in ("content", "start", "length", "loss_tokens")
    )
    demands = np.column_stack((lengths, np.ones_like(lengths), loss_tokens))
    sequence_indices = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for sequence_index, items in enumerate(
        pack_bins(demands, np.array(astuple(limits)))
    ):
        offset = 0
        for item in items:
            sequence_indices[item], offsets[item] = sequence_index, offset
            offset += lengths[item]

    # Token ids are shuffled in the narrowest integer type that fits the vocabulary.
    data, byte_offsets = unpack_binary(pool["token_ids"])
    width = len(data) // lengths.sum()
    columns = {
        **{name: pool[name] for name in PIECE_SCHEMA.names},
        "token_ids": pack_binary(
            data.view(f"<u{width}").astype("<u4"), byte_offsets // width
        ),
        "copy": pool["first_copy"].to_numpy()
        + ranges(0, np.diff(run_offsets(content_hashes, starts))),
        "sequence_id": sequence_indices * pools + pool["pool"][0].as_py(),
        "offset": offsets,
    }
    return pa.table(columns, PLACED_PIECE_SCHEMA)
