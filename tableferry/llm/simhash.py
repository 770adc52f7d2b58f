"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tableferry.llm.components import connected_components
from tableferry.llm.documents import identity, replicate_documents
from tableferry.llm.groups import mark_group_representatives, salted_left_join, serial
from tableferry.llm.pigeonhole import WIDTH, link_near_duplicates
from tableferry.llm.tasks import (
    repartition_for_write,
    map_text_column,
    repartition_small_input,
)
from tableferry.operators.sizing import estimate_size_bytes
from tableferry.scratch import Scratch

HASH_SEED = 42
SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: Column, shingle: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle`` words is a single shingle. Null texts and texts with no words hash to zero.
    """
    if shingle < 1:
        raise ValueError("a shingle holds at least one word")
    return map_text_column(
        text, partial(_compute_fingerprints, shingle=shingle), pa.int64()
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Group documents connected by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in
    the connected component), ``group_size``, ``kept`` and the row's ``identity``. The search is
    exact. Fingerprints are deduplicated first, so exact duplicates add only linear cost.

    Exactly one row per group is kept, even among duplicate rows, and null ids sort last. Texts
    with no words form one group, and long texts are hashed in full. Other columns are ignored, and
    empty input produces empty output.
    """
    if not 0 <= max_distance < WIDTH:
        raise ValueError(f"max_distance must lie between 0 and {WIDTH - 1}")
    scratch = scratch or Scratch(docs.sparkSession)
    fingerprint = simhash(F.col("text"), shingle).alias("fingerprint")
    texts = repartition_small_input(docs.select("doc_id", "text"))
    df, _ = scratch.store(texts.select(identity("text"), fingerprint, serial()))
    size_bytes = estimate_size_bytes(df)
    distinct_df, count = scratch.store(
        repartition_for_write(df.select("fingerprint").distinct(), size_bytes)
    )
    roots = connected_components(
        link_near_duplicates(distinct_df, count, max_distance, scratch),
        scratch,
        size_bytes,
    )

    df = salted_left_join(
        df, roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "serial"
    )
    df = df.withColumns(
        {"root": F.coalesce("root", "fingerprint"), "doc_id": F.col("identity.doc_id")}
    )
    group_exprs = "least AS component_id", "group_size", "elected AS kept"
    df = mark_group_representatives(df, "root", "doc_id", "serial")
    return df.selectExpr("doc_id", "fingerprint", *group_exprs, "identity")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns unchanged."""
    representatives = find_near_duplicates(docs, **options).filter("kept")
    return replicate_documents(
        docs, identity("text"), representatives.selectExpr("identity", "1 AS copies")
    )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), WIDTH), bool)
    for row, text in enumerate(texts.to_pylist()):
        # bytes.lower() and bytes.split() are ASCII-only, which is intended here.
        words = (text or b"").lower().split()
        shifted = (
            islice(words, offset, None) for offset in range(min(shingle, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts = np.zeros(WIDTH, np.int64)
        for start in range(0, len(hashes), SHINGLES_PER_BATCH):
            hash_bytes = hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8)
            bits = np.unpackbits(hash_bytes, bitorder="little").reshape(-1, WIDTH)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))
