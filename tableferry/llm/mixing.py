"""Mix sources to target weights by pivotal rounding (Deville and Tillé, 1998).

A source's target implies a fractional number of copies of each of its documents. Rounding them
independently would give an error that grows with the source. Instead, documents are rounded in
pairs: words are randomly shifted between the two until one has an integer copy count, preserving
their total and each one's expectation. The remaining fractional document is paired again, moving
up a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tableferry.llm.documents import identity, replicate_documents
from tableferry.llm.groups import (
    hash_bucket,
    chunk_duplicates,
    salted_left_join,
    with_prefix_sums,
)
from tableferry.llm.tasks import (
    Batches,
    repartition_for_write,
    map_batches,
    map_text_column,
)
from tableferry.llm.units import WordUnits
from tableferry.scratch import Scratch

FAN_IN = 1024
PLAN_ROW_BYTES = 64
FRACTIONAL_PREDICATE = "chance > 0 AND chance < 1"


def word_count(text: Column) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return map_text_column(
        text, lambda texts: pa.array(np.diff(WordUnits(texts).bounds)), pa.int64()
    )


def repeating_weights(
    docs: DataFrame, pattern: Sequence[float], scratch: Scratch | None = None
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, with nulls last.
    """
    ranked = with_prefix_sums(
        docs.select(F.col("source").cast("string")).distinct(),
        [F.col("source").asc_nulls_last()],
        {"rank": F.lit(1)},
        scratch or Scratch(docs.sparkSession),
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source", weights[F.col("rank") % len(pattern)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Compute the integer number of copies of each document to include in a mix.

    A budget of ``share`` times the corpus word count is split across sources by ``weights``, a
    table of ``source`` and ``weight``. Targets are capped at ``max_copies`` times the source size,
    and the excess is redistributed. Each source's word count is within half a document of its
    target. The result depends only on the rows, ``seed`` and ``fan_in``, the number of children
    per node of the reduction tree.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` and ``source_size`` in words,
    the source's ``target``, ``copies``, and ``identity``, the join key back to the input.

    Null is treated as a regular source, and sources without a positive weight get no copies. A
    null or empty text has size 0 and is rounded independently; long texts are counted in full.
    Rows with null ids and duplicate rows each count as a document. Other columns are ignored, and
    empty input gives an empty result.
    """
    if share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("share, max_copies and fan_in must be at least 0, 1 and 2")
    scratch = scratch or Scratch(docs.sparkSession)
    # Wrap the source in a struct to make the join key null-safe.
    source = F.struct(F.col("source").cast("string").alias("name")).alias("source")
    size = word_count(F.col("text")).alias("size")
    doc_sizes, row_count = scratch.store(
        docs.select(identity("source", "text"), source, size)
    )

    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(source).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = source_sizes.join(weights, "source", "left")
    sources, _ = scratch.store(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    target = _capped_target(sources, share, max_copies).alias("target")

    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    copies = F.least(copies, F.lit(float(max_copies)))
    hashed_docs = chunk_duplicates(doc_sizes, "identity").withColumn(
        "lot", F.xxhash64("identity", "first_copy")
    )
    targets = sources.select("source", "source_size", target)
    plan = salted_left_join(hashed_docs.drop("first_copy"), targets, "source", "lot")
    plan = plan.withColumns(
        {"source": F.col("source.name"), "whole": F.floor(copies), "chance": copies % 1}
    )
    return _apply_dependent_rounding(plan, row_count, seed, fan_in, scratch).select(
        F.col("identity.doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        (F.col("whole") + F.round("chance").cast("long")).alias("copies"),
        "identity",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Replicate each input row, unchanged, by the copy count that ``plan_mix`` assigns it."""
    plan = plan_mix(docs, weights, **options).where("copies > 0")
    copies = plan.groupBy("identity").agg(F.sum("copies").alias("copies"))
    return replicate_documents(docs, identity("source", "text"), copies)


def _capped_target(sources: DataFrame, share: float, max_copies: int) -> Column:
    """Compute each source's capped word target by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap < weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return F.least(cap, weight * level)
        level = next_level


def _apply_dependent_rounding(
    df: DataFrame, row_count: int, seed: int, fan_in: int, scratch: Scratch
) -> DataFrame:
    """Round ``chance`` to 0 or 1 level by level, leaving at most one fractional row per source."""
    num_nodes = -(-row_count // fan_in) or 1
    df = df.withColumn("node", hash_bucket(num_nodes, "lot", F.lit(seed)))
    is_fractional = F.expr(FRACTIONAL_PREDICATE)
    finalized_dfs = []
    while True:
        hash_cols = [F.col("lot"), F.lit(seed), F.lit(len(finalized_dfs))]
        sorted_df = (
            df.withColumn("luck", hash_bucket(2**53, *hash_cols, F.lit("luck")) / 2**53)
            .repartition("source", "node")
            .sortWithinPartitions(
                "source", "node", F.xxhash64(*hash_cols), "identity", "chance"
            )
        )
        rounded_df = map_batches(
            sorted_df, _round_within_nodes, to_arrow_schema(sorted_df.schema)
        )
        if num_nodes == 1:
            return reduce(DataFrame.unionByName, finalized_dfs, rounded_df)
        rounded_df, row_count = scratch.store(
            repartition_for_write(rounded_df, row_count * PLAN_ROW_BYTES),
            FRACTIONAL_PREDICATE,
        )
        finalized_dfs.append(rounded_df.where(~is_fractional))
        df = rounded_df.where(is_fractional).withColumn(
            "node", F.expr(f"node div {fan_in}")
        )
        num_nodes = -(-num_nodes // fan_in)


def _round_within_nodes(batches: Batches) -> Batches:
    """Round each row against its node's pivot, the row that is still fractional.

    Only the pivot row is buffered between batches.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        probs, sizes, random_draws = (
            batch[name].to_pylist() for name in ("chance", "size", "luck")
        )
        nodes = list(zip(batch["source"].to_pylist(), batch["node"].to_pylist()))
        pivot = None
        for row, node in enumerate(nodes):
            if not sizes[row]:
                probs[row] = float(random_draws[row] < probs[row])
            elif pivot is None or nodes[pivot] != node:
                pivot = row
            else:
                probs[pivot], probs[row] = round_pair(
                    probs[pivot],
                    sizes[pivot],
                    probs[row],
                    sizes[row],
                    random_draws[row],
                )
                pivot = pivot if 0 < probs[pivot] < 1 else row
        column_index = batch.schema.get_field_index("chance")
        batch = batch.set_column(
            column_index, batch.field(column_index), pa.array(probs, pa.float64())
        )
        carryover = [] if pivot is None else [batch.take([pivot])]
        yield batch.filter(np.arange(len(nodes)) != pivot)
    yield from carryover


def round_pair(
    prob_a: float, size_a: int, prob_b: float, size_b: int, random_draw: float
) -> tuple[float, float]:
    """Round one of two probabilities to 0 or 1 and adjust the other to compensate.

    Preserves their size-weighted sum and each one's expectation. ``random_draw`` is uniform
    between 0 and 1.
    """
    if not (0 < prob_a < 1 and 0 < prob_b < 1):
        return prob_a, prob_b
    total_words = prob_a * size_a + prob_b * size_b
    max_a = min(size_a, total_words)
    max_b = min(size_b, total_words)
    min_a = total_words - max_b
    if random_draw * (max_a - min_a) < prob_a * size_a - min_a:
        return max_a / size_a, min(1.0, (total_words - max_a) / size_b)
    return min(1.0, min_a / size_a), max_b / size_b
