"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are checkpointed to Parquet, so
losing an executor recomputes at most part of one stage. All stages except the last return input
rows unchanged, including any extra columns. Every stage supports empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.llm import (
    drop_exact_duplicates,
    drop_near_duplicates,
    keep_identified,
    mix_sources,
    repeating_weights,
    train_language_model,
)
from tableferry.llm.jobs import SOURCE_WEIGHTS, packed_pieces, read_table
from tableferry.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts in unknown languages.

    Null texts and texts without letters are dropped. A null or incorrect label does not cause a
    row to be dropped, and duplicate rows are either all kept or all dropped.
    """
    return keep_identified(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that differ only in white space, keep one row with the smallest id.

    A null text counts as empty, and null ids come last.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by fingerprints within three bits, keep one row with the smallest id.

    Texts without words form one group, and null ids come last.
    """
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match source weights cycling through 5, 2 and 1.

    A document appears at most three times and keeps its id. A null source is treated as its own
    source, and null text counts as zero words.
    """
    return mix_sources(
        docs, repeating_weights(docs, SOURCE_WEIGHTS), share=1.0, max_copies=3
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return each segment with its position and ids.

    ``copy`` distinguishes the segments of duplicate rows. Null text yields only the end token.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir)
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        current_scratch = Scratch(spark)
        # Exiting the block deletes the previous stage's output, which is no longer needed.
        with previous_scratch:
            docs, _ = current_scratch.store(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs
