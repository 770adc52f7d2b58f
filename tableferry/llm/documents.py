"""Column conventions and helpers for the document tables that operators take as input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.groups import first_row_per_key, has_hot_keys


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def to_utf8_bytes(col_name: str = "text") -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(F.col(col_name).cast("binary"), F.lit(b"")).alias(col_name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and binary ``text`` to avoid conflicts with other columns."""
    return docs.select(doc_id(), to_utf8_bytes())


def measure_corpus(docs: DataFrame) -> tuple[int, int]:
    """Return the document count and total text size in bytes."""
    num_docs, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return num_docs, total_bytes or 0


def identity(*hash_cols: str) -> Column:
    """Build a compact, non-null key that distinguishes rows even with null or duplicate ids."""
    # Match the type of the stored key so that joins need no cast, which would add a shuffle.
    key = F.struct(doc_id(), F.xxhash64(*hash_cols)).cast(
        "struct<doc_id: long, content: long>"
    )
    return key.alias("identity")


def replicate_documents(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Repeat each document the number of times given in ``copy_counts``.

    ``copy_counts`` holds one ``copies`` value per unique ``identity``. Documents with the same
    identity are interchangeable and are deduplicated before being replicated.
    """
    keyed_df = docs.select(key, F.struct("*").alias("row"))
    # Deduplicating before the join adds a sort of all texts, which only pays off for skewed keys.
    if has_hot_keys(docs, doc_id()):
        joined_df = first_row_per_key(keyed_df, "identity", "identity").join(
            copy_counts, "identity"
        )
    else:
        joined_df = first_row_per_key(
            keyed_df.join(copy_counts, "identity"), "identity", "copies"
        )
    explode_expr = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return joined_df.select("row", explode_expr).select("row.*")
