"""Topologically order a self-referencing table so that parents are loaded before their children."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column
from tableferry.operators.joins import join_on_keys, lookup_join
from tableferry.scratch import Scratch


def assign_waves(
    df: DataFrame, key: str, parent_key: str, scratch: Scratch
) -> DataFrame:
    """Add each row's hierarchy depth as ``wave``: 0 for roots, otherwise the parent's wave plus one.

    The wave is null if a row's ancestry contains a missing parent or a cycle. ``df`` must have one
    row per key, and the result is only valid for the lifetime of ``scratch``.

    Uses pointer jumping: each iteration links every unresolved row to its ancestor's ancestor, so a
    chain of length n takes log n joins. Depths are contiguous, so once an iteration resolves no
    rows, the remaining rows can never be resolved.
    """
    links_df = df.select(
        column(key).alias("node"),
        column(parent_key).alias("ancestor"),
        column(parent_key).isNotNull().cast("int").alias("distance"),
    )
    is_resolved = F.col("ancestor").isNull()
    resolved_dfs: list[DataFrame] = []
    while True:
        links_df, num_resolved = scratch.store(links_df, counting="ancestor IS NULL")
        all_links_df = reduce(DataFrame.unionByName, resolved_dfs, links_df)
        resolved_dfs.append(links_df.filter(is_resolved))
        if not num_resolved:
            break
        ancestors_df = all_links_df.toDF(
            "ancestor", "further_ancestor", "further_distance"
        )
        links_df = lookup_join(
            links_df.filter(~is_resolved), ancestors_df, ["ancestor"], "inner"
        ).select(
            "node",
            F.col("further_ancestor").alias("ancestor"),
            (F.col("distance") + F.col("further_distance")).alias("distance"),
        )
    waves_df = (
        reduce(DataFrame.unionByName, resolved_dfs)
        .select("node", "distance")
        .toDF(key, "wave")
    )
    return join_on_keys(df, waves_df, [key], "left")
