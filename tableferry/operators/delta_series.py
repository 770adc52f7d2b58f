"""Compute successive delta loads into a versioned target with a single target scan.

A key's latest version has the greatest date, with ties broken by the greatest hash. Each load is
compared with the latest version after the previous load, so loads must be evaluated in order.
Keys are independent, however, so the sequence can be replayed separately for each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns, resolve_names
from tableferry.operators.delta import Delta, align_with_target, with_comparable_hashes
from tableferry.operators.joins import find_match_candidates, lookup_join


def get_successive_delta_rows(
    source: DataFrame,
    stored: DataFrame | None,
    delta: Delta,
    date_column: str,
    stamps: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that one delta load per ``date_column`` value, run oldest first, would append.

    Only two hashes per date can become the latest version: the greatest, or the second greatest if
    the greatest is skipped as unchanged. Each key therefore has at most two candidate versions per
    date, regardless of its row count.
    """
    if stored is not None:
        stored = with_comparable_hashes(stored, source, delta, stamps)
    source = align_with_target(source, stored, delta, stamps)
    matches = find_match_candidates(
        source.limit(0) if stored is None else stored, source, delta.keys
    )
    target_df = matches.rows
    keys = columns(delta.keys)
    compared_columns = resolve_names(
        source.columns, [*delta.keys, date_column, delta.hash_column]
    )
    version = F.struct(
        column(date_column).alias("date"), column(delta.hash_column).alias("hash")
    )

    hash_rank_window = Window.partitionBy(*keys, column(date_column)).orderBy(
        column(delta.hash_column).desc()
    )
    candidates_df = (
        source.select(*columns(compared_columns))
        .distinct()
        .withColumn("_place", F.row_number().over(hash_rank_window))
        .filter(F.col("_place") <= 2)
        .select(*keys, version.alias("_offer"))
    )
    history_df = (
        candidates_df.unionByName(
            target_df.select(*keys, version.alias("_held")), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("_offer")).alias("_offers"),
            F.max("_held").alias("_held"),
        )
    )
    prior_hashes = _latest_hash_before_each_date(F.col("_offers"), F.col("_held"))
    prior_hashes_df = history_df.select(*keys, F.explode(prior_hashes).alias("_known"))
    prior_hashes_df = prior_hashes_df.withColumn(date_column, F.col("_known.date"))
    joined_df = lookup_join(source, prior_hashes_df, [*delta.keys, date_column], "left")
    return matches.checked(
        joined_df.filter(~version.eqNullSafe(F.col("_known"))).drop("_known")
    )


def _latest_hash_before_each_date(candidates: Column, stored_version: Column) -> Column:
    """Return a key's latest hash before each load date in its sorted ``candidates``.

    The fold state holds the current load date (``date``), the latest version prior to that load
    (``before``), the running latest version (``latest``), and the accumulated (date, hash) pairs
    to return (``known``).
    """

    def update_state(state: Column, candidate: Column) -> Column:
        is_same_load = state.date.eqNullSafe(candidate.date)
        before = F.when(is_same_load, state.before).otherwise(state.latest)
        is_unchanged = before.isNotNull() & before.hash.eqNullSafe(candidate.hash)
        latest = F.when(is_unchanged, state.latest).otherwise(
            F.greatest(state.latest, candidate)
        )
        known = F.when(is_same_load | before.isNull(), state.known).otherwise(
            F.array_append(state.known, candidate.withField("hash", before.hash))
        )
        return _build_fold_state(candidate.date, before, latest, known)

    null_date = F.when(F.lit(False), stored_version.date)
    initial_state = _build_fold_state(
        null_date,
        before=stored_version,
        latest=stored_version,
        known=F.slice(candidates, 1, 0),
    )
    return F.aggregate(
        candidates, initial_state, update_state, lambda state: state.known
    )


def _build_fold_state(
    date: Column, before: Column, latest: Column, known: Column
) -> Column:
    return F.struct(
        date.alias("date"),
        before.alias("before"),
        latest.alias("latest"),
        known.alias("known"),
    )
