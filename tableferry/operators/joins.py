"""Null-safe joins that handle skewed keys.

Unless one side is small, these functions first collect statistics on the join keys, so calling
them triggers Spark jobs.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import columns, find_name, quoted, resolve_names
from tableferry.operators.rereading import is_rereadable
from tableferry.operators.sizing import (
    KeyStats,
    fits_broadcast,
    hot_key_test,
    is_auto_broadcastable,
    get_shuffle_partitions,
)

SALTS_PER_PARTITION = 4
_SALT = "_tableferry_salt"


def select_key_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*columns(resolve_names(df.columns, keys)))


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    Keys that are ``never_null`` on one side use plain equality, the only join condition for
    which Spark reuses bucketing or an earlier shuffle.
    """
    aliases = [f"_tableferry_key_{index}" for index in range(len(keys))]
    conditions = []
    for key, alias in zip(resolve_names(left.columns, keys), aliases):
        null_safe = left.schema[key].nullable and not find_name(never_null, key)
        conditions.append(f"{quoted(key)} {'<=>' if null_safe else '='} {alias}")
    right = right.withColumnsRenamed(
        dict(zip(resolve_names(right.columns, keys), aliases))
    )
    return left.join(right, F.expr(" AND ".join(conditions)), how).drop(*aliases)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key, salting hot keys.

    If ``df`` is expensive to compute, pass its source as ``drawn_from`` to detect hot keys there.
    """
    if is_auto_broadcastable(lookup_df):
        return join_on_keys(df, lookup_df, keys, how)
    keys_df = select_key_columns(df if drawn_from is None else drawn_from, keys)
    is_hot = hot_key_test(keys_df, joined_to=select_key_columns(lookup_df, keys))
    return salted_join(df, lookup_df, keys, how, is_hot)


@dataclass(frozen=True)
class MatchCandidates:
    """A superset of the stored rows that share a key with a batch.

    Attributes:
        never_null: Key columns that contain no nulls in the candidate rows.
        few_keys: Whether the batch's keys were measured to fit in a broadcast, in which case the
            candidates are exactly the matching rows.
        within: A SQL predicate for the batch's key range, if it was measured.
        hot_keys: Fingerprints of the batch's hot keys, if hot key detection ran.
    """

    rows: DataFrame
    never_null: Sequence[str] = ()
    few_keys: bool = False
    within: str | None = None
    hot_keys: Collection[int] | None = None

    def checked(self, unmatched_df: DataFrame) -> DataFrame:
        """Fail on batch rows outside the measured range, as their matches may have been pruned."""
        if self.within is None:
            return unmatched_df
        # The partition ID also keeps the optimizer from moving the check ahead of other filters.
        message = "'the source changed while it was compared, as seen in task '"
        error_expr = f"raise_error({message} || spark_partition_id())"
        return unmatched_df.filter(
            f"CASE WHEN {self.within} THEN true ELSE {error_expr} END"
        )


def find_match_candidates(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    seek_hot_keys: bool = False,
) -> MatchCandidates:
    """Prune a large table before joining it to a batch, so that cost scales with the batch size.

    The batch's key range is pushed down to the table scan. If the keys fit in a broadcast, a semi
    join also filters the remaining rows without shuffling the table. Nothing is pruned if the
    batch could change between reads.

    With ``seek_hot_keys``, the pass that collects key statistics also samples for hot keys.
    """
    if is_auto_broadcastable(stored_df) or not is_rereadable(batch_df):
        return MatchCandidates(stored_df)
    keys_df = select_key_columns(batch_df, keys)
    stats = KeyStats.of(
        keys_df, select_key_columns(stored_df, keys) if seek_hot_keys else None
    )
    df = stored_df.filter(stats.condition)
    can_broadcast = fits_broadcast(keys_df, stats.row_count)
    if can_broadcast:
        df = join_on_keys(df, F.broadcast(keys_df), keys, "left_semi", stats.never_null)
    return MatchCandidates(
        df, stats.never_null, can_broadcast, stats.condition, stats.hot_keys
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Join with hot keys salted, replicating each hot key's single lookup row once per salt.

    The salt is derived from the input partition ID. Unlike a row hash, it also distributes exact
    duplicates; unlike a random number, it is stable across task retries.
    """
    if is_hot is None:
        return join_on_keys(df, lookup_df, keys, how, never_null)
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = F.when(is_hot, F.expr(f"sequence(0, {num_salts - 1})")).otherwise(
        F.lit([0])
    )
    salted = df.withColumn(_SALT, row_salt), lookup_df.withColumn(
        _SALT, F.explode(lookup_salts)
    )
    return join_on_keys(*salted, [*keys, _SALT], how, [*never_null, _SALT]).drop(_SALT)
