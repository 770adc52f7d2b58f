"""Compute the result of merging a batch or a snapshot into a current-state table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns, find_name, resolve_names
from tableferry.operators.joins import (
    MatchCandidates,
    find_match_candidates,
    select_key_columns,
    join_on_keys,
    lookup_join,
)
from tableferry.operators.rereading import is_rereadable
from tableferry.operators.sizing import hot_key_test, is_auto_broadcastable
from tableferry.operators.versions import build_descending_order, latest_per_key


def deduplicate_across_batches(df: DataFrame, batch_column: str) -> DataFrame:
    """Deduplicate rows that differ only in ``batch_column``, keeping its minimum value.

    Partial aggregation combines any number of duplicates before the shuffle.
    """
    (batch_column,) = resolve_names(df.columns, [batch_column])
    data_columns = columns(name for name in df.columns if name != batch_column)
    deduplicated_df = df.groupBy(*data_columns).agg(
        F.min(column(batch_column)).alias(batch_column)
    )
    return deduplicated_df.select(*columns(df.columns))


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    candidates: MatchCandidates | None = None,
    by_range: bool = False,
) -> DataFrame:
    """Return the latest row per key by ``version_columns``, with nulls ranked lowest.

    Ranking before the shuffle makes each task buffer all of its input. So if a batch is large and
    can be sampled, only its hot keys are ranked at that stage. Hot keys already detected in
    ``candidates`` are reused. ``by_range`` uses range partitioning, so that a later sort by the
    keys needs no extra shuffle.
    """
    order_by = build_descending_order(version_columns)
    if is_auto_broadcastable(df) or not is_rereadable(df):
        return latest_per_key(df, keys, order_by)
    candidates = candidates or MatchCandidates(df)
    keys_df = select_key_columns(df, keys)
    stored_keys_df = select_key_columns(candidates.rows, keys)
    is_hot = hot_key_test(
        keys_df, joined_to=stored_keys_df, hot_in_first=candidates.hot_keys
    )
    if is_hot is not None:
        df = df.filter(~is_hot).union(latest_per_key(df.filter(is_hot), keys, order_by))
    repartition = df.repartitionByRange if by_range else df.repartition
    return latest_per_key(repartition(*columns(keys)), keys, order_by)


def get_rows_to_upsert(
    batch_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each key's latest batch row if the key is new or the row is newer than the stored one.

    Duplicate keys in ``stored_df`` are compared by their highest version. ``extra_aggs`` are
    aggregates over each key's stored rows to include in the result, and are null for new keys. Hot
    keys on both sides are reduced before the shuffle, so the join cannot be skewed.
    """
    rank = F.struct(
        *(column(name).alias(f"rank_{n}") for n, name in enumerate(version_columns))
    )
    candidates = find_match_candidates(stored_df, batch_df, keys, seek_hot_keys=True)
    latest_df = get_latest_rows(batch_df, keys, version_columns, candidates)
    current_df = candidates.rows.groupBy(*columns(keys)).agg(
        F.max(rank).alias("_held"), *extra_aggs
    )
    joined_df = join_on_keys(latest_df, current_df, keys, "left", candidates.never_null)
    should_upsert = F.col("_held").isNull() | (rank > F.col("_held"))
    return candidates.checked(joined_df.filter(should_upsert).drop("_held"))


def sync_with_snapshot(
    snapshot_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    action: str = "sync_action",
) -> DataFrame:
    """Merge a full snapshot with one row per key into a table that may have drifted.

    Each snapshot row is returned once, with the ``action`` column set to inserted, updated or
    unchanged. Stored rows whose key is missing from the snapshot are deduplicated and marked
    deleted. A soft-deleted key that reappears counts as inserted.
    """
    active_df = stored_df
    if find_name(stored_df.columns, action):
        active_df = stored_df.filter(~column(action).eqNullSafe("deleted"))
    row_struct = F.struct(*columns(snapshot_df.columns))
    # All of a key's stored rows equal the snapshot row if both their min and max do.
    min_max_df = active_df.groupBy(*columns(keys)).agg(
        F.min(row_struct).alias("_least"), F.max(row_struct).alias("_greatest")
    )
    action_expr = (
        F.when(F.col("_least").isNull(), "inserted")
        .when(
            (F.col("_least") == row_struct) & (F.col("_greatest") == row_struct),
            "unchanged",
        )
        .otherwise("updated")
    )
    joined_df = join_on_keys(snapshot_df, min_max_df, keys, "left")
    keys_df = snapshot_df.select(*columns(keys), F.lit(True).alias("_listed"))
    deleted_df = lookup_join(stored_df, keys_df, keys, "left").filter(
        F.col("_listed").isNull()
    )
    return joined_df.select(
        *columns(snapshot_df.columns), action_expr.alias(action)
    ).unionByName(
        deleted_df.select(*columns(snapshot_df.columns))
        .distinct()
        .withColumn(action, F.lit("deleted"))
    )
