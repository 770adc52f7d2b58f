"""Merge operations for file-based tables, which have no native UPDATE or MERGE."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns, find_name
from tableferry.operators.columns import cast_to_schema
from tableferry.operators.joins import (
    find_match_candidates,
    select_key_columns,
    join_on_keys,
    lookup_join,
)
from tableferry.operators.merge import (
    get_latest_rows,
    sync_with_snapshot,
    get_rows_to_upsert,
)
from tableferry.operators.rereading import ensure_rereadable
from tableferry.operators.sizing import fits_broadcast, hot_key_test
from tableferry.scratch import Scratch
from tableferry.targets.base import conform_to_target
from tableferry.targets.files import FILE_COLUMN, FileTarget

# Hash the file path, which would otherwise be larger than each row's key and version in a sort.
# A hash collision only causes an unnecessary file rewrite; no rows are lost.
_FILE_HASH = f"xxhash64({FILE_COLUMN})"
_LEAST_FILE = "_tableferry_least_file"
_GREATEST_FILE = "_tableferry_greatest_file"


def count_rows_per_file(df: DataFrame) -> dict[str, int]:
    """Return the row count per file. The collected result is bounded by Spark's file listing."""
    counts_df = df.filter(F.col(FILE_COLUMN).isNotNull()).groupBy(FILE_COLUMN).count()
    return dict(sorted(counts_df.collect()))


def filter_by_files(df: DataFrame, files: Collection[str]) -> DataFrame:
    """Return all rows from the given files. Other files are pruned from the scan."""
    # A single SQL string needs only one Py4J call. URIs cannot contain double quotes.
    uri_literals = ", ".join(f'r"{uri}"' for uri in files)
    return df.filter(f"{FILE_COLUMN} IN ({uri_literals})" if files else "false").drop(
        FILE_COLUMN
    )


def upsert(
    target: FileTarget,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> int:
    """Insert new keys and replace older row versions; return the number of rows upserted.

    Rows are ranked by ``version_cols``, with nulls lowest. If the target has duplicates of a key,
    a row newer than all of them replaces them all. Only files containing superseded rows are
    rewritten, so a batch of new keys is an append and a replayed batch is a no-op. Output is
    sorted by key, so a batch affects only the files in its key range.
    """
    spark = batch_df.sparkSession
    schema = target.schema(spark)
    partition_by = target.partition_columns(spark)
    sort_cols = columns([*partition_by, *keys])
    target = replace(target, gather=False)
    if schema is None:
        latest_df = get_latest_rows(
            batch_df, keys, version_cols, by_range=not partition_by
        )
        return target.append(latest_df.orderBy(*sort_cols))
    target_df = target.read_with_files(spark)
    with Scratch(spark) as scratch:
        batch_df = ensure_rereadable(
            conform_to_target(batch_df, schema, fill_missing=True), scratch
        )
        versions_df = select_key_columns(target_df, [*keys, *version_cols, FILE_COLUMN])
        versions_df = versions_df.withColumn(FILE_COLUMN, F.expr(_FILE_HASH))
        # Unlike collecting a set of files, min/max keep the keys sorted, saving a sort in the join.
        file_aggs = [
            F.min(FILE_COLUMN).alias(_LEAST_FILE),
            F.max(FILE_COLUMN).alias(_GREATEST_FILE),
        ]
        upserts_df, count = scratch.store(
            get_rows_to_upsert(batch_df, versions_df, keys, version_cols, file_aggs)
        )
        if not count:
            return 0
        updates_df = upserts_df.filter(F.col(_LEAST_FILE).isNotNull())
        files, update_count = _find_files_to_rewrite(target_df, updates_df, keys)
        affected_df = filter_by_files(target_df, files)
        update_keys_df = select_key_columns(updates_df, keys)
        if fits_broadcast(update_keys_df, update_count):
            unchanged_df = join_on_keys(
                affected_df, F.broadcast(update_keys_df), keys, "left_anti"
            )
        else:
            unchanged_df = lookup_join(affected_df, update_keys_df, keys, "left_anti")
        merged_df = unchanged_df.unionByName(
            upserts_df.drop(_LEAST_FILE, _GREATEST_FILE)
        )
        target.replace_files(merged_df.orderBy(*sort_cols), files)
    return count


def _find_files_to_rewrite(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> tuple[Collection[str], int]:
    """Return the files containing the keys in ``updates_df``, and the number of those keys.

    For a key in a single file, the path hash identifies that file. Only keys duplicated across
    files need a lookup join.
    """
    single_file_hash = F.when(
        F.col(_LEAST_FILE) == F.col(_GREATEST_FILE), F.col(_LEAST_FILE)
    )
    counts_by_hash = dict(updates_df.groupBy(single_file_hash).count().collect())
    hash_literals = ", ".join(
        f"{file_hash}L" for file_hash in counts_by_hash if file_hash is not None
    )
    affected_df = target_df.filter(
        f"{_FILE_HASH} IN ({hash_literals})" if hash_literals else "false"
    )
    if None in counts_by_hash:
        duplicate_keys_df = select_key_columns(
            updates_df.filter(single_file_hash.isNull()), keys
        )
        candidates_df = find_match_candidates(target_df, duplicate_keys_df, keys).rows
        affected_df = affected_df.unionByName(
            lookup_join(candidates_df, duplicate_keys_df, keys, "left_semi")
        )
    return count_rows_per_file(affected_df), sum(counts_by_hash.values())


def add_to_totals(
    target: FileTarget,
    increments_df: DataFrame,
    keys: Sequence[str],
    label: str,
    keep: str = "true",
) -> int:
    """Add counts and sums to the target's running totals by key. Idempotent per ``label``.

    Only updated totals that satisfy the SQL predicate ``keep`` are retained.
    """
    target_df = target.read_if_exists(increments_df.sparkSession)
    if target_df is None:
        return target.append(increments_df.filter(keep), label)
    sum_exprs = [
        F.sum(column(field.name)).cast(field.dataType).alias(field.name)
        for field in increments_df.schema
        if not find_name(keys, field.name)
    ]
    totals_df = (
        target_df.unionByName(increments_df).groupBy(*columns(keys)).agg(*sum_exprs)
    )
    return target.overwrite(totals_df.filter(keep), label)


def sync_snapshot(
    target: FileTarget, snapshot_df: DataFrame, keys: Sequence[str]
) -> int:
    """Sync the table with a full snapshot, soft-deleting rows missing from the snapshot.

    Every row gets a ``sync_action``, so the whole table is rewritten. Returns the new row count.
    """
    target_df = target.read_if_exists(snapshot_df.sparkSession)
    if target_df is None:
        target_df = snapshot_df.limit(0)
    return target.overwrite(
        sync_with_snapshot(
            cast_to_schema(snapshot_df, target_df.schema), target_df, keys
        )
    )
