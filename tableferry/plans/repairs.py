"""Maintenance operations for file-based tables. Each is safe to interrupt and rerun."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import posixpath
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.hashing import HashMetadata
from tableferry.functions.names import column, columns
from tableferry.operators.columns import add_row_hash
from tableferry.operators.joins import select_key_columns
from tableferry.operators.merge import deduplicate_across_batches
from tableferry.operators.versions import mark_superseded
from tableferry.plans.merges import count_rows_per_file, filter_by_files
from tableferry.scratch import Scratch
from tableferry.targets import FileTarget, Target

SMALL_FILE_BYTES = 16 * 1024**2
_REMOVE_FLAG = "_tableferry_leaves"
_SPREAD = "_tableferry_spread"


def roll_back_batches(
    spark: SparkSession,
    target: FileTarget,
    batch_col: str,
    batch_ids: Sequence[object],
    archive: Target,
) -> int:
    """Move the rows of the given batches to ``archive`` and return the number of rows moved.

    ``batch_col`` holds each row's batch ID. Only files containing matching rows are rewritten.
    """
    in_batches = column(batch_col).isin(list(batch_ids))
    target_df = target.read_with_files(spark)
    files = count_rows_per_file(target_df.filter(in_batches))
    if not files:
        return 0
    flagged_df = filter_by_files(target_df, files).withColumn(
        _REMOVE_FLAG, in_batches.eqNullSafe(True)
    )
    return _archive_and_delete_rows(
        flagged_df, files, target, archive, reason=[batch_col, *batch_ids]
    )


def purge_history(
    spark: SparkSession,
    target: FileTarget,
    keys: Sequence[str],
    load_date_col: str,
    cutoff: dt.date,
    archive: Target,
) -> int:
    """Move row versions superseded as of ``cutoff`` to ``archive``; return the number moved.

    Point-in-time queries on or after ``cutoff`` are unaffected. Files containing only later
    loads are not rewritten.
    """
    target_df = target.read_with_files(spark)
    files = count_rows_per_file(
        target_df.filter(column(load_date_col) <= F.lit(cutoff))
    )
    with Scratch(spark) as scratch:
        flagged_df = mark_superseded(
            filter_by_files(target_df, files), keys, load_date_col, cutoff, _REMOVE_FLAG
        )
        flagged_df, _ = scratch.store(flagged_df)
        if flagged_df.filter(F.col(_REMOVE_FLAG)).isEmpty():
            return 0
        return _archive_and_delete_rows(
            flagged_df, files, target, archive, reason=[*keys, load_date_col, cutoff]
        )


def remove_duplicates(
    spark: SparkSession,
    target: FileTarget,
    batch_col: str,
    predicate: str | None = None,
) -> int:
    """Deduplicate rows that differ only in ``batch_col``, keeping the lowest batch ID.

    ``predicate`` is a SQL filter on the other columns, such as the dates that were loaded twice.
    If given, only files with matching rows are rewritten. Returns the number of rows written.
    """
    target = target.rewriting(spark)
    if predicate is None:
        return target.overwrite(
            deduplicate_across_batches(target.read(spark), batch_col)
        )
    target_df = target.read_with_files(spark)
    files = count_rows_per_file(target_df.filter(predicate))
    return target.replace_files(
        deduplicate_across_batches(filter_by_files(target_df, files), batch_col), files
    )


def backfill_hashes(
    spark: SparkSession,
    target: FileTarget,
    value_cols: Sequence[str],
    hash_col: str = "row_hash",
) -> int:
    """Backfill every row with the hash a delta load would compute; return the table's row count."""
    target_df = target.read(spark)
    fields = select_key_columns(
        target_df, value_cols or target_df.drop(hash_col).columns
    ).schema
    hashed_df = add_row_hash(target_df, fields.names, hash_col)
    return target.writing_hashes(HashMetadata.of(hash_col, fields)).overwrite(hashed_df)


def compact(
    spark: SparkSession,
    target: FileTarget,
    order_by: Sequence[str],
    threshold_bytes: int = SMALL_FILE_BYTES,
) -> int:
    """Compact the small files left by frequent loads; return the number of files replaced.

    Output is sorted by ``order_by``. Sorting by the delta key lets later loads skip row groups
    outside their batch's key range. Large files and partitions with only one small file are
    left unchanged.
    """
    small_files_df = target.read_with_files(spark, threshold_bytes)
    rows_per_file = count_rows_per_file(small_files_df)
    files_per_partition = Counter(map(posixpath.dirname, rows_per_file))
    files = [
        file
        for file in rows_per_file
        if files_per_partition[posixpath.dirname(file)] > 1
    ]
    if files:
        sort_cols = columns([*target.partition_columns(spark), *order_by])
        # Salt the sort with the input partition ID so a hot key can be split across tasks.
        salted_df = filter_by_files(small_files_df, files).withColumn(
            _SPREAD, F.spark_partition_id()
        )
        sorted_df = salted_df.orderBy(*sort_cols, _SPREAD).drop(_SPREAD)
        replace(target.rewriting(spark), gather=False).replace_files(sorted_df, files)
    return len(files)


def _archive_and_delete_rows(
    flagged_df: DataFrame,
    files: Collection[str],
    target: FileTarget,
    archive: Target,
    reason: list,
) -> int:
    """Append the flagged rows to ``archive`` before deleting them from ``files``."""
    # A retry after a failure between the two writes finds the same files and derives the same
    # label, so the append is idempotent.
    label = hashlib.sha256(
        json.dumps([reason, sorted(files)], default=str).encode()
    ).hexdigest()
    archived_count = archive.append(
        flagged_df.filter(F.col(_REMOVE_FLAG)).drop(_REMOVE_FLAG), label
    )
    retained_df = flagged_df.filter(~F.col(_REMOVE_FLAG)).drop(_REMOVE_FLAG)
    target.rewriting(flagged_df.sparkSession).replace_files(retained_df, files)
    return archived_count
