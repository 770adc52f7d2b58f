"""Incrementally maintain a summary table from extracts that contain corrected records.

An append-only ledger backs the summary. When a record gets a new version, a single write appends
that version with sign +1 and retracts the previous one with sign -1. The summary is the sum of the
ledger, so a refresh applies only its own entries and never rewrites a record-level table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns, quoted
from tableferry.operators.columns import cast_to_schema
from tableferry.operators.joins import select_key_columns
from tableferry.operators.merge import get_rows_to_upsert
from tableferry.operators.rereading import ensure_rereadable
from tableferry.plans.merges import add_to_totals
from tableferry.scratch import Scratch
from tableferry.targets import FileTarget

SIGN, REFRESH_NO = "ledger_sign", "refresh_no"


@dataclass(frozen=True)
class Summary:
    """Defines per-group counts and sums over the latest version of each record.

    Attributes:
        keys: The columns that identify a record.
        version: The columns that order a record's versions, descending with nulls last.
        groups: The columns to group by. Null forms its own group.
        sums: Maps each output column name to the column to sum. Nulls count as 0.
        count: The output column name for the number of records in a group.
    """

    keys: Sequence[str]
    version: Sequence[str]
    groups: Sequence[str]
    sums: Mapping[str, str]
    count: str = "row_count"


def refresh_summary(
    batch_df: DataFrame, summary: Summary, target: FileTarget, ledger: FileTarget
) -> int:
    """Apply a batch to ``target`` and return the number of ledger entries written.

    A correction retracts the record's previous contribution, even if its group changed, and empty
    groups are removed. Replaying a batch is a no-op. If a run fails between the ledger and summary
    writes, the next run completes it before processing its own batch.
    """
    spark = batch_df.sparkSession
    ledger = replace(ledger, partition_by=[REFRESH_NO])
    column_names = [
        *summary.keys,
        *summary.version,
        *summary.groups,
        *summary.sums.values(),
    ]
    last_refresh_no = _apply_latest_ledger_entries(spark, summary, target, ledger)
    with Scratch(spark) as scratch:
        batch_df = select_key_columns(batch_df, column_names)
        existing_df = batch_df.limit(0)
        if last_refresh_no:
            existing_df = select_key_columns(
                ledger.read(spark).filter(F.col(SIGN) > 0), column_names
            )
        batch_df = ensure_rereadable(
            cast_to_schema(batch_df, existing_df.schema), scratch
        )

        record = F.struct(*columns(dict.fromkeys([*summary.version, *column_names])))
        previous = F.max(record).alias("_earlier")
        upserts_df = get_rows_to_upsert(
            batch_df, existing_df, summary.keys, summary.version, [previous]
        )
        signed_records = record.withField(SIGN, F.lit(1)), F.col("_earlier").withField(
            SIGN, F.lit(-1)
        )
        entries_df = upserts_df.select(F.inline(F.array(*signed_records))).filter(
            F.col(SIGN).isNotNull()
        )
        entry_count = ledger.write_partitions({last_refresh_no + 1: entries_df})
    _apply_latest_ledger_entries(spark, summary, target, ledger)
    return entry_count


def _apply_latest_ledger_entries(
    spark: SparkSession, summary: Summary, target: FileTarget, ledger: FileTarget
) -> int:
    """Apply the ledger's latest refresh to the summary if still pending, and return its number."""
    if ledger.schema(spark) is None:
        return 0
    last_refresh_no = max(map(int, ledger.partition_values(spark)), default=0)
    label = f"refresh-{last_refresh_no}"
    sign = F.col(SIGN)
    if not target.has_loaded(spark, label):
        sum_exprs = [
            F.sum(
                F.zeroifnull(
                    F.when(sign > 0, column(input_col)).otherwise(-column(input_col))
                )
            ).alias(name)
            for name, input_col in summary.sums.items()
        ]
        entries_df = ledger.read(spark).filter(F.col(REFRESH_NO) == last_refresh_no)
        deltas = entries_df.groupBy(*columns(summary.groups))
        deltas = deltas.agg(F.sum(sign).alias(summary.count), *sum_exprs)
        add_to_totals(
            target, deltas, summary.groups, label, keep=f"{quoted(summary.count)} > 0"
        )
    return last_refresh_no
