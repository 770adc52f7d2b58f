"""Load tables with constraints, quarantining invalid rows with a rejection reason."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.columns import conform_to_schema
from tableferry.operators.hierarchy import assign_waves
from tableferry.operators.validation import (
    LOADED,
    OUTCOME_COLUMN,
    Constraints,
    validate_rows,
)
from tableferry.scratch import Scratch
from tableferry.storage import join_uri, get_or_create_persistent_id
from tableferry.targets import FileTarget, Target

_RAW = "_tableferry_raw"


def load_valid_rows(
    raw_df: DataFrame,
    conversions: Mapping[str, Column],
    constraints: Constraints,
    arrival: str,
    target: Target,
    quarantine: Target,
    verdicts_uri: str,
) -> DataFrame:
    """Convert raw rows, append the valid ones to the existing ``target`` and quarantine the rest.

    ``conversions`` maps each raw column to its conversion expression, and ``arrival`` is a unique
    tiebreaker column for duplicate keys. Quarantined rows keep their raw values and get a
    ``reason``. Returns every converted row with its ``outcome``, as persisted in ``verdicts_uri``.

    Use a separate ``verdicts_uri`` for each batch. Validation results cannot be recomputed once
    the target has changed, so a retry applies the persisted results.
    """
    spark = raw_df.sparkSession
    target_df = target.read(spark)
    results_target = FileTarget(verdicts_uri)
    label = get_or_create_persistent_id(spark, join_uri(verdicts_uri, "_load-id"))
    converted_df = raw_df.withColumns({_RAW: F.struct("*"), **conversions})
    results_target.append(
        validate_rows(converted_df, target_df, constraints, arrival), label
    )

    results_df = results_target.read(spark)
    is_valid = F.col(OUTCOME_COLUMN) == LOADED
    rejected_df = results_df.filter(~is_valid).select(
        f"{_RAW}.*", F.col(OUTCOME_COLUMN).alias("reason")
    )
    quarantine.append(rejected_df, label)
    target.append(
        conform_to_schema(
            results_df.filter(is_valid), target_df.schema, fill_missing=False
        ),
        label,
    )
    return results_df.drop(_RAW)


def load_parents_first(
    df: DataFrame,
    key: str,
    parent_key: str,
    target: Target,
    quarantine: Target,
    label: str | None = None,
) -> tuple[int, int]:
    """Split a self-referencing table into load waves; return loaded and quarantined row counts.

    Rows reachable from a root are written to ``target`` with their ``wave``. Loading the waves
    in order never violates the foreign key. Partition ``target`` by ``wave``.
    Orphans, rows in cycles and their descendants are written to ``quarantine``.
    """
    with Scratch(df.sparkSession) as scratch:
        waves_df, _ = scratch.store(assign_waves(df, key, parent_key, scratch))
        has_wave = F.col("wave").isNotNull()
        return (
            target.append(waves_df.filter(has_wave), label),
            quarantine.append(waves_df.filter(~has_wave).drop("wave"), label),
        )
