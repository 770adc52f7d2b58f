"""Backfill a versioned target with the extracts that it has not yet loaded."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tableferry.errors import SettingsError
from tableferry.functions.names import column
from tableferry.operators.delta_series import get_successive_delta_rows
from tableferry.operators.rereading import ensure_rereadable
from tableferry.plans.load import Load, Mode, extract, run_load
from tableferry.plans.slices import get_extract_dates
from tableferry.scratch import Scratch


def backfill_extracts(
    spark: SparkSession, load: Load, label_prefix: str, by: str, through: object = None
) -> dict[str, int]:
    """Delta-load each pending extract in turn, against every key's latest version.

    ``by`` is the target's column that dates the extracts and so orders a key's versions;
    ``through`` leaves later extracts pending. The deltas of all of them are worked out in one pass
    over the target. They are appended one by one, labelled with ``name`` and their date, so a
    later call resumes at the first unfinished one. Returns the rows written for each date.
    """
    if load.mode is not Mode.DELTA or not load.delta.keys:
        raise SettingsError("catching up needs a delta load with key columns")
    target = load.target
    if not target.keeps_labels:
        raise SettingsError(
            "catching up needs a target that remembers the dates it has loaded"
        )
    with Scratch(spark) as scratch:
        source_df = extract(spark, load)
        if through is not None:
            source_df = source_df.filter(column(by) <= F.lit(through))
        source_df = ensure_rereadable(source_df, scratch)

        pending_dates = {
            date: value
            for date, value in get_extract_dates(source_df, by).items()
            if not target.has_loaded(spark, f"{label_prefix}-{date}")
        }
        if not pending_dates:
            return {}

        stored_df = target.read_if_exists(spark)
        pending_df = source_df.filter(column(by).isin(*pending_dates.values()))
        deltas_df = get_successive_delta_rows(
            pending_df, stored_df, load.delta, by, list(load.constants)
        )
        deltas_df, _ = scratch.store(deltas_df.sortWithinPartitions(column(by)))

        rows_written = {}
        for date, value in pending_dates.items():
            batch_df = deltas_df.filter(column(by) == value)
            batch_load = Load(batch_df, target, trim_to_target=load.trim_to_target)
            rows_written[date] = run_load(
                spark, batch_load, f"{label_prefix}-{date}"
            ).rows_written
        return rows_written
