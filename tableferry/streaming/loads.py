"""Write streams to targets with exactly-once semantics across restarts.

Spark replays an interrupted micro-batch on restart. Writes are therefore labelled with the stream
ID and batch ID, except for upserts, which are already idempotent.

Previously seen rows are looked up in the target rather than kept in streaming state, so memory
does not grow with the number of keys and no watermark has to drop late rows.

Each function starts and returns a streaming query. With a ``trigger_interval``, such as
``"5 minutes"``, the query keeps running; otherwise it processes the available data and stops.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.errors import LoadError, SettingsError
from tableferry.functions.lines import Layout
from tableferry.operators.lines import (
    LOADED,
    OUTCOME_COLUMN,
    REJECTED,
    SKIPPED,
    ClassifiedLines,
)
from tableferry.operators.missing import missing_rows
from tableferry.operators.rereading import ensure_rereadable
from tableferry.operators.versions import get_new_versions
from tableferry.plans.load import Load, Mode, run_load
from tableferry.plans.merges import add_to_totals
from tableferry.plans.slices import get_slice_names
from tableferry.scratch import Scratch
from tableferry.session import run_concurrently
from tableferry.storage import join_uri, get_or_create_persistent_id, to_spark_uri
from tableferry.targets import FileTarget, Target

log = logging.getLogger(__name__)

STREAM_MODES = (Mode.APPEND, Mode.DELTA, Mode.UPSERT)
MAX_CONCURRENT_WRITES = 8


def stream_load(
    load: Load, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Run an append, delta or upsert load on each micro-batch of its streaming source DataFrame.

    A delta load skips rows loaded by earlier batches. Set ``drop_repeats`` to also deduplicate
    within a batch, so that the result does not depend on batch boundaries.
    """
    if load.mode not in STREAM_MODES:
        raise SettingsError(f"a stream cannot use the write mode {load.mode}")
    if load.mode is Mode.APPEND and not load.target.keeps_labels:
        log.warning(
            "%s keeps no labels: a restart may repeat a batch", load.target.address[-1]
        )

    def load_batch(batch_df: DataFrame, label: str) -> None:
        run_load(batch_df.sparkSession, replace(load, source=batch_df), label)

    return _start_query(load.source, load_batch, checkpoint, trigger_interval)


def stream_versions(
    stream_df: DataFrame,
    target: Target,
    keys: Sequence[str],
    sequence_col: str,
    payload_cols: Sequence[str],
    checkpoint: str,
    trigger_interval: str | None = None,
    late: Target | None = None,
) -> StreamingQuery:
    """Append only rows that change ``payload_cols`` for their key, each with a ``version_no``.

    Batches should arrive in ``sequence_col`` order. A row older than its key's latest stored
    version is written to the ``late`` target, or fails the stream if ``late`` is not set.
    """

    def load_batch(batch_df: DataFrame, label: str) -> None:
        spark = batch_df.sparkSession
        if target.has_loaded(spark, label):
            return
        with Scratch(spark) as scratch:
            batch_df, existing_df = ensure_rereadable(
                batch_df, scratch
            ), target.read_if_exists(spark)
            versioned_df = get_new_versions(
                batch_df, existing_df, keys, sequence_col, payload_cols
            )
            versioned_df, unversioned_count = scratch.store(
                versioned_df, "version_no IS NULL"
            )
            if unversioned_count:
                # Duplicates of a stored version, e.g. from a replayed batch, do not count as late.
                late_df = versioned_df.filter("version_no IS NULL").drop("version_no")
                late_df = missing_rows(
                    late_df, existing_df, keys, [sequence_col, *payload_cols]
                )
                if late:
                    late.append(late_df, label)
                elif late_count := late_df.count():
                    raise LoadError(
                        f"{late_count} rows are older than their key's last stored version"
                    )
            target.append(versioned_df.filter("version_no IS NOT NULL"), label)

    return _start_query(stream_df, load_batch, checkpoint, trigger_interval)


def stream_lines(
    lines_df: DataFrame,
    layout: Layout,
    get_target: Callable[[str], Target],
    quarantine_target: Target,
    metrics_target: Target,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Route raw lines (``dataset``, ``file_name``, ``line_text``) to their dataset's table.

    Malformed lines are written to ``quarantine_target``. Each batch's per-file counts of loaded,
    rejected and skipped lines are written to ``metrics_target``.
    """

    def load_batch(batch_df: DataFrame, label: str) -> None:
        classified = ClassifiedLines(batch_df, layout)
        count_exprs = [
            F.count_if(F.col(OUTCOME_COLUMN) == outcome).alias(f"{outcome}_lines")
            for outcome in (LOADED, REJECTED, SKIPPED)
        ]
        writes = [
            (quarantine_target, classified.rejects()),
            (
                metrics_target,
                classified.outcomes().groupBy("dataset", "file_name").agg(*count_exprs),
            ),
        ]
        batch_df.persist()
        try:
            for dataset in get_slice_names(batch_df, "dataset"):
                records_df = classified.records().filter(F.col("dataset") == dataset)
                writes.append((get_target(dataset), records_df.select(*layout.fields)))
            run_concurrently(
                batch_df.sparkSession,
                lambda job: job[0].append(job[1], label),
                writes,
                MAX_CONCURRENT_WRITES,
            )
        finally:
            batch_df.unpersist()

    return _start_query(lines_df, load_batch, checkpoint, trigger_interval)


def stream_totals(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    target: FileTarget,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate each micro-batch and add the result to the running totals in ``target``.

    ``aggregate`` must return one row per key, and its non-key columns must be counts or sums.
    """

    def load_batch(batch_df: DataFrame, label: str) -> None:
        add_to_totals(target, aggregate(batch_df), keys, label)

    return _start_query(stream_df, load_batch, checkpoint, trigger_interval)


def _start_query(
    stream_df: DataFrame,
    load_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    stream_id = get_or_create_persistent_id(
        stream_df.sparkSession, join_uri(checkpoint, "stream-id")
    )

    def load_with_label(batch_df: DataFrame, batch_id: int) -> None:
        load_batch(batch_df, f"stream-{stream_id}-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(load_with_label).trigger(**trigger)
    return writer.option("checkpointLocation", to_spark_uri(checkpoint)).start()
