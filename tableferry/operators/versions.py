"""Query append-only tables that store multiple versions of each key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns, quoted
from tableferry.operators.joins import find_match_candidates, lookup_join

_RANK = "_tableferry_rank"


def build_descending_order(names: Sequence[str]) -> str:
    """Build an ORDER BY list that sorts descending, with nulls last."""
    return ", ".join(f"{quoted(name)} DESC" for name in names)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key under a SQL ordering such as ``load_date desc``.

    Ties go to the highest ``tie_break`` values. Spark applies this top-1 limit both before and
    after the shuffle, so even a hot key shuffles only one row per input partition.
    """
    ordering = ", ".join(filter(None, [order_by, build_descending_order(tie_break)]))
    partition_by = ", ".join(map(quoted, keys))
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {ordering})"
    )
    return df.withColumn(_RANK, rank).filter(F.col(_RANK) == 1).drop(_RANK)


def as_of(
    df: DataFrame,
    keys: Sequence[str],
    load_column: str,
    hash_column: str,
    dates: Sequence[dt.date],
) -> DataFrame:
    """Return each key's current row as of each date, with the date in a leading ``as_of`` column."""
    as_of_date = F.explode(F.lit(sorted(set(dates)))).alias("as_of")
    visible_df = df.select(as_of_date, "*").filter(
        column(load_column) <= F.col("as_of")
    )
    return latest_per_key(
        visible_df, [*keys, "as_of"], build_descending_order([load_column, hash_column])
    )


def build_version_intervals(
    df: DataFrame, keys: Sequence[str], load_column: str, hash_column: str
) -> DataFrame:
    """Build an SCD Type 2 history with ``version_no``, ``valid_from`` and exclusive ``valid_to``.

    Rows are first deduplicated to one per key and load, keeping the highest hash. This bounds the
    size of the subsequent windows, regardless of how many rows a key had.
    """
    per_load_df = latest_per_key(
        df, [*keys, load_column], build_descending_order([hash_column])
    )
    window = Window.partitionBy(*columns(keys)).orderBy(column(load_column))
    hash_struct = F.struct(column(hash_column))
    changes_df = (
        per_load_df.withColumn(
            "_repeat", hash_struct.eqNullSafe(F.lag(hash_struct).over(window))
        )
        .filter(~F.col("_repeat"))
        .drop("_repeat")
    )
    return changes_df.withColumns(
        {
            "version_no": F.row_number().over(window),
            "valid_from": column(load_column),
            "valid_to": F.lead(column(load_column)).over(window),
        }
    )


def mark_superseded(
    df: DataFrame,
    keys: Sequence[str],
    load_column: str,
    cutoff: dt.date,
    flag_column: str,
) -> DataFrame:
    """Add ``flag_column``, true where the key has a later row loaded on or before ``cutoff``."""
    latest_loads_df = (
        df.filter(column(load_column) <= F.lit(cutoff))
        .groupBy(*columns(keys))
        .agg(F.max(column(load_column)).alias("_horizon"))
    )
    is_superseded = F.coalesce(column(load_column) < F.col("_horizon"), F.lit(False))
    return (
        lookup_join(df, latest_loads_df, keys, "left")
        .withColumn(flag_column, is_superseded)
        .drop("_horizon")
    )


def get_new_versions(
    batch_df: DataFrame,
    stored_df: DataFrame | None,
    keys: Sequence[str],
    sequence_column: str,
    payload_columns: Sequence[str],
) -> DataFrame:
    """Return batch rows whose payload differs from their key's previous row, as numbered versions.

    ``sequence_column`` identifies the delivery. Rows are deduplicated per key and delivery, so the
    number of deliveries in the batch bounds each window. Numbering continues from the
    ``version_no`` of the existing versions in ``stored_df``. A row whose delivery is not after its
    key's latest stored one is late: it is dropped if it just replays that version, and otherwise
    returned with a null ``version_no``.
    """
    df = latest_per_key(
        batch_df, [*keys, sequence_column], build_descending_order(payload_columns)
    )
    df = df.withColumn("version_no", F.lit(None).cast("int"))
    if stored_df is not None:
        history_df = stored_df.select(
            *columns([*keys, sequence_column, *payload_columns]), "version_no"
        )
        current_df = latest_per_key(
            find_match_candidates(history_df, batch_df, keys).rows,
            keys,
            "version_no DESC",
        )
        df = df.unionByName(current_df, allowMissingColumns=True)

    is_stored = F.col("version_no").isNotNull()
    window = Window.partitionBy(*columns(keys)).orderBy(column(sequence_column))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    payload = F.struct(*columns(payload_columns))
    version = F.struct(
        column(sequence_column).alias("at"), payload.alias("content"), "version_no"
    )
    df = df.withColumn(
        "_last", F.max(F.when(is_stored, version)).over(unbounded_window)
    )
    latest = F.col("_last")
    is_replay = column(sequence_column).eqNullSafe(latest.at) & payload.eqNullSafe(
        latest.content
    )
    is_on_time = is_stored | latest.at.isNull() | (column(sequence_column) > latest.at)
    df = df.filter(is_stored | ~is_replay).withColumn(
        "_late", ~is_on_time.eqNullSafe(True)
    )

    # Sort late rows last so that they affect neither change detection nor version numbers.
    window = window.orderBy("_late", ~is_stored, column(sequence_column))
    df = df.withColumn("_repeat", payload.eqNullSafe(F.lag(payload).over(window)))
    version_no = F.coalesce(latest.version_no, F.lit(0)) + F.row_number().over(window)
    return df.filter(~is_stored & (F.col("_late") | ~F.col("_repeat"))).select(
        *columns(batch_df.columns),
        F.when(~F.col("_late"), version_no).alias("version_no"),
    )
