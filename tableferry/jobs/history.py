"""Query the versioned feed for its current state, point-in-time snapshots or validity intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs.workspace import Workspace
from tableferry.operators import versions
from tableferry.plans.launch import build_delta


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each key, using the same settings as the feed's delta loads."""
    workspace = Workspace(spark, data_dir)
    delta = build_delta(
        workspace.settings(
            hashedKeyColumns="keycol", hashTargetOrderQualifier="load_date desc"
        )
    )
    versions_df = workspace.table("dw_keyed_feed")
    return versions.latest_per_key(
        versions_df, delta.keys, delta.order_by, [delta.hash_column]
    )


LATEST_PER_KEY_SQL = """
SELECT * FROM dw_keyed_feed
QUALIFY row_number() OVER (PARTITION BY keycol ORDER BY load_date DESC, row_hash DESC) = 1
"""


def as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of the versioned feed at three month ends."""
    month_ends = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    versions_df = Workspace(spark, data_dir).table("dw_keyed_feed")
    return versions.as_of(versions_df, ["keycol"], "load_date", "row_hash", month_ends)


AS_OF_SNAPSHOT_SQL = """
SELECT * FROM (VALUES (DATE '2024-01-31'), (DATE '2024-02-29'), (DATE '2024-03-31')) days(as_of)
JOIN dw_keyed_feed ON load_date <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, keycol ORDER BY load_date DESC, row_hash DESC) = 1
"""


def version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history table with the validity interval of each version."""
    workspace = Workspace(spark, data_dir)
    versions_df = workspace.table("dw_keyed_feed")
    intervals_df = versions.build_version_intervals(
        versions_df, ["keycol"], "load_date", "row_hash"
    )
    target = workspace.target("feed_history")
    target.append(
        intervals_df.select(
            "keycol", "version_no", "valuecol", "row_hash", "valid_from", "valid_to"
        )
    )
    return target.read(spark)


VERSION_INTERVALS_SQL = """
WITH per_day AS (
    SELECT * FROM dw_keyed_feed
    QUALIFY row_number() OVER (PARTITION BY keycol, load_date ORDER BY row_hash DESC) = 1
), changes AS (
    SELECT * FROM per_day
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY keycol ORDER BY load_date)
)
SELECT keycol, (row_number() OVER history)::INTEGER AS version_no, valuecol, row_hash,
       load_date AS valid_from, lead(load_date) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY keycol ORDER BY load_date)
"""
