"""Streaming loads. Each replays a table in three deliveries, restarting the query between them."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.jobs.files import CSV_FIELDS_SQL, FEED_CSV_LAYOUT
from tableferry.jobs.workspace import Workspace
from tableferry.operators.delta import Delta
from tableferry.plans.load import Load, Mode
from tableferry.quality.arrivals import control_totals
from tableferry.streaming import (
    stream_lines,
    stream_load,
    stream_totals,
    stream_versions,
)
from tableferry.streaming.replay import (
    assign_deliveries_by_hash,
    assign_deliveries_by_range,
    replay,
)
from tableferry.targets import Target

NUM_DELIVERIES = 3


def stream_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming pay lines, add an audit column, and append each row exactly once."""
    workspace = Workspace(spark, data_dir)
    load = Load(
        workspace.table("pay_lines"),
        workspace.target("pay_lines"),
        casts={"work_date": "date"},
        constants={"source_system": "payroll"},
    )
    return _replay_load(
        spark, load, assign_deliveries_by_hash("task_id", NUM_DELIVERIES)
    )


STREAM_APPEND_LOAD_SQL = """
SELECT * REPLACE (work_date::DATE AS work_date), 'payroll' AS source_system FROM pay_lines
"""


def stream_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and append the records that are not already in the warehouse."""
    workspace = Workspace(spark, data_dir)
    load = Load(
        workspace.table("keyed_feed"),
        workspace.copy_of("dw_keyed_feed"),
        Mode.DELTA,
        constants={"load_date": dt.date(2024, 3, 29)},
        delta=Delta(keys=["keycol", "src_timestamp", "src_date", "valuecol"]),
        trim_to_target=True,
        drop_repeats=True,
    )
    return _replay_load(
        spark, load, assign_deliveries_by_hash("extract_date", NUM_DELIVERIES)
    )


STREAM_DELTA_LOAD_SQL = """
SELECT * FROM dw_keyed_feed
UNION ALL
SELECT *, DATE '2024-03-29' FROM (SELECT * EXCLUDE (extract_date) FROM keyed_feed
                                  EXCEPT SELECT * EXCLUDE (load_date) FROM dw_keyed_feed)
"""


def stream_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per key as the feed's daily extracts arrive out of order."""
    workspace = Workspace(spark, data_dir)
    load = Load(
        workspace.table("keyed_feed"),
        replace(workspace.target("current_feed"), keep_replaced=False),
        Mode.UPSERT,
        delta=Delta(keys=["keycol"]),
        version=["extract_date", "row_hash"],
    )
    return _replay_load(
        spark, load, assign_deliveries_by_hash("extract_date", NUM_DELIVERIES)
    )


STREAM_UPSERT_LOAD_SQL = """
SELECT * FROM keyed_feed
QUALIFY row_number() OVER (PARTITION BY keycol ORDER BY extract_date DESC, row_hash DESC) = 1
"""


def stream_versioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture each change to a pay line's code or amount as a numbered version."""
    workspace = Workspace(spark, data_dir)
    payload = ["pay_code", "amount"]
    lines_df = workspace.table("pay_lines").select(
        "line_id", "task_id", "emp_no", *payload
    )
    target = workspace.target("pay_line_versions").create(
        spark,
        "line_id bigint, version_no int, task_id string, emp_no bigint, pay_code string,"
        " amount decimal(12,2)",
    )

    def start_query(df: DataFrame, checkpoint: str) -> StreamingQuery:
        late = workspace.target("late_pay_lines")
        return stream_versions(
            df, target, ["line_id"], "task_id", payload, checkpoint, late=late
        )

    replay(
        lines_df,
        assign_deliveries_by_range(lines_df, "task_id", NUM_DELIVERIES),
        start_query,
    )
    return target.read(spark)


STREAM_VERSIONED_LOAD_SQL = """
WITH changes AS (
    SELECT * FROM (SELECT DISTINCT line_id, task_id, emp_no, pay_code, amount FROM pay_lines)
    QUALIFY (pay_code, amount) IS DISTINCT FROM
            lag((pay_code, amount)) OVER (PARTITION BY line_id ORDER BY task_id)
)
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY task_id))::INTEGER AS version_no,
       task_id, emp_no, pay_code, amount
FROM changes
"""


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming CSV lines to their dataset's table or quarantine; return counts per file."""
    workspace = Workspace(spark, data_dir)
    quarantine = workspace.target("quarantine")
    metrics = workspace.target("line_tallies")

    def get_target(dataset: str) -> Target:
        return workspace.target(f"feed_{quote(dataset, safe='')}")

    def start_query(df: DataFrame, checkpoint: str) -> StreamingQuery:
        return stream_lines(
            df, FEED_CSV_LAYOUT, get_target, quarantine, metrics, checkpoint
        )

    replay(
        workspace.table("csv_lines"),
        assign_deliveries_by_hash("line_no", NUM_DELIVERIES),
        start_query,
    )
    count_cols = ["loaded_lines", "rejected_lines", "skipped_lines"]
    by_file = metrics.read(spark).groupBy("dataset", "file_name")
    return by_file.agg(*(F.sum(name).alias(name) for name in count_cols))


STREAM_CSV_LOAD_SQL = f"""
SELECT dataset, file_name,
       count(*) FILTER (NOT skipped AND well_formed) AS loaded_lines,
       count(*) FILTER (NOT skipped AND NOT well_formed) AS rejected_lines,
       count(*) FILTER (skipped) AS skipped_lines
FROM ({CSV_FIELDS_SQL}) GROUP BY ALL
"""


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running control totals of pay lines by change date and department."""
    workspace = Workspace(spark, data_dir)
    target = workspace.target("control_totals")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return control_totals(
            batch_df, ["dept_no"], "updated_at", "extract_date", "amount"
        )

    def start_query(df: DataFrame, checkpoint: str) -> StreamingQuery:
        return stream_totals(
            df, aggregate_batch, ["change_day", "dept_no"], target, checkpoint
        )

    pay_df = workspace.table("pay_lines").select(
        "dept_no", "updated_at", "extract_date", "amount"
    )
    replay(
        pay_df, assign_deliveries_by_hash("extract_date", NUM_DELIVERIES), start_query
    )
    return target.read(spark)


STREAM_LOAD_MONITOR_SQL = """
SELECT updated_at::DATE AS change_day, dept_no, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (extract_date - updated_at::DATE > 1) AS late_rows
FROM pay_lines GROUP BY ALL
"""


def _replay_load(spark: SparkSession, load: Load, delivery_col: Column) -> DataFrame:
    def start_query(df: DataFrame, checkpoint: str) -> StreamingQuery:
        return stream_load(replace(load, source=df), checkpoint)

    replay(load.source_rows(spark), delivery_col, start_query)
    return load.target.read(spark)
