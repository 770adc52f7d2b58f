"""Table maintenance jobs that modify existing rows: merges, reloads and repairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs.workspace import Workspace
from tableferry.operators.delta import Delta
from tableferry.plans.launch import build_load, run_settings
from tableferry.plans.load import Load, Mode, extract, run_load
from tableferry.plans.merges import sync_snapshot
from tableferry.plans.repairs import (
    backfill_hashes,
    compact,
    purge_history,
    remove_duplicates,
    roll_back_batches,
)
from tableferry.plans.slices import get_extract_dates
from tableferry.plans.summaries import Summary, refresh_summary


def upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each pay line across two batches and a replay of the first."""
    workspace = Workspace(spark, data_dir)
    history_filter = "extract_date <= '2024-03-21'"
    recent_filter = "extract_date > '2024-03-21'"
    for predicate in [history_filter, recent_filter, history_filter]:
        settings = workspace.settings(
            dataSet="pay_lines",
            extractFilter=predicate,
            writeMode="upsert",
            hashedKeyColumns="line_id",
            versionColumns="updated_at,task_id",
            keepReplacedFiles=False,
        )
        run_settings(spark, settings)
    return workspace.target("pay_lines").read(spark)


UPSERT_LOAD_SQL = """
SELECT * FROM pay_lines
QUALIFY row_number() OVER (PARTITION BY line_id
                           ORDER BY updated_at DESC NULLS LAST, task_id DESC) = 1
"""


def summary_refresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily pay totals across two batches and a replay; return a snapshot per run."""
    workspace = Workspace(spark, data_dir)
    totals, ledger, results = map(
        workspace.target, ["daily_pay", "daily_pay_ledger", "after_runs"]
    )
    summary = Summary(
        keys=["line_id"],
        version=["updated_at", "task_id"],
        groups=["work_day", "dept_no", "pay_code"],
        sums={"total_amount": "amount"},
        count="line_count",
    )
    history_filter = "extract_date <= '2024-03-21'"
    recent_filter = "extract_date > '2024-03-21'"
    for run_no, predicate in enumerate(
        [history_filter, recent_filter, history_filter], start=1
    ):
        settings = workspace.settings(
            dataSet="pay_lines",
            extractFilter=predicate,
            srcToTgtColMap="work_date=work_day",
            tgtDataTypeMap="work_day=date",
        )
        refresh_summary(extract(spark, build_load(settings)), summary, totals, ledger)
        results.append(totals.read(spark).selectExpr(f"{run_no} AS run_no", "*"))
    return results.read(spark)


SUMMARY_REFRESH_LOAD_SQL = """
WITH counted AS (
    SELECT * FROM (SELECT unnest([1, 2, 3]) AS run_no, * FROM pay_lines)
    WHERE run_no > 1 OR extract_date <= DATE '2024-03-21'
    QUALIFY row_number() OVER (PARTITION BY run_no, line_id
                               ORDER BY updated_at DESC NULLS LAST, task_id DESC) = 1
)
SELECT run_no, work_date::DATE AS work_day, dept_no, pay_code, count(*) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM counted GROUP BY ALL
"""


def snapshot_sync_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the employee table with the source snapshot, soft-deleting rows the source lacks."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy_of("dw_employees")
    sync_snapshot(target, workspace.table("employees"), ["emp_no"])
    return target.read(spark)


SNAPSHOT_SYNC_LOAD_SQL = """
SELECT *, CASE WHEN NOT EXISTS (FROM dw_employees t WHERE t.emp_no = s.emp_no) THEN 'inserted'
               WHEN emp_no IN (SELECT emp_no FROM (FROM dw_employees EXCEPT FROM employees))
                   THEN 'updated'
               ELSE 'unchanged' END AS sync_action
FROM employees s
UNION ALL SELECT DISTINCT *, 'deleted' FROM dw_employees ANTI JOIN employees USING (emp_no)
"""


def partition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only one week of date partitions from the source; rerun to show idempotence."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy_of("dw_pay_lines", partition_by=["extract_date"])
    settings = workspace.settings(
        "first_day=2024-03-05,last_day=2024-03-12",
        dataSet="pay_lines",
        extractFilter="extract_date BETWEEN '#first_day#' AND '#last_day#'",
        extraDWSColumns="batch_id=reload",
        inferTargetSchema=True,
        writeMode="reload",
        targetTable="dw_pay_lines",
        targetPartitionColumns="extract_date",
    )
    run_settings(spark, settings)
    run_settings(spark, settings)
    return target.read(spark)


PARTITION_RELOAD_SQL = """
WITH fresh AS (
    SELECT line_id, extract_date, emp_no, pay_code, work_date::DATE, amount, updated_at, 'reload'
    FROM pay_lines WHERE extract_date BETWEEN DATE '2024-03-05' AND DATE '2024-03-12'
)
SELECT * FROM dw_pay_lines ANTI JOIN fresh USING (extract_date) UNION ALL SELECT * FROM fresh
"""


def history_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and purge the feed versions that were superseded by the end of February."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy_of("dw_keyed_feed")
    archive = workspace.target("archive")
    purge_history(spark, target, ["keycol"], "load_date", dt.date(2024, 2, 29), archive)
    return target.read(spark)


HISTORY_PURGE_SQL = """
SELECT * FROM dw_keyed_feed
QUALIFY (load_date < max(load_date) FILTER (load_date <= DATE '2024-02-29')
                     OVER (PARTITION BY keycol)) IS NOT TRUE
"""


def duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate pay lines left by retried loads, keeping the row from the first batch."""
    target = Workspace(spark, data_dir).copy_of("dw_pay_lines")
    remove_duplicates(spark, target, "batch_id")
    return target.read(spark)


DUPLICATE_REPAIR_SQL = """
SELECT * EXCLUDE (batch_id), min(batch_id) AS batch_id FROM dw_pay_lines GROUP BY ALL
"""


def batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back and archive a duplicate and a partial pay line batch; rerun to show idempotence."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy_of("dw_pay_lines")
    archive = workspace.target("rolled_back")
    bad_batches = ["B20240312-2-rerun", "B20240321-3"]
    roll_back_batches(spark, target, "batch_id", bad_batches, archive)
    roll_back_batches(spark, target, "batch_id", bad_batches, archive)
    return target.read(spark)


BATCH_ROLLBACK_SQL = """
SELECT * FROM dw_pay_lines WHERE (batch_id IN ('B20240312-2-rerun', 'B20240321-3')) IS NOT TRUE
"""


def hash_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill row hashes for existing pay lines, then run a hash-based delta load."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy_of("dw_pay_lines")
    hash_cols = ["line_id", "emp_no", "pay_code", "work_date", "amount"]
    backfill_hashes(spark, target, hash_cols)
    load = Load(
        workspace.source("pay_lines"),
        target,
        Mode.DELTA,
        constants={"batch_id": "hashed"},
        delta=Delta(hashed=hash_cols),
        trim_to_target=True,
    )
    run_load(spark, load)
    return target.read(spark)


HASH_BACKFILL_SQL = """
WITH hashed AS (
    SELECT *, sha256(array_to_string(
        [coalesce(length(v) || ':' || v, 'N') FOR v IN
         [line_id::VARCHAR, emp_no::VARCHAR, pay_code, work_date::VARCHAR, amount::VARCHAR]],
        '')) AS row_hash
    FROM (SELECT true AS was_stored, * FROM dw_pay_lines
          UNION ALL
          SELECT false, line_id, extract_date, emp_no, pay_code, work_date::DATE, amount,
                 updated_at, 'hashed'
          FROM pay_lines)
)
SELECT * EXCLUDE (was_stored) FROM hashed
WHERE was_stored OR row_hash NOT IN (SELECT row_hash FROM hashed WHERE was_stored)
"""


def small_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed one day at a time, then compact the resulting small files, sorted by key."""
    workspace = Workspace(spark, data_dir)
    feed_df = workspace.table("keyed_feed")
    target = workspace.copy_of("dw_keyed_feed")
    for extract_date in get_extract_dates(feed_df, "extract_date").values():
        daily_df = feed_df.filter(feed_df.extract_date == extract_date)
        run_load(spark, Load(daily_df, target, renames={"extract_date": "load_date"}))
    compact(spark, target, order_by=["keycol", "load_date"])
    return target.read(spark)


SMALL_FILE_COMPACTION_SQL = (
    "SELECT * FROM dw_keyed_feed UNION ALL SELECT * FROM keyed_feed"
)
