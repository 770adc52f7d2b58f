"""Incremental loads that compare the source with the target and append only new rows."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs.workspace import Workspace, get_conf_path
from tableferry.operators import delta as comparison
from tableferry.operators.delta import Delta
from tableferry.operators.missing import missing_rows
from tableferry.plans.backfill import backfill_extracts
from tableferry.plans.launch import run_settings
from tableferry.plans.load import Load, Mode, run_load
from tableferry.plans.slices import get_extract_dates


def delta_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a delta load: the versions of pay lines that the warehouse lacks. Writes nothing."""
    workspace = Workspace(spark, data_dir)
    source_df = workspace.table("pay_lines")
    target_df = workspace.table("dw_pay_lines")
    return missing_rows(source_df, target_df, ["line_id", "updated_at"])


DELTA_ROWS_SQL = """
SELECT s.* FROM pay_lines s ANTI JOIN dw_pay_lines t
    ON s.line_id = t.line_id AND s.updated_at IS NOT DISTINCT FROM t.updated_at
"""


def target_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest target hash per key, which the feed's next delta load compares against."""
    workspace = Workspace(spark, data_dir)
    source_df = workspace.table("keyed_feed")
    target_df = workspace.table("dw_keyed_feed")
    return comparison.get_target_hashes(
        source_df, target_df, Delta(keys=["keycol"], order_by="load_date desc")
    )


TARGET_HASHES_SQL = """
SELECT DISTINCT ON (keycol) keycol, row_hash
FROM dw_keyed_feed ORDER BY keycol, load_date DESC, row_hash DESC
"""


def delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pay lines into a new table in three keyed delta runs: initial, incremental and rerun.

    The hash covers only the key, so an existing line is skipped even if it was updated.
    """
    workspace = Workspace(spark, data_dir)
    for run_no, extract_filter in enumerate(
        ["extract_date <= '2024-03-21'", "", ""], start=1
    ):
        settings = workspace.settings(
            {"run_no": run_no},
            dataSet="pay_lines",
            extractFilter=extract_filter,
            writeMode="DELTA",
            hashedKeyColumns="line_id",
            extraDWSColumns="run_no=#run_no#",
            tgtDataTypeMap="run_no=int",
        )
        run_settings(spark, settings)
    return workspace.target("pay_lines").read(spark)


DELTA_LOAD_SQL = """
WITH hashed AS (
    SELECT *, sha256(length(line_id::VARCHAR) || ':' || line_id) AS row_hash FROM pay_lines
), history AS (SELECT * FROM hashed WHERE extract_date <= DATE '2024-03-21')
SELECT *, 1 AS run_no FROM history
UNION ALL SELECT *, 2 FROM hashed ANTI JOIN history USING (line_id)
"""


def delta_load_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta-load employees without a key, so that a change in any column appends a row."""
    workspace = Workspace(spark, data_dir)
    for dataset in ["dw_employees", "employees", "employees"]:
        settings = workspace.settings(
            dataSet=dataset, writeMode="delta", targetTable="staff"
        )
        run_settings(spark, settings)
    return workspace.target("staff").read(spark)


DELTA_LOAD_ALL_COLUMNS_SQL = """
SELECT *, sha256(array_to_string(
           [coalesce(length(v) || ':' || v, 'N') FOR v IN
            [emp_no::VARCHAR, birth_date::VARCHAR, first_name, last_name, gender,
             hire_date::VARCHAR]], '')) AS row_hash
FROM (SELECT * FROM dw_employees
      UNION ALL (SELECT * FROM employees EXCEPT SELECT * FROM dw_employees))
"""


def delta_load_source_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed versions missing from the target, using the source-provided hash, then rerun."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy_of("dw_keyed_feed")
    settings = workspace.settings(
        dataSet="keyed_feed",
        srcToTgtColMap="extract_date=load_date",
        writeMode="delta",
        hashedKeyColumns="keycol",
        hashedColumn="ROW_HASH",
        targetTable="dw_keyed_feed",
    )
    run_settings(spark, settings)
    run_settings(spark, settings)
    return target.read(spark)


DELTA_LOAD_SOURCE_HASH_SQL = """
SELECT * FROM dw_keyed_feed
UNION ALL
SELECT s.* FROM keyed_feed s ANTI JOIN dw_keyed_feed t
    ON s.keycol IS NOT DISTINCT FROM t.keycol AND s.row_hash = t.row_hash
"""


def foreign_hash_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only new records to a table whose hashes were computed by another tool, then rerun.

    The table has no metadata on which columns were hashed, so the load compares column values.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.copy_of("dw_keyed_feed")
    settings = workspace.settings(
        dataSet="keyed_feed",
        sourceColumns="src_timestamp string, src_date string, keycol string, valuecol string,"
        " extract_date date",
        srcToTgtColMap="extract_date=load_date",
        writeMode="delta",
        hashedKeyColumns="src_timestamp,src_date,keycol,valuecol",
        targetTable="dw_keyed_feed",
    )
    run_settings(spark, settings)
    run_settings(spark, settings)
    return target.read(spark)


FOREIGN_HASH_DELTA_LOAD_SQL = """
SELECT * FROM dw_keyed_feed
UNION ALL
SELECT s.* REPLACE (sha256(array_to_string(
           [coalesce(length(v) || ':' || v, 'N')
            FOR v IN [src_timestamp, src_date, keycol, valuecol]], '')) AS row_hash)
FROM keyed_feed s ANTI JOIN dw_keyed_feed t
    ON (s.src_timestamp, s.src_date, s.keycol, s.valuecol)
       IS NOT DISTINCT FROM (t.src_timestamp, t.src_date, t.keycol, t.valuecol)
"""


def delta_load_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one day of the feed against each key's latest version, so that reverts are kept."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy_of("dw_keyed_feed")
    settings = workspace.settings(
        "day=2024-03-22",
        dataSet="keyed_feed",
        extractFilter="extract_date = '#day#'",
        srcToTgtColMap="extract_date=load_date",
        writeMode="delta",
        hashedKeyColumns="keycol",
        hashTargetOrderQualifier="load_date desc",
        targetTable="dw_keyed_feed",
    )
    run_settings(spark, settings)
    return target.read(spark)


DELTA_LOAD_LATEST_VERSION_SQL = f"""
SELECT * FROM dw_keyed_feed
UNION ALL
SELECT s.* FROM keyed_feed s ANTI JOIN ({TARGET_HASHES_SQL}) t
    ON s.keycol IS NOT DISTINCT FROM t.keycol AND s.row_hash = t.row_hash
WHERE s.extract_date = DATE '2024-03-22'
"""


def delta_load_hashless_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta-load pay lines by business key into a narrower table with no hash column, then rerun.

    The target stores ``work_date`` as a date, so the key is compared at day granularity.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.copy_of("dw_pay_lines")
    settings = workspace.settings(
        dataSet="pay_lines",
        writeMode="delta",
        hashedKeyColumns="emp_no,work_date,pay_code",
        inferTargetSchema=True,
        targetTable="dw_pay_lines",
    )
    run_settings(spark, settings)
    run_settings(spark, settings)
    return target.read(spark)


DELTA_LOAD_HASHLESS_TARGET_SQL = """
SELECT * FROM dw_pay_lines
UNION ALL
SELECT line_id, extract_date, emp_no, pay_code, work_date::DATE, amount, updated_at, NULL
FROM pay_lines s ANTI JOIN dw_pay_lines t
    ON s.emp_no IS NOT DISTINCT FROM t.emp_no
    AND s.work_date::DATE IS NOT DISTINCT FROM t.work_date
    AND s.pay_code IS NOT DISTINCT FROM t.pay_code
"""


def filtered_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append employees missing from the warehouse whose ``emp_no`` exceeds a runtime bound."""
    workspace = Workspace(spark, data_dir)
    target = workspace.copy_of("dw_employees")
    settings = workspace.settings(
        "bound=18000",
        dataSet="employees",
        extractFilter="emp_no > #bound#",
        writeMode="delta",
        hashedKeyColumns="emp_no",
        inferTargetSchema=True,
        targetTable="dw_employees",
    )
    run_settings(spark, settings)
    return target.read(spark)


FILTERED_DELTA_LOAD_SQL = """
SELECT * FROM dw_employees
UNION ALL SELECT * FROM employees ANTI JOIN dw_employees USING (emp_no) WHERE emp_no > 18000
"""


def sql_file_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta-load a SQL file's result into a table whose keys have drifted, then rerun.

    An employee whose key changed in the target is inserted again, and the changed row is retained.
    """
    workspace = Workspace(spark, data_dir)
    workspace.register("employees")
    target = workspace.copy_of("dw_employees")
    settings = workspace.settings(
        readerFormat="catalog",
        sqlFile=get_conf_path("employees_from.sql"),
        min_emp_no=15000,
        writeMode="delta",
        hashedKeyColumns="emp_no,birth_date",
        targetTable="dw_employees",
    )
    run_settings(spark, settings)
    run_settings(spark, settings)
    return target.read(spark)


SQL_FILE_DELTA_LOAD_SQL = """
SELECT * FROM dw_employees
UNION ALL
SELECT * FROM employees ANTI JOIN dw_employees USING (emp_no, birth_date) WHERE emp_no >= 15000
"""


def watermark_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta-load pay lines updated after the target's high watermark minus a 72-hour lookback.

    The watermark column is part of the key, so the same bound prunes the source and target scans.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.copy_of("dw_pay_lines")
    settings = workspace.settings(
        dataSet="pay_lines",
        watermarkColumn="updated_at",
        watermarkLookBack="INTERVAL 72 HOURS",
        writeMode="delta",
        hashedKeyColumns="line_id,updated_at",
        extraDWSColumns="batch_id=incremental",
        inferTargetSchema=True,
        targetTable="dw_pay_lines",
    )
    run_settings(spark, settings)
    return target.read(spark)


WATERMARK_LOAD_SQL = """
SELECT * FROM dw_pay_lines
UNION ALL
SELECT line_id, extract_date, emp_no, pay_code, work_date::DATE, amount, updated_at, 'incremental'
FROM pay_lines ANTI JOIN dw_pay_lines USING (line_id, updated_at)
WHERE updated_at > (SELECT coalesce(max(updated_at) - INTERVAL 72 HOURS, '-infinity')
                    FROM dw_pay_lines)
"""


def bucketed_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta-load newer hires into a catalog table of employees bucketed by ``emp_no``.

    Bucketing lets a large batch be joined to the target keys without shuffling the target.
    """
    workspace = Workspace(spark, data_dir)
    table_name = f"staff_{uuid.uuid4().hex}"
    for mode, extract_filter in [("append", "hire_date < '2020-01-01'"), ("delta", "")]:
        settings = workspace.settings(
            dataSet="employees",
            extractFilter=extract_filter,
            writeMode=mode,
            hashedKeyColumns="emp_no",
            extraDWSColumns="loaded_by=#writeMode#",
            writerFormat="catalog",
            targetTable=table_name,
            targetBucketColumns="emp_no",
            targetBuckets=spark.sparkContext.defaultParallelism,
        )
        run_settings(spark, settings)
    return spark.table(table_name)


BUCKETED_DELTA_LOAD_SQL = """
SELECT *, if(hire_date < DATE '2020-01-01', 'append', 'delta') AS loaded_by FROM employees
"""


def widening_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta-load pay lines into a narrower table, evolving its schema to add the missing columns.

    Existing files are not rewritten, so their rows read as null in the new columns.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.copy_of("dw_pay_lines")
    settings = workspace.settings(
        dataSet="pay_lines",
        writeMode="delta",
        hashedKeyColumns="line_id,updated_at",
        extraDWSColumns="batch_id=widened",
        widenTarget=True,
        targetTable="dw_pay_lines",
    )
    run_settings(spark, settings)
    return target.read(spark)


WIDENING_DELTA_LOAD_SQL = f"""
SELECT * FROM dw_pay_lines
UNION ALL BY NAME
SELECT * REPLACE (work_date::DATE AS work_date), 'widened' AS batch_id FROM ({DELTA_ROWS_SQL})
"""


def backfill_versioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed's pending extracts into its versioned table, stopping and resuming once."""
    workspace = Workspace(spark, data_dir)
    load = Load(
        workspace.source("keyed_feed"),
        workspace.copy_of("dw_keyed_feed"),
        Mode.DELTA,
        renames={"extract_date": "load_date"},
        delta=Delta(keys=["keycol"]),
    )
    backfill_extracts(
        spark, load, "keyed_feed", by="load_date", through=dt.date(2024, 3, 24)
    )
    backfill_extracts(spark, load, "keyed_feed", by="load_date")
    return load.target.read(spark)


BACKFILL_VERSIONED_LOAD_SQL = """
WITH RECURSIVE feed AS (
    SELECT *, dense_rank() OVER (ORDER BY extract_date) AS run_no FROM keyed_feed
), after_run AS (
    SELECT *, 0::BIGINT AS run_no FROM dw_keyed_feed
    UNION ALL (
        SELECT * REPLACE (run_no + 1 AS run_no) FROM after_run
        WHERE run_no < (SELECT max(run_no) FROM feed)
        UNION ALL
        SELECT s.* FROM feed s
        ANTI JOIN (SELECT DISTINCT ON (keycol) keycol, row_hash FROM after_run
                   ORDER BY keycol, load_date DESC, row_hash DESC) t
            ON s.keycol IS NOT DISTINCT FROM t.keycol AND s.row_hash = t.row_hash
        WHERE s.run_no = (SELECT max(run_no) + 1 FROM after_run)
    )
)
SELECT * EXCLUDE (run_no) FROM after_run WHERE run_no = (SELECT max(run_no) FROM after_run)
"""


def nested_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta-load the weekly profile exports, appending a version only when a profile changes."""
    workspace = Workspace(spark, data_dir)
    profiles_df = workspace.table("employee_profiles")
    target = workspace.target("profile_versions")
    delta = Delta(
        keys=["emp_no"],
        hashed=["emp_no", "manager_no", "address", "skills", "assignments"],
        order_by="export_date desc",
    )
    target.create(spark, f"{profiles_df.schema.toDDL()}, row_hash string")
    for export_date in get_extract_dates(profiles_df, "export_date").values():
        export_df = profiles_df.filter(profiles_df.export_date == export_date)
        run_load(spark, Load(export_df, target, Mode.DELTA, delta=delta))
    return target.read(spark)


NESTED_DELTA_LOAD_SQL = """
WITH hashed AS (
    SELECT *, sha256(concat(
        array_to_string([coalesce(length(v) || ':' || v, 'N')
                         FOR v IN [emp_no::VARCHAR, manager_no::VARCHAR]], ''),
        if(address IS NULL, 'N', '[' || array_to_string(
            [coalesce(length(v) || ':' || v, 'N')
             FOR v IN [address.street, address.city, address.postcode]], '') || ']'),
        if(skills IS NULL, 'N', concat('[', array_to_string(
            [coalesce(length(v) || ':' || v, 'N') FOR v IN skills], ''), ']')),
        if(assignments IS NULL, 'N', concat('[', array_to_string(
            [if(a IS NULL, 'N', concat(
                '[', coalesce(length(a.dept_no) || ':' || a.dept_no, 'N'),
                coalesce(length(a.share_pct::VARCHAR) || ':' || a.share_pct, 'N'), ']'))
             FOR a IN assignments], ''), ']'))
    )) AS row_hash
    FROM employee_profiles
), changes AS (
    SELECT emp_no, export_date FROM (SELECT DISTINCT emp_no, export_date, row_hash FROM hashed)
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY emp_no ORDER BY export_date)
)
SELECT * FROM hashed SEMI JOIN changes USING (emp_no, export_date)
"""
