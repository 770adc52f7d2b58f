"""Jobs that each run one load step: filter, rename, cast, parse, add audit columns or hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs.workspace import Workspace
from tableferry.operators import columns as shape
from tableferry.plans.launch import build_load
from tableferry.plans.load import extract

FEED_FORMATS = {"src_timestamp": "yyyy/MM/dd HH:mm:ss", "src_date": "dd/MM/yyyy"}


def extract_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select adjustments and negative pay lines with a clause that overrides the daily filter."""
    settings = Workspace(spark, data_dir).settings(
        "extract_date=2024-03-22,code=ADJ$1,floor=0",
        dataSet="pay_lines",
        extractFilter="extract_date = '#extract_date#'",
        filterClause="pay_code = '#code#' OR amount < #floor#",
    )
    return extract(spark, build_load(settings))


EXTRACT_FILTER_SQL = "SELECT * FROM pay_lines WHERE pay_code = 'ADJ$1' OR amount < 0"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the employee columns to their target names, swapping two of them."""
    renames = {
        "emp_no": "employee_id",
        "hire_date": "start_date",
        "first_name": "last_name",
        "last_name": "first_name",
    }
    return shape.rename_columns(Workspace(spark, data_dir).table("employees"), renames)


RENAME_COLUMNS_SQL = """
SELECT e.emp_no AS employee_id, e.birth_date, e.first_name AS last_name,
       e.last_name AS first_name, e.gender, e.hire_date AS start_date
FROM employees e
"""


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the string columns of staged hires; invalid values become null instead of failing."""
    types = {
        "EMP_NO": "bigint",
        "salary": "decimal(10,2)",
        "active": "boolean",
        "bonus": "double",
    }
    return shape.cast_columns(Workspace(spark, data_dir).table("hire_staging"), types)


CAST_COLUMNS_SQL = r"""
SELECT row_id, dataset,
       TRY_CAST(regexp_extract(h.emp_no, '^[\s\v]*([+-]?\d+)(\.\d+)?[\s\v]*$', 1) AS BIGINT)
           AS "EMP_NO",
       birth_date, first_name, last_name, gender, hire_date,
       TRY_CAST(regexp_extract(salary, '^[\s\v]*([+-]?\d+(\.\d+)?)[\s\v]*$', 1) AS DECIMAL(10, 2))
           AS salary,
       CASE WHEN regexp_full_match(active, '(?i)[\s\v]*(t|true|y|yes|1)[\s\v]*') THEN true
            WHEN regexp_full_match(active, '(?i)[\s\v]*(f|false|n|no|0)[\s\v]*') THEN false
       END AS active
FROM hire_staging h
"""


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform pay lines to the warehouse table's current schema: columns, order and types."""
    workspace = Workspace(spark, data_dir)
    return shape.conform_to_schema(
        workspace.table("pay_lines"), workspace.table("dw_pay_lines").schema
    )


CONFORM_TO_TARGET_SQL = """
SELECT line_id, extract_date, emp_no, pay_code, work_date::DATE AS work_date, amount, updated_at,
       NULL::VARCHAR AS batch_id
FROM pay_lines
"""


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add audit columns identifying the load run, so feed rows can be traced or rolled back."""
    settings = Workspace(spark, data_dir).settings(
        "system=feed,run_no=42,today=2024-03-29",
        dataSet="keyed_feed",
        extraDWSColumns="batch_id=#system#-run-#run_no#,source_system=#system#,run_date=#today#",
        tgtDataTypeMap="run_date=date",
    )
    return extract(spark, build_load(settings))


AUDIT_COLUMNS_SQL = """
SELECT *, 'feed-run-42' AS batch_id, 'feed' AS source_system, DATE '2024-03-29' AS run_date
FROM keyed_feed
"""


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two hashes to each feed record: one of its key and value, and one of all its columns."""
    feed_df = Workspace(spark, data_dir).table("keyed_feed")
    records_df = feed_df.select("src_timestamp", "src_date", "keycol", "valuecol")
    hashed_df = shape.add_row_hash(records_df, name="full_hash")
    hashed_df = shape.add_row_hash(hashed_df, ["keycol", "valuecol"], "pair_hash")
    return hashed_df.select(*records_df.columns, "pair_hash", "full_hash")


ROW_HASH_SQL = """
SELECT src_timestamp, src_date, keycol, valuecol,
       sha256(parts[3] || parts[4]) AS pair_hash, sha256(array_to_string(parts, '')) AS full_hash
FROM (SELECT *, [coalesce(length(v) || ':' || v, 'N')
                 FOR v IN [src_timestamp, src_date, keycol, valuecol]] AS parts
      FROM keyed_feed)
"""


def parse_source_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's timestamps and dates with the source formats; invalid values become null."""
    return shape.parse_datetime_columns(
        Workspace(spark, data_dir).table("keyed_feed"), FEED_FORMATS
    )


PARSE_SOURCE_FORMATS_SQL = """
SELECT CASE WHEN strftime(moment, '%Y/%m/%d %H:%M:%S') = f.src_timestamp THEN moment END
           AS src_timestamp,
       CASE WHEN strftime(day, '%d/%m/%Y') = f.src_date THEN day::DATE END AS src_date,
       keycol, valuecol, row_hash, extract_date
FROM (SELECT *, try_strptime(src_timestamp, '%Y/%m/%d %H:%M:%S') AS moment,
             try_strptime(src_date, '%d/%m/%Y') AS day
      FROM keyed_feed) f
"""
