"""Data quality reports to run before and after loads. All results are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs.delta_loads import TARGET_HASHES_SQL
from tableferry.jobs.files import TIME_CLOCK_JSON_LAYOUT, JSON_OBJECTS_SQL
from tableferry.jobs.shaping import CAST_COLUMNS_SQL
from tableferry.jobs.workspace import Workspace, union_with_label
from tableferry.quality.arrivals import compute_arrival_lags
from tableferry.quality.differences import (
    classify_changes,
    find_missed_changes,
    reconcile,
)
from tableferry.quality.keys import profile_key_uniqueness, find_orphan_keys
from tableferry.quality.profile import (
    count_cast_losses,
    detect_date_formats,
    profile_json_fields,
    profile_text_columns,
)

CANDIDATE_KEYS = {
    "line": ["line_id"],
    "version": ["line_id", "updated_at"],
    "delivery": ["line_id", "task_id"],
    "business": ["emp_no", "work_date", "pay_code"],
}
# Foreign key relationships as (child table, foreign key, parent table, parent key).
REFERENCES = [
    ("pay_lines", "emp_no", "dw_employees", "emp_no"),
    ("employee_profiles", "manager_no", "dw_employees", "emp_no"),
    ("pay_lines", "dept_no", "departments", "dept_no"),
]


def change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each version in the feed as new, unchanged, reverted or changed."""
    workspace = Workspace(spark, data_dir)
    source_df = workspace.table("keyed_feed")
    target_df = workspace.table("dw_keyed_feed")
    return classify_changes(
        source_df, target_df, ["keycol"], "row_hash", "load_date desc"
    )


CHANGE_CLASSIFICATION_SQL = f"""
WITH latest AS ({TARGET_HASHES_SQL}),
     offered AS (SELECT keycol, row_hash, count(*) AS source_rows FROM keyed_feed GROUP BY ALL)
SELECT s.keycol, s.row_hash,
       CASE WHEN l.row_hash IS NULL THEN 'new'
            WHEN l.row_hash = s.row_hash THEN 'unchanged'
            WHEN EXISTS (FROM dw_keyed_feed t
                         WHERE t.keycol IS NOT DISTINCT FROM s.keycol AND t.row_hash = s.row_hash)
                THEN 'reverted'
            ELSE 'changed' END AS change_type,
       source_rows
FROM offered s LEFT JOIN latest l ON l.keycol IS NOT DISTINCT FROM s.keycol
UNION ALL
SELECT l.*, 'gone', 0 FROM latest l ANTI JOIN offered s ON l.keycol IS NOT DISTINCT FROM s.keycol
"""


def missed_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stale employee values that a delta load keyed only on ``emp_no`` would never update."""
    workspace = Workspace(spark, data_dir)
    return find_missed_changes(
        workspace.table("employees"), workspace.table("dw_employees"), ["emp_no"]
    )


MISSED_CHANGE_REPORT_SQL = " UNION ".join(f"""
    SELECT emp_no, '{column}' AS column_name, s.{column}::VARCHAR AS source_value,
           t.{column}::VARCHAR AS target_value
    FROM employees s JOIN dw_employees t USING (emp_no) WHERE s.{column} IS DISTINCT FROM t.{column}
    """ for column in ["birth_date", "first_name", "last_name", "gender", "hire_date"])


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse's pay lines against the source for each extract date."""
    workspace = Workspace(spark, data_dir)
    return reconcile(
        workspace.table("pay_lines"),
        workspace.table("dw_pay_lines"),
        by="extract_date",
        compared=["line_id", "emp_no", "pay_code", "work_date", "updated_at"],
        amount="amount",
    )


LOAD_RECONCILIATION_SQL = """
WITH s AS (SELECT extract_date, line_id, emp_no, pay_code, work_date::DATE, amount, updated_at
           FROM pay_lines),
     t AS (SELECT extract_date, line_id, emp_no, pay_code, work_date, amount, updated_at
           FROM dw_pay_lines)
SELECT extract_date,
       count(*) FILTER (part = 'source') AS source_rows,
       count(*) FILTER (part = 'target') AS target_rows,
       coalesce(sum(amount) FILTER (part = 'source'), 0)::DECIMAL(22, 2) AS source_amount,
       coalesce(sum(amount) FILTER (part = 'target'), 0)::DECIMAL(22, 2) AS target_amount,
       count(*) FILTER (part = 'missing') AS missing_rows,
       count(*) FILTER (part = 'extra') AS extra_rows,
       missing_rows + extra_rows = 0 AS in_sync
FROM (SELECT 'source' AS part, * FROM s
      UNION ALL SELECT 'target', * FROM t
      UNION ALL SELECT 'missing', * FROM (FROM s EXCEPT ALL FROM t)
      UNION ALL SELECT 'extra', * FROM (FROM t EXCEPT ALL FROM s))
GROUP BY extract_date
"""


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check four candidate pay line keys for duplicates and conflicting amounts."""
    pay_lines_df = Workspace(spark, data_dir).table("pay_lines")
    return profile_key_uniqueness(pay_lines_df, CANDIDATE_KEYS, "amount")


KEY_UNIQUENESS_CHECK_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS candidate, count(*) AS distinct_keys,
           count(*) FILTER (copies > 1) AS repeated_keys,
           count(*) FILTER (amounts > 1) AS conflicting_keys,
           coalesce(max(copies), 0) AS max_rows_per_key,
           coalesce(sum(copies) FILTER ({" IS NULL OR ".join(keys)} IS NULL), 0)::BIGINT
               AS null_key_rows
    FROM (SELECT {", ".join(keys)}, count(*) AS copies, count(DISTINCT [amount]) AS amounts
          FROM pay_lines GROUP BY ALL)
    """ for name, keys in CANDIDATE_KEYS.items())


def orphan_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee, manager and department foreign keys that have no matching parent row."""
    workspace = Workspace(spark, data_dir)
    orphan_keys = {
        f"{child}.{foreign_key}": find_orphan_keys(
            workspace.table(child), foreign_key, workspace.table(parent), parent_key
        )
        for child, foreign_key, parent, parent_key in REFERENCES
    }
    return union_with_label("child_column", orphan_keys)


ORPHAN_KEY_CHECK_SQL = " UNION ALL ".join(f"""
    SELECT '{child}.{foreign_key}' AS child_column, c.{foreign_key}::VARCHAR AS missing_key,
           count(*) AS child_rows
    FROM {child} c ANTI JOIN {parent} p ON c.{foreign_key} = p.{parent_key}
    WHERE c.{foreign_key} IS NOT NULL GROUP BY c.{foreign_key}
    """ for child, foreign_key, parent, parent_key in REFERENCES)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile source string columns to help choose target column lengths and nullability."""
    workspace = Workspace(spark, data_dir)
    source_tables = ["pay_lines", "keyed_feed", "hire_staging"]
    return union_with_label(
        "table_name",
        {t: profile_text_columns(workspace.table(t)) for t in source_tables},
    )


SOURCE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(*) FILTER ({column} = '') AS empty_count,
           count(DISTINCT {column}) AS distinct_count, max(length({column}))::INTEGER AS max_chars,
           max(strlen({column}))::INTEGER AS max_bytes
    FROM {table}
    """
    for table, columns in {
        "pay_lines": "dept_no pay_code note task_id",
        "keyed_feed": "src_timestamp src_date keycol valuecol row_hash",
        "hire_staging": (
            "dataset emp_no birth_date first_name last_name gender hire_date salary active"
        ),
    }.items()
    for column in columns.split()
)


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged hire values that casting would set to null or round, per source dataset."""
    hires_df = Workspace(spark, data_dir).table("hire_staging")
    target_types = {"emp_no": "bigint", "salary": "decimal(10,2)", "active": "boolean"}
    return count_cast_losses(hires_df, target_types, by=["dataset"])


CAST_LOSS_REPORT_SQL = f"""
SELECT dataset, column_name,
       count(*) FILTER (raw IS NULL) AS null_rows,
       count(*) FILTER (raw IS NOT NULL AND same IS NULL) AS lost_rows,
       count(*) FILTER (NOT same) AS altered_rows,
       count(*) FILTER (same) AS intact_rows
FROM (SELECT h.dataset, unnest(['emp_no', 'salary', 'active']) AS column_name,
             unnest([h.emp_no, h.salary, h.active]) AS raw,
             unnest([c.emp_no = TRY_CAST(h.emp_no AS DECIMAL(38, 18)),
                     c.salary = TRY_CAST(h.salary AS DECIMAL(38, 18)),
                     c.active = c.active]) AS same
      FROM hire_staging h JOIN ({CAST_COLUMNS_SQL}) c USING (row_id))
GROUP BY ALL
"""


def detect_source_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the date formats used by each source dataset in the hire staging table."""
    hires_df = Workspace(spark, data_dir).table("hire_staging")
    return detect_date_formats(hires_df, ["birth_date", "hire_date"], by=["dataset"])


DETECT_SOURCE_FORMATS_SQL = r"""
WITH readings AS (
    SELECT *, [if(d SIMILAR TO '\d{4}-\d\d-\d\d', try_strptime(d, '%Y-%m-%d'), NULL),
               if(d SIMILAR TO '\d\d/\d\d/\d{4}', try_strptime(d, '%d/%m/%Y'), NULL),
               if(d SIMILAR TO '\d\d/\d\d/\d{4}', try_strptime(d, '%m/%d/%Y'), NULL),
               if(d SIMILAR TO '\d{4}/\d\d/\d\d', try_strptime(d, '%Y/%m/%d'), NULL)] AS days
    FROM (SELECT dataset, unnest(['birth_date', 'hire_date']) AS column_name,
                 unnest([birth_date, hire_date]) AS d
          FROM hire_staging)
), tallies AS (
    SELECT dataset, column_name, count(d) AS filled_rows,
           [count(days[1]), count(days[2]), count(days[3]), count(days[4])] AS fits,
           count(*) FILTER (len(list_distinct(days)) > 1) AS ambiguous_rows
    FROM readings GROUP BY ALL
)
SELECT dataset, column_name,
       if(list_max(fits) > 0,
          ['yyyy-MM-dd', 'dd/MM/yyyy', 'MM/dd/yyyy', 'yyyy/MM/dd']
              [list_position(fits, list_max(fits))],
          NULL) AS best_pattern,
       filled_rows, list_max(fits) AS fitting_rows, ambiguous_rows
FROM tallies
"""


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of pay line updates to help size the watermark lookback window."""
    pay_lines_df = Workspace(spark, data_dir).table("pay_lines")
    return compute_arrival_lags(pay_lines_df, ["line_id"], "updated_at", "extract_date")


LATE_ROWS_REPORT_SQL = """
SELECT lag_days, count(*) AS version_count,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS covered_share
FROM (SELECT (min(extract_date) - updated_at::DATE)::INTEGER AS lag_days
      FROM pay_lines WHERE updated_at IS NOT NULL GROUP BY line_id, updated_at)
GROUP BY lag_days
"""


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in the time clock JSON, and which the load would drop."""
    return profile_json_fields(
        Workspace(spark, data_dir).table("json_lines"), TIME_CLOCK_JSON_LAYOUT.fields
    )


JSON_SCHEMA_DRIFT_SQL = f"""
SELECT dataset, field.key AS field_name,
       CASE WHEN field.type IN ('BIGINT', 'UBIGINT') THEN 'integer'
            WHEN field.type = 'DOUBLE' THEN 'number'
            WHEN field.type = 'VARCHAR' THEN 'string'
            ELSE lower(field.type) END AS json_type,
       count(*) AS line_count, min(file_name) AS first_file,
       field.key IN ('emp_no', 'work_date', 'pay_code', 'work_hours', 'device') AS declared
FROM ({JSON_OBJECTS_SQL}) objects, json_each(objects.record) field
GROUP BY ALL
"""
