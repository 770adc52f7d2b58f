"""Jobs that validate rows against a target table's constraints before loading them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tableferry.functions.casting import lenient_cast
from tableferry.functions.dates import parse_datetime
from tableferry.jobs.workspace import Workspace, union_with_label
from tableferry.operators.delta import Delta
from tableferry.operators.validation import OUTCOME_COLUMN, Constraints
from tableferry.operators.versions import latest_per_key
from tableferry.plans.load import Load, Mode, run_load
from tableferry.plans.screening import load_parents_first, load_valid_rows
from tableferry.plans.waiting import PendingRowBuffer

EMPLOYEE_CONSTRAINTS = Constraints(
    keys=["emp_no"],
    required=["birth_date", "first_name", "last_name", "gender", "hire_date"],
    max_lengths={"first_name": 14, "last_name": 16, "gender": 1},
)
USUAL_DATE_PATTERN = "dd/MM/yyyy"
SENDER_DATE_PATTERNS = {"west": "MM/dd/yyyy", "agency": "yyyy-MM-dd"}


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid staged hires into employees, quarantine the rest, and return per-row outcomes."""
    workspace = Workspace(spark, data_dir)
    # Reject keys with a trailing decimal point, since they may have been truncated.
    emp_no = F.when(~F.col("emp_no").rlike(r"\.\s*\z"), F.col("emp_no"))
    conversions = {
        "emp_no": lenient_cast(emp_no, StringType(), LongType()),
        "birth_date": _parse_date_by_sender("birth_date"),
        "hire_date": _parse_date_by_sender("hire_date"),
    }
    outcomes_df = load_valid_rows(
        workspace.table("hire_staging"),
        conversions,
        EMPLOYEE_CONSTRAINTS,
        arrival="row_id",
        target=workspace.copy_of("employees"),
        quarantine=workspace.target("quarantine"),
        verdicts_uri=workspace.path("verdicts"),
    )
    return outcomes_df.select("row_id", *conversions, OUTCOME_COLUMN)


def _parse_date_by_sender(col_name: str) -> Column:
    parsed_date = parse_datetime(F.col(col_name), USUAL_DATE_PATTERN)
    for sender, pattern in SENDER_DATE_PATTERNS.items():
        sender_date = parse_datetime(F.col(col_name), pattern)
        parsed_date = F.when(F.col("dataset") == sender, sender_date).otherwise(
            parsed_date
        )
    return parsed_date


VALIDATED_LOAD_SQL = r"""
WITH converted AS (
    SELECT row_id, first_name, last_name, gender,
           TRY_CAST(regexp_extract(h.emp_no, '^[\s\v]*([+-]?\d+)(\.\d+)?[\s\v]*$', 1) AS BIGINT)
               AS emp_no,
           [CASE dataset
                WHEN 'west'
                    THEN if(d SIMILAR TO '\d\d/\d\d/\d{4}', try_strptime(d, '%m/%d/%Y'), NULL)
                WHEN 'agency'
                    THEN if(d SIMILAR TO '\d{4}-\d\d-\d\d', try_strptime(d, '%Y-%m-%d'), NULL)
                ELSE if(d SIMILAR TO '\d\d/\d\d/\d{4}', try_strptime(d, '%d/%m/%Y'), NULL)
            END::DATE FOR d IN [birth_date, hire_date]] AS days
    FROM hire_staging h
), checked AS (
    SELECT row_id, emp_no, days[1] AS birth_date, days[2] AS hire_date,
           CASE WHEN emp_no IS NULL THEN 'bad_key'
                WHEN days[1] IS NULL OR days[2] IS NULL THEN 'bad_date'
                WHEN first_name IS NULL OR last_name IS NULL OR gender IS NULL THEN 'missing_text'
                WHEN length(first_name) > 14 OR length(last_name) > 16 OR length(gender) > 1
                    THEN 'too_long'
                WHEN emp_no IN (SELECT emp_no FROM employees) THEN 'known_key' END AS fault
    FROM converted
)
SELECT * EXCLUDE (fault),
       coalesce(fault, if(row_id = min(row_id) OVER (PARTITION BY emp_no, fault),
                          'loaded', 'repeated_key')) AS outcome
FROM checked
"""


def parent_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest profiles by hierarchy level, managers first; hold back unresolved rows."""
    workspace = Workspace(spark, data_dir)
    latest_df = latest_per_key(
        workspace.table("employee_profiles"), ["emp_no"], "export_date desc"
    )
    loaded = workspace.target("waves", partition_by=["wave"])
    held = workspace.target("held")
    load_parents_first(latest_df, "emp_no", "manager_no", loaded, held)
    by_status = {
        "loaded": loaded.read(spark),
        "held": held.read(spark).withColumn("wave", F.lit(None).cast("int")),
    }
    return union_with_label("status", by_status).select(
        "emp_no", "manager_no", "wave", "status"
    )


PARENT_FIRST_LOAD_SQL = """
WITH RECURSIVE people AS (
    SELECT emp_no, manager_no FROM employee_profiles
    QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY export_date DESC) = 1
), placed AS (
    SELECT emp_no, 0 AS wave FROM people WHERE manager_no IS NULL
    UNION ALL
    SELECT p.emp_no, m.wave + 1 FROM people p JOIN placed m ON p.manager_no = m.emp_no
)
SELECT emp_no, manager_no, wave, if(wave IS NULL, 'held', 'loaded') AS status
FROM people LEFT JOIN placed USING (emp_no)
"""


def waiting_rows_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer pay lines for unknown employees and release them once the employee is loaded."""
    workspace = Workspace(spark, data_dir)
    lines_df = workspace.table("pay_lines")
    employees = workspace.copy_of("dw_employees")
    target = workspace.target("pay").create(
        spark, f"{lines_df.schema.toDDL()}, status string"
    )
    pending = replace(workspace.target("waiting_pay"), keep_replaced=False)
    buffer = PendingRowBuffer(target, pending, parents=employees, keys=["emp_no"])
    buffer.load(lines_df, {"status": "loaded"})

    load = Load(
        workspace.source("employees"), employees, Mode.DELTA, delta=Delta(["emp_no"])
    )
    for _ in range(2):
        run_load(spark, load)
        buffer.release(spark, {"status": "released"})
    pending_df = pending.read(spark).select(
        *lines_df.columns, F.lit("waiting").alias("status")
    )
    return target.read(spark).union(pending_df)


WAITING_ROWS_LOAD_SQL = """
SELECT *, CASE WHEN emp_no IS NULL OR emp_no IN (SELECT emp_no FROM dw_employees) THEN 'loaded'
               WHEN emp_no IN (SELECT emp_no FROM employees) THEN 'released'
               ELSE 'waiting' END AS status
FROM pay_lines
"""
