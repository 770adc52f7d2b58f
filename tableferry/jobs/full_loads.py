"""Full loads that write every selected row from tables, SQL files and table functions."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import TargetExists
from tableferry.jobs.workspace import Workspace, get_conf_path
from tableferry.operators.columns import flatten
from tableferry.operators.joins import SALTS_PER_PARTITION
from tableferry.operators.sizing import get_shuffle_partitions
from tableferry.plans.launch import launch, run_settings, build_source
from tableferry.plans.load import Load, Mode, run_load
from tableferry.session import run_concurrently


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and append all pay lines twice. The default write mode does not deduplicate."""
    workspace = Workspace(spark, data_dir)
    settings = workspace.settings(
        dataSet="pay_lines", tgtDataTypeMap="work_date=date,amount=decimal(18,4)"
    )
    run_settings(spark, settings)
    run_settings(spark, settings)
    return workspace.target("pay_lines").read(spark)


APPEND_LOAD_SQL = """
SELECT * REPLACE (work_date::DATE AS work_date, amount::DECIMAL(18, 4) AS amount)
FROM (SELECT * FROM pay_lines UNION ALL SELECT * FROM pay_lines)
"""


def launch_configured_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch a load from its properties file, as a scheduler would, overriding its start date."""
    workspace = Workspace(spark, data_dir)
    variables = (
        f"input_dir={data_dir},warehouse_dir={workspace.folder},from_date=2024-03-01"
    )
    launch(spark, get_conf_path("large_payments.properties"), variables)
    return workspace.target("large_payments").read(spark)


LAUNCH_CONFIGURED_LOAD_SQL = """
SELECT *, 'payroll-2024-03-01' AS batch_id
FROM pay_lines WHERE extract_date >= DATE '2024-03-01' AND amount >= 100
"""


def settings_template_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two pay line tables with different schemas into one target via a settings template."""
    workspace = Workspace(spark, data_dir)
    workspace.register("pay_lines", "dw_pay_lines")
    target = workspace.target("all_pay_lines").create(
        spark,
        "line_id bigint, employee_id bigint, pay_code string, work_date date, amount decimal(12,2),"
        " updated_at timestamp_ntz, extract_date date, run_id string, origin string",
    )
    for table, run_column in [("pay_lines", "task_id"), ("dw_pay_lines", "batch_id")]:
        variables = {
            "table": table,
            "run_column": run_column,
            "warehouse_dir": workspace.folder,
        }
        launch(spark, get_conf_path("any_pay_table.properties"), variables)
    return target.read(spark)


SETTINGS_TEMPLATE_LOAD_SQL = """
SELECT line_id, emp_no AS employee_id, pay_code, work_date::DATE AS work_date, amount, updated_at,
       extract_date, task_id AS run_id, 'pay_lines' AS origin
FROM pay_lines
UNION ALL
SELECT line_id, emp_no, pay_code, work_date, amount, updated_at, extract_date, batch_id,
       'dw_pay_lines'
FROM dw_pay_lines
"""


def sql_query_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one month's pay by day, division and pay code using a parameterised SQL file."""
    workspace = Workspace(spark, data_dir)
    workspace.register("pay_lines", "departments")
    settings = workspace.settings(
        readerFormat="catalog",
        sqlFile=get_conf_path("pay_by_division.sql"),
        from_date="2024-03-01",
        to_date="2024-03-31",
    )
    return build_source(settings).read(spark)


SQL_QUERY_SCAN_SQL = """
SELECT extract_date, division, pay_code, count(*) AS line_rows,
       sum(amount)::DECIMAL(22, 2) AS total_amount
FROM pay_lines LEFT JOIN departments USING (dept_no)
WHERE extract_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
GROUP BY ALL
"""


def sql_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the result of a SQL file, which takes precedence over the table function and table."""
    workspace = Workspace(spark, data_dir)
    workspace.register("employees")
    settings = workspace.settings(
        readerFormat="catalog",
        sqlFile=get_conf_path("employees_from.sql"),
        min_emp_no=15000,
        sourceTableFunction="staff_of_department('d001')",
        sourceTable="employees",
        hashedKeyColumns="emp_no,birth_date",
        targetTable="staff",
    )
    run_settings(spark, settings)
    return workspace.target("staff").read(spark)


SQL_FILE_LOAD_SQL = "SELECT * FROM employees WHERE emp_no >= 15000"


def joined_sql_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pay lines to their lookup tables in a SQL file and append the result.

    The load renames and casts columns, adds a batch ID and drops columns not in the target schema.
    """
    workspace = Workspace(spark, data_dir)
    workspace.register("pay_lines", "employees", "departments")
    target = workspace.target("wide_pay").create(
        spark,
        "line_id bigint, employee_id bigint, last_name string, hire_date date, dept_name string,"
        " work_date date, pay_code string, gross_amount decimal(12,2), extract_date date,"
        " batch_id string",
    )
    settings = workspace.settings(
        "run_no=7",
        readerFormat="catalog",
        sqlFile=get_conf_path("pay_lines_with_names.sql"),
        salts=SALTS_PER_PARTITION * get_shuffle_partitions(spark),
        srcToTgtColMap="emp_no=employee_id,amount=gross_amount",
        extraDWSColumns="batch_id=wide-#run_no#",
        tgtDataTypeMap="work_date=date",
        inferTargetSchema=True,
        targetTable="wide_pay",
    )
    run_settings(spark, settings)
    return target.read(spark)


JOINED_SQL_LOAD_SQL = """
SELECT line_id, p.emp_no AS employee_id, last_name, hire_date, dept_name,
       work_date::DATE AS work_date, pay_code, amount AS gross_amount, extract_date,
       'wide-7' AS batch_id
FROM pay_lines p LEFT JOIN employees USING (emp_no) LEFT JOIN departments USING (dept_no)
"""


def table_function_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pay lines from a table function, passing the date range as runtime variables."""
    workspace = Workspace(spark, data_dir)
    workspace.register("pay_lines")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION pay_lines_between(first_day DATE, last_day DATE)"
        " RETURNS TABLE RETURN SELECT * FROM pay_lines"
        " WHERE extract_date >= first_day AND extract_date <= last_day"
    )
    settings = workspace.settings(
        "from_date=2024-03-05,to_date=2024-03-21",
        readerFormat="catalog",
        sourceTableFunction="pay_lines_between(DATE '#from_date#', DATE '#to_date#')",
    )
    return build_source(settings).read(spark)


TABLE_FUNCTION_SCAN_SQL = """
SELECT * FROM pay_lines WHERE extract_date BETWEEN DATE '2024-03-05' AND DATE '2024-03-21'
"""


def table_function_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all pay lines extracted after a given task ID, using a table function as the source."""
    workspace = Workspace(spark, data_dir)
    workspace.register("pay_lines")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION pay_lines_after(last_task STRING)"
        " RETURNS TABLE RETURN SELECT * FROM pay_lines WHERE task_id > last_task"
    )
    settings = workspace.settings(
        "last_task=T20240321-3",
        readerFormat="catalog",
        sourceTableFunction="pay_lines_after('#last_task#')",
        sourceTable="pay_lines",
        targetTable="recent_pay",
    )
    run_settings(spark, settings)
    return workspace.target("recent_pay").read(spark)


TABLE_FUNCTION_LOAD_SQL = "SELECT * FROM pay_lines WHERE task_id > 'T20240321-3'"


def nested_to_relational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested profiles and load them into a table with one row per assignment."""
    workspace = Workspace(spark, data_dir)
    target = workspace.target("assignments").create(
        spark,
        "emp_no bigint, export_date date, manager_no bigint, street string, city string,"
        " postcode string, assignment_no int, dept_no string, share_pct int",
    )
    flattened_df = flatten(
        workspace.table("employee_profiles"), "assignments", "assignment_no"
    )
    run_load(spark, Load(flattened_df, target, trim_to_target=True))
    return target.read(spark)


NESTED_TO_RELATIONAL_LOAD_SQL = """
SELECT emp_no, export_date, manager_no, address.street, address.city, address.postcode,
       place::INTEGER AS assignment_no, assignments[place].dept_no AS dept_no,
       assignments[place].share_pct AS share_pct
FROM (SELECT *, unnest(if(len(assignments) > 0, range(1, len(assignments) + 1), [NULL])) AS place
      FROM employee_profiles)
"""


def save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each standard save mode's outcome when writing employees to existing and new tables."""
    workspace = Workspace(spark, data_dir)
    source_df = workspace.table("employees")
    existing_df = workspace.table("dw_employees")

    def run_case(case: tuple[Mode, bool]) -> DataFrame:
        mode, target_existed = case
        target = workspace.target(
            f"{mode}_{'existing' if target_existed else 'missing'}"
        )
        if target_existed:
            target.append(existing_df)
        try:
            run_load(spark, Load(source_df, target, mode))
            outcome = "ok"
        except TargetExists:
            outcome = "error"
        return target.read(spark).select(
            F.lit(mode.value).alias("write_mode"),
            F.lit(target_existed).alias("target_existed"),
            F.lit(outcome).alias("outcome"),
            F.count("*").alias("target_rows"),
            F.count_distinct("emp_no").alias("distinct_keys"),
        )

    modes = [Mode.APPEND, Mode.OVERWRITE, Mode.IGNORE, Mode.ERROR_IF_EXISTS]
    cases = list(product(modes, [True, False]))
    return reduce(
        DataFrame.unionByName, run_concurrently(spark, run_case, cases, len(cases))
    )


SAVE_MODES_SQL = """
WITH fresh AS (SELECT count(*) AS target_rows, count(DISTINCT emp_no) AS distinct_keys
               FROM employees),
     kept AS (SELECT count(*), count(DISTINCT emp_no) FROM dw_employees),
     joint AS (SELECT count(*), count(DISTINCT emp_no)
               FROM (SELECT emp_no FROM employees UNION ALL SELECT emp_no FROM dw_employees))
SELECT unnest(['append', 'overwrite', 'ignore', 'errorifexists']) AS write_mode,
       false AS target_existed, 'ok' AS outcome, * FROM fresh
UNION ALL SELECT 'append', true, 'ok', * FROM joint
UNION ALL SELECT 'overwrite', true, 'ok', * FROM fresh
UNION ALL SELECT 'ignore', true, 'ok', * FROM kept
UNION ALL SELECT 'errorifexists', true, 'error', * FROM kept
"""
