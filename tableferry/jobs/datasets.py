"""Jobs that load multiple datasets."""

from __future__ import annotations

from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.names import column
from tableferry.jobs.workspace import Workspace, union_with_label
from tableferry.plans.job import IncompleteJob
from tableferry.plans.launch import run_settings
from tableferry.session import run_concurrently, create_local_dataframe
from tableferry.storage import FileSystem

SALES_TABLES = [
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
]
# Key columns used to compare each source with its warehouse table, dw_<source>.
DELTA_KEYS = {
    "employees": ["emp_no"],
    "pay_lines": ["line_id", "updated_at"],
    "keyed_feed": ["keycol", "row_hash"],
}


def multi_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales tables, four at a time, and return row and null counts for each target."""
    workspace = Workspace(spark, data_dir)
    run_settings(
        spark,
        workspace.settings(
            sourceDataSetList=",".join(SALES_TABLES), extractionParallelism=4
        ),
    )
    counts = {
        name: _count_nulls(workspace.target(name).read(spark)) for name in SALES_TABLES
    }
    return union_with_label("dataset", counts)


def _count_nulls(df: DataFrame) -> DataFrame:
    null_counts = [F.count_if(column(name).isNull()).alias(name) for name in df.columns]
    counts_df = df.agg(F.count("*").alias("row_count"), *null_counts)
    unpivoted_df = counts_df.unpivot("row_count", None, "column_name", "null_count")
    return unpivoted_df.select("column_name", "row_count", "null_count")


MULTI_DATASET_LOAD_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, column_name, row_count, row_count - filled AS null_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {name})
          ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)
    """ for name in SALES_TABLES)


def multi_dataset_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta-load three warehouse tables in parallel, twice, and report the rows added per run."""
    workspace = Workspace(spark, data_dir)
    targets = run_concurrently(
        spark, workspace.copy_of, [f"dw_{name}" for name in DELTA_KEYS], 3
    )
    settings = workspace.settings(
        sourceDataSetList=",".join(DELTA_KEYS),
        extractionParallelism=3,
        countSourceRows=True,
        writeMode="delta",
        inferTargetSchema=True,
        targetTable="dw_#dataSet#",
        **{
            f"{name}.hashedKeyColumns": ",".join(keys)
            for name, keys in DELTA_KEYS.items()
        },
        **{"keyed_feed.srcToTgtColMap": "extract_date=load_date"},
    )
    report = []
    for run_no in (1, 2):
        outcomes = run_settings(spark, settings).outcomes
        row_counts = run_concurrently(
            spark, lambda target: target.read(spark).count(), targets, 3
        )
        for outcome, count in zip(outcomes, row_counts):
            report.append(
                (
                    run_no,
                    outcome.dataset,
                    outcome.rows_read,
                    outcome.rows_written,
                    count,
                )
            )
    return create_local_dataframe(
        spark,
        report,
        "run_no int, dataset string, rows_read bigint, rows_added bigint, target_rows bigint",
    )


MULTI_DATASET_DELTA_LOAD_SQL = " UNION ALL ".join(f"""
    SELECT unnest([1, 2]) AS run_no, '{name}' AS dataset,
           (SELECT count(*) FROM {name}) AS rows_read, unnest([count(*), 0]) AS rows_added,
           count(*) + (SELECT count(*) FROM dw_{name}) AS target_rows
    FROM {name} s ANTI JOIN dw_{name} t
        ON {" AND ".join(f"s.{key} IS NOT DISTINCT FROM t.{key}" for key in keys)}
    """ for name, keys in DELTA_KEYS.items())


def union_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta-load each sender's hires into one table, keeping the first sender's rows per key."""
    workspace = Workspace(spark, data_dir)
    hires_df = workspace.table("hire_staging")
    write_partitioned_by_sender(hires_df, workspace.path("landing"))
    target = workspace.target("hires").create(spark, hires_df.schema)
    settings = workspace.settings(
        dataSourceURI=workspace.path("landing"),
        sourceDataSetList=",".join(
            list_sender_folders(spark, workspace.path("landing"))
        ),
        sourceColumns=hires_df.schema.toDDL(),
        writeMode="delta",
        hashedKeyColumns="emp_no",
        targetTable="hires",
    )
    if settings.names("sourceDataSetList"):
        run_settings(spark, settings)
    return target.read(spark)


def write_partitioned_by_sender(hires_df: DataFrame, base_uri: str) -> None:
    """Write hires partitioned by sender (the ``dataset`` column) in a single pass."""
    # URL-encode sender names, since entries in a dataset list cannot contain commas or spaces.
    sender_df = hires_df.withColumn(
        "sender", F.concat(F.lit("from_"), F.url_encode("dataset"))
    )
    sender_df.write.partitionBy("sender").parquet(base_uri, mode="append")


def list_sender_folders(spark: SparkSession, base_uri: str) -> list[str]:
    """List the partition folders under ``base_uri``, sorted by decoded sender name."""
    folders = FileSystem(spark, base_uri).visible_names(base_uri)
    return sorted(folders, key=lambda folder: unquote_plus(unquote(folder)))


UNION_DELTA_LOAD_SQL = """
SELECT * FROM hire_staging QUALIFY dataset = min(dataset) OVER (PARTITION BY emp_no)
"""


def fault_isolated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load where one dataset is missing and another has a filter error; return the report."""
    settings = Workspace(spark, data_dir).settings(
        sourceDataSetList="employees,contractors,departments,pay_lines,hire_staging",
        extractFilter="emp_no IS NOT NULL",
        extractionParallelism=4,
    )
    try:
        report = run_settings(spark, settings)
    except IncompleteJob as error:
        report = error.report
    return report.to_frame(spark).drop("rows_read")
