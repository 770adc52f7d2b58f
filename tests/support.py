"""Test helpers for inspecting results, query plans and task metrics."""

import contextlib
import io
import uuid
from collections import Counter
from pathlib import Path

import duckdb
from pyspark import TaskContext

from tableferry.scratch import Scratch


def collect_multiset(df):
    """Collect a DataFrame into a Counter of row tuples, or of scalars if it has one column."""
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in df.collect())


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_peak_task_memory(spark, action):
    """Run ``action`` and return the highest peak execution memory of any task, in bytes.

    Execution memory covers sorts and hash tables.
    """
    return max(
        metrics.peakExecutionMemory()
        for metrics in _collect_task_metrics(spark, action)
    )


def rows_read(spark, action):
    """Run ``action`` and return the total number of input rows read by its scans."""
    return sum(
        metrics.inputMetrics().recordsRead()
        for metrics in _collect_task_metrics(spark, action)
    )


def _collect_task_metrics(spark, action):
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
            tasks = jvm_sc.statusStore().taskList(stage_id, 0, 2**31 - 1)
            metrics = (
                tasks.apply(index).taskMetrics() for index in range(tasks.size())
            )
            yield from (option.get() for option in metrics if option.isDefined())


class RecordingScratch(Scratch):
    """Scratch storage that records each intermediate DataFrame's physical plan in ``plans``."""

    plans = ""

    def store(self, df, counting="true"):
        self.plans += get_physical_plan(df)
        return super().store(df, counting)


def list_data_files(target):
    """Return the relative paths of a target's data files, excluding hidden and metadata paths."""
    root = Path(target.path)
    files = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return {
        str(file) for file in files if not any(part[0] in "._" for part in file.parts)
    }


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def connect_duckdb(folder):
    """Open a DuckDB connection with a view named after each Parquet file in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(result, sql, folder):
    """Assert that an Arrow table has the SQL result's schema and rows, including duplicates."""
    connection = connect_duckdb(folder)
    connection.register("result", result)
    connection.execute(f"CREATE TABLE expected AS {sql}")

    def fetch_all(query):
        return connection.execute(query).fetchall()

    schema_query = "SELECT column_name, column_type FROM (DESCRIBE {})"
    assert fetch_all(schema_query.format("result")) == fetch_all(
        schema_query.format("expected")
    )
    unexpected = fetch_all("FROM result EXCEPT ALL FROM expected")
    missing = fetch_all("FROM expected EXCEPT ALL FROM result")
    assert not (
        unexpected or missing
    ), f"unexpected {unexpected!s:.600}, missing {missing!s:.600}"
