"""Tests that compare each built-in job with its reference SQL query."""

import inspect
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tableferry.jobs.__main__ import all_jobs, main
from tableferry.jobs.datasets import fault_isolated_load
from tableferry.jobs.full_loads import joined_sql_load
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, collect_multiset, connect_duckdb

MAX_CONCURRENT_JOBS = 6
# On the edge-case tables, force the plans for large inputs and use a time zone with DST.
EDGE_CASE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}
JOBS = {
    name: (job, sql)
    for name, job in all_jobs().items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def runs(request, spark, tmp_path_factory):
    """Yield the input directory and a future per selected job. Jobs run concurrently for speed."""
    session = spark.newSession()
    if request.param == "sample":
        input_dir = request.getfixturevalue("data_dir") / "sf0.001"
    elif request.param == "odd":
        input_dir = request.getfixturevalue("odd_dir")
        for name, value in EDGE_CASE_SETTINGS.items():
            session.conf.set(name, value)
    else:
        input_dir = write_edge_case_tables(
            spark, tmp_path_factory.mktemp("empty"), empty=True
        )

    def run_job(name):
        return JOBS[name][0](session, str(input_dir)).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    selected_jobs = [case["name"] for case in cases if case["runs"] == request.param]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield input_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(runs, name):
    input_dir, futures = runs
    assert_matches_sql(futures[name].result(), JOBS[name][1], input_dir)


def test_failed_datasets_do_not_block_other_loads(spark, odd_dir):
    report = fault_isolated_load(spark, str(odd_dir)).collect()

    conn = connect_duckdb(odd_dir)
    expected_loaded = [
        (
            name,
            "loaded",
            conn.execute(f"SELECT count(emp_no) FROM {name}").fetchall()[0][0],
            None,
        )
        for name in ["employees", "pay_lines", "hire_staging"]
    ]
    assert [tuple(row) for row in report[:3]] == expected_loaded
    expected_failed = [("contractors", "failed", 0), ("departments", "failed", 0)]
    assert [row[:3] for row in report[3:]] == expected_failed
    assert "contractors" in report[3].error and "emp_no" in report[4].error


def test_cli_lists_jobs_with_descriptions(capsys):
    main([])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(JOBS) < set(descriptions)
    assert descriptions["delta_rows"].startswith("Preview a delta load")


def test_joined_sql_load_distributes_hot_key_across_tasks(
    spark, data_dir, conf, tmp_path
):
    for name in "employees", "departments":
        shutil.copy(data_dir / "sf0.001" / f"{name}.parquet", tmp_path)
    lines_df = spark.read.parquet(str(data_dir / "sf0.01" / "pay_lines.parquet"))
    lines_df = lines_df.withColumn(
        "emp_no", F.expr("if(hash(line_id) % 2 = 0, 10001, emp_no)")
    )
    lines_df.repartition(32).write.parquet(str(tmp_path / "pay_lines.parquet"))
    conf("spark.sql.files.minPartitionNum", "32")
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.enabled", "false")

    loaded_df = joined_sql_load(spark, str(tmp_path))
    assert collect_multiset(loaded_df["line_id", "employee_id"]) == collect_multiset(
        lines_df["line_id", "emp_no"]
    )
    hot_key_df = loaded_df.filter("employee_id = 10001")
    rows_per_file = collect_multiset(hot_key_df.select(F.input_file_name()))
    assert max(rows_per_file.values()) < rows_per_file.total() / 3
    assert hot_key_df.filter("last_name IS NULL").isEmpty()
