"""End-to-end tests for loads configured by properties files, including JDBC loads and the CLI."""

import os
import subprocess
import sys
from contextlib import nullcontext
from pathlib import Path

import pytest

import tableferry
from tableferry import DatabaseTarget, IncompleteJob, SettingsError, launch
from tableferry import __main__ as command_line
from tableferry.operators.columns import add_row_hash
from tests.support import collect_multiset

EMPLOYEE_COLUMNS_DDL = """
    emp_no INT NOT NULL PRIMARY KEY, birth_date DATE NOT NULL, full_name VARCHAR(30) NOT NULL
"""


@pytest.fixture
def write_file(tmp_path):
    def write(name, *lines):
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
        return str(tmp_path / name)

    return write


@pytest.fixture
def within_database(database):
    """Return properties file lines for a load from the database into its ``staff_copy`` table."""
    return [
        "readerFormat=rdbms",
        f"readerOptions=url={database.url}",
        f"sourceDatabase={database.schema}",
        "writerFormat=rdbms",
        f"writerOptions=url={database.url}",
        f"targetDatabase={database.schema}",
        "targetTable=staff_copy",
    ]


@pytest.fixture
def staff(spark, database):
    """Seed ``staff`` with employees 10001 to 19999 and create an empty ``staff_copy``."""
    for table in ("staff", "staff_copy"):
        database.execute(
            spark, f"CREATE TABLE {database.qualify(table)} ({EMPLOYEE_COLUMNS_DDL})"
        )
    staff_df = spark.range(10001, 20000).selectExpr(
        "int(id) emp_no",
        "date_from_unix_date(int(id % 5000)) birth_date",
        "hex(id) full_name",
    )
    DatabaseTarget(database, "staff").append(staff_df)
    return staff_df


@pytest.fixture
def copied(spark, database):
    return lambda: collect_multiset(DatabaseTarget(database, "staff_copy").read(spark))


def test_delta_load_with_precomputed_hash_is_idempotent(
    spark, database, within_database, write_file, copied
):
    source_df = add_row_hash(
        spark.range(500).selectExpr("hex(id) AS keycol", "bin(id) AS valuecol")
    )
    DatabaseTarget(database, "records").append(source_df)
    settings = ["sourceTable=records", "writeMode=delta", "hashedKeyColumns=keycol"]
    config_path = write_file("job.properties", *within_database, *settings)
    assert [launch(spark, config_path).outcomes[0].rows_written for _ in range(2)] == [
        500,
        0,
    ]
    assert copied() == collect_multiset(source_df)


def test_run_variable_is_substituted_in_filter(
    spark, staff, within_database, write_file, copied
):
    settings = [
        "sourceTable=staff",
        "extractFilter=emp_no > #bound#",
        "writeMode=delta",
    ]
    config_path = write_file(
        "job.properties", *within_database, *settings, "hashedKeyColumns=emp_no"
    )
    assert launch(spark, config_path, "bound=18000").outcomes[0].rows_written == 1999
    assert copied() == collect_multiset(staff.filter("emp_no > 18000"))


def test_rows_are_reloaded_after_target_key_changes(
    spark, database, staff, within_database, write_file, copied
):
    sql_path = write_file(
        "q.sql", "SELECT * FROM {{ sourceDatabase }}.staff WHERE emp_no >= {{low}};"
    )
    settings = [
        f"sqlFile={sql_path}",
        "low=15000",
        "hashedKeyColumns=emp_no,birth_date",
    ]
    config_path = write_file("job.properties", *within_database, *settings)
    assert launch(spark, config_path).outcomes[0].rows_written == 5000

    table = database.qualify("staff_copy")
    database.execute(spark, f"UPDATE {table} SET emp_no = -emp_no WHERE emp_no > 19997")
    assert launch(spark, config_path, "writeMode=delta").outcomes[0].rows_written == 2
    updated_df = staff.filter("emp_no > 19997").withColumn("emp_no", -staff.emp_no)
    assert copied() == collect_multiset(
        staff.filter("emp_no >= 15000").union(updated_df)
    )


def test_parses_java_properties_and_applies_overlays(spark, write_file, target):
    csv_path = write_file("rows.csv", "k;v", "1;a", "2;b")
    config_path = write_file(
        "job.properties",
        "# a comment",
        "readerFormat : csv",
        "readerOptions=header=true,\\",
        "    sep=;",
        f"path={csv_path}",
        "extraDWSColumns=by=\\u00e9-#who#",
        "who=file",
        f"writerOptions=path={target.path}",
    )
    launch(spark, config_path, overlays=[write_file("more.properties", "who=overlay")])
    assert collect_multiset(target.read(spark)) == {
        ("1", "a", "é-overlay"): 1,
        ("2", "b", "é-overlay"): 1,
    }


@pytest.mark.parametrize(
    "location", ["", "absent.properties", "file:/absent.properties"]
)
def test_missing_settings_file_raises(spark, location):
    with pytest.raises(SettingsError):
        launch(spark, location)


@pytest.mark.parametrize(
    "fault",
    [
        ["b.writeMode=typo"],
        ["b.sourceTableFunction=range(#unknown#)"],
        # Dummy encryption key for testing.
        ["encryptedConfig=secrets.enc", "encryptedConfigKey=made-up"],
    ],
)
def test_all_settings_are_validated_before_any_write(spark, write_file, target, fault):
    settings = [
        "sourceDataSetList=a,b",
        "sourceTableFunction=range(3)",
        f"targetURI={target.path}",
    ]
    with pytest.raises(SettingsError):
        launch(spark, write_file("job.properties", *settings, *fault))
    assert not Path(target.path).exists()


def test_unresolved_sql_placeholder_fails_dataset(spark, write_file, target):
    sql_path = write_file("q.sql", "SELECT {{ unknown }}")
    config_path = write_file(
        "job.properties", f"sqlFile={sql_path}", f"writerOptions=path={target.path}"
    )
    with pytest.raises(IncompleteJob, match="no value for the placeholder"):
        launch(spark, config_path)


def test_cli_exit_codes_for_success_and_invalid_settings(
    spark, write_file, target, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: nullcontext(spark))
    config_path = write_file("job.properties", f"writerOptions=path={target.path}")
    assert command_line.main([config_path]) == 2
    assert command_line.main([config_path, "sourceTableFunction=range(2)"]) == 0
    assert collect_multiset(target.read(spark)) == {0: 1, 1: 1}


def test_cli_reports_each_dataset_and_exits_nonzero_on_failure(
    spark, frame, write_file, tmp_path
):
    frame("k int", 1, 2).write.parquet(str(tmp_path / "in" / "present"))
    config_path = write_file("job.properties", "dataSourceURI=in", "targetURI=out")
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "tableferry",
            config_path,
            "sourceDataSetList=absent,present",
        ],
        cwd=tmp_path,
        env={
            **os.environ,
            "PYTHONPATH": str(Path(tableferry.__file__).parents[1]),
            "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell",
        },
        capture_output=True,
        text=True,
        timeout=180,
    )
    assert result.returncode == 1
    assert "present: loaded, 2 rows written\nabsent: failed" in result.stderr
    assert collect_multiset(spark.read.parquet(str(tmp_path / "out" / "present"))) == {
        1: 1,
        2: 1,
    }
