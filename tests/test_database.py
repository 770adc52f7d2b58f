"""Tests for JDBC sources and targets, using the embedded Derby database bundled with Spark."""

import datetime as dt
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tableferry import (
    Database,
    DatabaseSource,
    DatabaseTarget,
    Delta,
    Load,
    LoadError,
    Ranges,
    SchemaMismatch,
    Selection,
    Settings,
    SettingsError,
    TargetExists,
    extract,
    run_load,
)
from tableferry.operators.missing import missing_rows
from tableferry.plans.launch import build_source
from tableferry.quality.sketches import split_points
from tests.odd_tables import TEXTS
from tests.support import RecordingScratch, collect_multiset, get_physical_plan


def with_options(database, **options):
    return replace(database, options={**database.options, **options})


def rows_per_task(df):
    return sorted(collect_multiset(df.select(F.spark_partition_id())).values())


def get_table_names(spark, database):
    query = f"""(SELECT tablename FROM sys.systables NATURAL JOIN sys.sysschemas
                 WHERE schemaname = '{database.schema.upper()}') listed"""
    return set(collect_multiset(database.read(spark, query)))


@pytest.fixture
def numbers(spark, database):
    """Return the database with a ``numbers`` table containing primary keys 0 to 99."""
    table = database.qualify("numbers")
    values = ", ".join(f"({n % 7}, {n})" for n in range(100))
    create_sql = f"CREATE TABLE {table} (rest INT, id INT PRIMARY KEY)"
    database.execute(spark, create_sql, f"INSERT INTO {table} VALUES {values}")
    return database


def test_round_trip_preserves_values_and_types(spark, frame, database):
    timestamp = dt.datetime(2024, 3, 1, 2, 30, 0, 123456)
    df = frame(
        "text string, id bigint, at timestamp_ntz, day date, amount decimal(12,2)",
        *(
            (text, -(2**63), timestamp, dt.date(1900, 1, 1), Decimal("-0.10"))
            for text in TEXTS
        ),
        (None,) * 5,
    )
    target = DatabaseTarget(database, "things")
    assert target.append(df) == len(TEXTS) + 1
    assert target.read(spark).dtypes == df.dtypes
    assert collect_multiset(target.read(spark)) == collect_multiset(df)
    assert get_table_names(spark, database) == {"THINGS"}


def test_read_is_partitioned_by_primary_key(spark, numbers):
    df = DatabaseSource(numbers, Selection("numbers")).read(spark)
    assert collect_multiset(df.select("id")) == Counter(range(100))
    assert len(rows_per_task(df)) == 4 and max(rows_per_task(df)) < 30


def test_unpartitioned_read_logs_partition_column_hint(spark, database, caplog):
    table = database.qualify("codes")
    database.execute(spark, f"CREATE TABLE {table} (code VARCHAR(9))")
    database.execute(spark, f"INSERT INTO {table} VALUES 'a'")
    assert collect_multiset(
        DatabaseSource(database, Selection("codes")).read(spark)
    ) == {"a": 1}
    assert collect_multiset(DatabaseTarget(database, "codes").read(spark)) == {"a": 1}
    assert caplog.text.count("partitionColumn") == 2


def build_configured_source(database, options="", **overrides):
    """Build a JDBC source from settings, with extra reader options and setting overrides."""
    options = f"url={database.url},numPartitions=8{options}"
    reader_settings = {"readerFormat": "rdbms", "readerOptions": options}
    return build_source(
        Settings({**reader_settings, "sourceSchema": database.schema, **overrides})
    )


def test_string_key_produces_balanced_partitions(spark, frame, database):
    codes = [
        f"{prefix}{n}"
        for prefix in ["O'", "a\\", "{fn ", "é", "Z ", "z"]
        for n in range(40)
    ]
    database.execute(
        spark, f"CREATE TABLE {database.qualify('t')} (code VARCHAR(9) PRIMARY KEY)"
    )
    DatabaseTarget(database, "t").append(frame("code string", *codes))
    df = build_configured_source(database, sourceTable="t").read(spark)
    assert collect_multiset(df) == Counter(codes)
    assert len(rows_per_task(df)) >= 6 and max(rows_per_task(df)) < len(codes) / 3


def test_sql_file_read_balances_skewed_and_null_keys(spark, database, tmp_path):
    key_expr = "CASE WHEN id % 8 < 2 THEN id * id WHEN id % 8 > 4 THEN 5 END AS k"
    df = spark.range(1600).selectExpr("id", key_expr)
    DatabaseTarget(database, "t").append(df)
    (tmp_path / "q.sql").write_text("SELECT * FROM {{ sourceSchema }}.t;")
    options = ',partitionColumn="k",spreadColumns="id"'
    result_df = build_configured_source(
        database, options, sqlFile=tmp_path / "q.sql"
    ).read(spark)
    assert collect_multiset(result_df) == collect_multiset(df)
    assert len(rows_per_task(result_df)) >= 8 and max(rows_per_task(result_df)) < 280


@pytest.mark.parametrize(
    "options, values",
    [
        (",splitPoints=9;29", {}),
        ("", {"readPredicates": "id < 10; id BETWEEN 10 AND 29; id > 29"}),
    ],
)
def test_read_uses_configured_split_points_or_predicates(
    spark, numbers, options, values
):
    df = build_configured_source(
        numbers, options, sourceTable="numbers", **values
    ).read(spark)
    assert rows_per_task(df) == [10, 20, 70]


def test_keyless_target_read_is_balanced_with_constant_first_column(spark, database):
    target = DatabaseTarget(database, "t")
    target.append(spark.range(2000).selectExpr("7 AS batch", "4 * id AS k"))
    assert max(rows_per_task(target.read(spark))) < 600
    assert rows_per_task(target.read_by(spark, ["K"])) == [500] * 4


def test_keyless_target_is_read_in_parallel(spark, frame, database):
    keys = [None, -(2**63), 2**63 - 1, *range(-20, 20)]
    target = DatabaseTarget(database, "heap")
    target.append(frame("k bigint", *keys))
    assert collect_multiset(target.read(spark)) == Counter(keys)
    assert len(rows_per_task(target.read(spark))) == 4


@pytest.mark.parametrize(
    "ddl, keys, bounds",
    [
        ("bigint", [None, -(2**63), 0, 0, 2**63 - 1], {}),
        ("bigint", [None, -5, 12, 17, 99], {"lowerBound": 10, "upperBound": 20}),
        ("decimal(5,2)", [None, Decimal("-0.5"), Decimal("99.99")], {}),
        ("date", [None, dt.date(1900, 1, 1), dt.date(2099, 12, 31)], {}),
        (
            "timestamp_ntz",
            [None, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1, 9, 0, 0, 1)],
            {},
        ),
        ("int", [None], {}),
    ],
)
def test_range_partitioning_reads_each_row_exactly_once(
    spark, frame, database, ddl, keys, bounds
):
    DatabaseTarget(database, "t").append(frame(f"k {ddl}", *keys))
    partitioned_db = with_options(database, partitionColumn='"k"', **bounds)
    df = DatabaseSource(partitioned_db, Selection("t")).read(spark)
    assert collect_multiset(df) == Counter(keys)
    assert len(rows_per_task(df)) >= min(len(keys), 2)


def test_split_points_distribute_hot_key_across_partitions(spark, database):
    df = spark.range(1600).selectExpr(
        "id", "if(id < 800, 5, nullif(id * id, 1000000)) AS k"
    )
    DatabaseTarget(database, "t").append(df)
    bounds = [row.upper_bound for row in split_points(df, "k", 8).collect()]
    result_df = DatabaseSource(
        database, Selection("t"), Ranges('"k"', bounds, ['"id"'])
    ).read(spark)
    assert collect_multiset(result_df) == collect_multiset(df)
    assert len(rows_per_task(result_df)) == 8 and max(rows_per_task(result_df)) < 210


def test_row_filter_is_pushed_down(spark, numbers, target):
    source = DatabaseSource(numbers, Selection("numbers"))
    df = extract(spark, Load(source, target, row_filter="id > 97"))
    assert "*GreaterThan(ID,97)" in get_physical_plan(df)
    assert collect_multiset(df.select("id")) == {98: 1, 99: 1}


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_delta_scans_target_once_with_key_range_pushdown(
    spark, frame, numbers, conf, limit
):
    conf("spark.sql.autoBroadcastJoinThreshold", limit)
    target_df = DatabaseTarget(numbers, "numbers").read(spark)
    scratch = RecordingScratch(spark)
    new_df = missing_rows(frame("id int", 99, 100), target_df, ["id"], scratch=scratch)
    plans = scratch.plans + get_physical_plan(new_df)
    assert "*GreaterThanOrEqual(ID,99)" in plans
    assert plans.count("ReadSchema: struct<ID:int>") == 1
    assert collect_multiset(new_df) == {100: 1}


def test_source_insert_during_comparison_creates_no_duplicates(
    spark, numbers, as_files, conf
):
    conf("spark.sql.autoBroadcastJoinThreshold", "5k")
    source_df = DatabaseSource(numbers, Selection("numbers")).read(spark)
    new_df = missing_rows(
        source_df, as_files(spark.range(1, 9999).selectExpr("int(id)")), ["id"]
    )
    numbers.execute(spark, f"INSERT INTO {numbers.qualify('numbers')} VALUES (0, 500)")
    assert collect_multiset(new_df.select("id")) == {0: 1}


def test_delta_load_reads_database_source_once(spark, frame, numbers, target, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = DatabaseSource(numbers, Selection("numbers")).read(spark).select("id")
    target.append(frame("id int", 0))
    load = Load(source_df.mapInArrow(count_rows, source_df.schema), target, "delta")
    assert (run_load(spark, load).rows_written, rows_read.value) == (99, 100)


def test_sql_file_runs_in_database(spark, numbers, tmp_path):
    sql_file = tmp_path / "query.sql"
    sql_file.write_text(
        "SELECT id, ';' AS sign FROM {{ from }}\nWHERE id >= {{low}} -- rest\n; -- end"
    )
    parameters = {"from": numbers.qualify("numbers"), "low": 92}
    selection = Selection("ignored", "ignored()", str(sql_file), parameters)
    df = DatabaseSource(with_options(numbers, partitionColumn="id"), selection).read(
        spark
    )
    assert collect_multiset(df) == Counter((n, ";") for n in range(92, 100))
    assert len(rows_per_task(df)) == 4


def test_table_function_runs_in_database(spark, numbers):
    function_call = f"SYSCS_DIAG.SPACE_TABLE('{numbers.schema.upper()}', 'NUMBERS')"
    df = DatabaseSource(numbers, Selection("ignored", function_call)).read(spark)
    assert "NUMBERS" in collect_multiset(df.select("conglomeratename"))


@pytest.mark.parametrize("truncate", ["false", "true"])
def test_append_and_overwrite_preserve_defaults_and_constraints(
    spark, frame, database, truncate
):
    database = with_options(database, truncate=truncate)
    columns = "origin VARCHAR(9) DEFAULT 'unknown', id INT PRIMARY KEY"
    database.execute(spark, f"CREATE TABLE {database.qualify('t')} ({columns})")
    target = DatabaseTarget(database, "t")
    target.append(frame("id bigint, origin string", (1, None)))
    target.append(frame("id string", "2"))
    assert collect_multiset(target.read(spark)) == {(None, 1): 1, ("unknown", 2): 1}
    target.overwrite(target.read(spark).selectExpr("id + 1 AS id"))
    assert collect_multiset(target.read(spark)) == {
        ("unknown", 2): 1,
        ("unknown", 3): 1,
    }


@pytest.mark.parametrize("write", [DatabaseTarget.append, DatabaseTarget.overwrite])
def test_constraint_violation_rolls_back_entire_write(spark, frame, numbers, write):
    target = DatabaseTarget(numbers, "numbers")
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        write(target, frame("id int", *range(200, 220), 200))
    assert collect_multiset(target.read(spark).select("id")) == Counter(range(100))
    assert get_table_names(spark, numbers) == {"NUMBERS"}


def test_labeled_append_is_idempotent_per_table(spark, frame, database):
    df, first, second = frame("k int", 1), *(
        DatabaseTarget(database, name) for name in "ab"
    )
    assert [target.append(df, "it's") for target in (first, first, second)] == [1, 0, 1]
    assert collect_multiset(first.read(spark)) == {1: 1}


def inject_duplicate_writes(monkeypatch, num_writes):
    """Duplicate a row in the next ``num_writes`` writes, simulating a task retried after commit."""
    original_writer = Database.writer
    duplicate_counts = iter([1] * num_writes)

    def write_with_duplicate(database, df, *args):
        return original_writer(
            database, df.union(df.limit(next(duplicate_counts, 0))), *args
        )

    monkeypatch.setattr(Database, "writer", write_with_duplicate)


def test_task_retry_duplicates_are_not_committed_to_target(
    spark, frame, database, monkeypatch
):
    target = DatabaseTarget(database, "t")
    target.append(frame("k int"))
    inject_duplicate_writes(monkeypatch, 4)
    with pytest.raises(LoadError, match="doubling"):
        target.append(frame("k int", 1, 2))
    assert target.append(frame("k int", 3, 4)) == 2
    assert collect_multiset(target.read(spark)) == {3: 1, 4: 1}
    assert get_table_names(spark, database) == {"T"}


def test_existing_table_is_not_reused_for_staging(spark, frame, numbers):
    with pytest.raises(TargetExists):
        numbers.create_from(frame("k int", 1), "numbers", 1)
    assert get_table_names(spark, numbers) == {"NUMBERS"}


def test_unstaged_delta_load_preserves_duplicates_of_new_key(spark, frame, database):
    target = DatabaseTarget(database, "t", staged=False)
    target.append(frame("k int", 1))
    load = Load(frame("k int", 1, *[2] * 20), target, "delta", delta=Delta(["k"]))
    assert [run_load(spark, load).rows_written for _ in range(2)] == [20, 0]
    assert collect_multiset(target.read(spark)) == {1: 1, 2: 20}


def test_delta_load_is_idempotent_with_padded_char_key(spark, frame, database):
    database.execute(spark, f"CREATE TABLE {database.qualify('t')} (code CHAR(3))")
    load = Load(frame("code string", "a", None), DatabaseTarget(database, "t"), "delta")
    assert [run_load(spark, load).rows_written for _ in range(2)] == [2, 0]
    with pytest.raises(Py4JJavaError, match="truncation"):
        load.target.append(frame("code string", "long"))


@pytest.fixture
def jvm_in_new_york(spark, conf):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    conf("spark.sql.session.timeZone", "America/New_York")
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


def test_timestamp_ntz_is_preserved_in_non_utc_timezone(
    spark, frame, database, jvm_in_new_york
):
    target = DatabaseTarget(database, "t")
    target.append(frame("moment timestamp_ntz", dt.datetime(2024, 1, 1, 10)))
    hour_df = database.read(
        spark, f'(SELECT HOUR("moment") AS h FROM {database.qualify("t")}) q'
    )
    assert (
        collect_multiset(hour_df)
        == collect_multiset(target.read(spark).selectExpr("hour(moment)"))
        == {10: 1}
    )


def test_connection_failure_is_not_treated_as_missing_table(spark, database):
    assert DatabaseTarget(database, "absent").schema(spark) is None
    with pytest.raises(Py4JJavaError):
        DatabaseTarget(Database({"url": "jdbc:derby:memory:absent"}), "t").schema(spark)


def test_jdbc_driver_class_is_configurable(spark, numbers):
    configured_db = with_options(numbers, driver="org.apache.derby.jdbc.EmbeddedDriver")
    assert configured_db.leading_key(spark, "numbers") == "ID"


def test_database_target_rejects_schema_evolution(spark, frame, numbers):
    load = Load(
        frame("id int, added int"),
        DatabaseTarget(numbers, "numbers"),
        widen_target=True,
    )
    with pytest.raises(SchemaMismatch, match="added"):
        run_load(spark, load)


def test_database_requires_url_qualifies_names_and_hides_credentials():
    with pytest.raises(SettingsError):
        Database({})
    # Dummy password used only in this test.
    database = Database({"URL": "jdbc:any", "password": "made-up"}, "hr", "staff")
    assert [database.qualify(name) for name in ("t", "other.t")] == [
        "hr.staff.t",
        "other.t",
    ]
    assert "made-up" not in repr(DatabaseTarget(database, "t"))
