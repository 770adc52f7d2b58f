"""Tests for calls to the Snowflake connector. No connection to Snowflake is made."""

from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tableferry import (
    DatabaseTarget,
    Delta,
    Load,
    Selection,
    Settings,
    Warehouse,
    WarehouseSource,
    run_load,
    warehouse_target,
)
from tableferry.connections.warehouse import CONNECTOR
from tableferry.plans.launch import build_source, build_target
from tests.support import collect_multiset

# Dummy account used only for testing.
WAREHOUSE = Warehouse({"sfURL": "account.example"}, "HR", "PAY", "LOADING")
CONNECTION_OPTIONS = {
    "sfURL": "account.example",
    "sfDatabase": "HR",
    "sfSchema": "PAY",
    "sfWarehouse": "LOADING",
}


class FakeReaderWriter:
    """Fake DataFrameReader or DataFrameWriter that records its format, mode and options."""

    def __init__(self, result=None):
        self.told = {}
        self.load = self.save = Mock(side_effect=[result])

    def options(self, **options):
        self.told.update(options)
        return self

    def option(self, name, value):
        return self.options(**{name: value})

    def format(self, name):
        return self.options(format=name)

    def mode(self, name):
        return self.options(mode=name)


@pytest.fixture
def connector(monkeypatch):
    """Return a helper that stubs reads with ``read_result`` and records writes as (rows, writer)."""

    def patch_connector(read_result):
        writes = []

        def record_write(_, df, table):
            writes.append((collect_multiset(df), FakeReaderWriter()))
            return writes[-1][1]

        monkeypatch.setattr(
            Warehouse, "reader", lambda *_: FakeReaderWriter(read_result)
        )
        monkeypatch.setattr(Warehouse, "writer", record_write)
        return writes

    return patch_connector


@pytest.mark.parametrize(
    "selection, asked",
    [
        (Selection("lines"), {"dbtable": "lines"}),
        (Selection("lines", "since(7)"), {"query": "SELECT * FROM TABLE(since(7))"}),
    ],
)
def test_read_passes_all_connection_options(selection, asked):
    session = Mock(SparkSession, read=FakeReaderWriter())
    WarehouseSource(WAREHOUSE, selection).read(session)
    assert session.read.told == {"format": CONNECTOR, **CONNECTION_OPTIONS, **asked}


def test_write_maps_columns_by_name():
    write_options = WAREHOUSE.writer(
        Mock(DataFrame, write=FakeReaderWriter()), "lines"
    ).told
    assert write_options == {
        "format": CONNECTOR,
        **CONNECTION_OPTIONS,
        "dbtable": "lines",
        "column_mapping": "name",
    }


def test_delta_load_writes_only_new_rows(spark, frame, connector):
    writes = connector(frame("K decimal(38,0)", 1))
    target = warehouse_target(WAREHOUSE, "lines")
    result = run_load(
        spark, Load(frame("k int", 1, 2), target, "delta", delta=Delta(["k"]))
    )
    assert result.rows_written == 1
    assert [(rows, writer.told) for rows, writer in writes] == [
        ({2: 1}, {"mode": "append"})
    ]


def test_append_uses_errorifexists_when_table_appears_missing(frame, connector):
    writes = connector(
        AnalysisException("Object 'LINES' does not exist or not authorized.")
    )
    warehouse_target(WAREHOUSE, "lines").append(frame("k int", 1))
    assert writes[0][1].told == {"mode": "errorifexists"}


def test_errors_other_than_missing_table_propagate(spark, connector):
    connector(AnalysisException("Warehouse 'LOADING' is suspended."))
    with pytest.raises(AnalysisException):
        warehouse_target(WAREHOUSE, "lines").schema(spark)


def test_jdbc_url_creates_database_target():
    warehouse = Warehouse(
        {"url": "jdbc:snowflake://account.example"}, "HR", "PAY", "LOADING"
    )
    target = warehouse_target(warehouse, "lines")
    assert isinstance(target, DatabaseTarget)
    session_options = [
        target.database.option(name) for name in ("db", "schema", "warehouse")
    ]
    assert session_options == ["HR", "PAY", "LOADING"]


def test_settings_configure_source_and_target_independently():
    settings = Settings(
        {
            "readerFormat": "snowflake",
            "readerOptions": "sfURL=account.example",
            "sourceDatabase": "OVERRIDDEN",
            "sourceSfDatabase": "HR",
            "sourcetSfSchema": "PAY",
            "sourceWarehouse": "LOADING",
            "sourceTable": "lines",
            "writerFormat": "Snowflake",
            "targetDatabase": "MART",
            "targetSfWarehouse": "BULK",
            "targetSfTable": "copy",
        }
    )
    assert build_source(settings).warehouse.connector_options == CONNECTION_OPTIONS
    target = build_target(settings)
    assert target.warehouse.connector_options == {
        "sfDatabase": "MART",
        "sfWarehouse": "BULK",
    }
    assert target.table == "copy"
