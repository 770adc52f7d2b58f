"""Fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
import uuid
from itertools import count
from pathlib import Path

import pytest

from tableferry import Database, FileTarget
from tableferry.scratch import Scratch
from tableferry.session import build_session, create_local_dataframe
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        # Allow each task to fail once so that tests can simulate a lost executor.
        "spark.master": "local[8,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir}/derby.log",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    return build_session("tests", conf)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def conf(spark):
    """Override Spark session config for the duration of a test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def frame(spark):
    """Create a DataFrame from a schema and rows. Single-column rows may be plain values."""

    def create_df(schema, *rows):
        return create_local_dataframe(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return create_df


@pytest.fixture
def as_files(spark, tmp_path):
    """Write a DataFrame to Parquet and read it back."""
    counter = count()

    def round_trip(df):
        path = str(tmp_path / f"files-{next(counter)}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    return round_trip


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture(params=["10m", "1k", "-1"], ids=["small", "few keys", "large"])
def any_size(request, conf):
    """Vary the broadcast threshold so that 100-row tables exercise each join strategy."""
    conf("spark.sql.autoBroadcastJoinThreshold", request.param)


@pytest.fixture
def target(tmp_path):
    return FileTarget(str(tmp_path / "target"))


@pytest.fixture
def other_target(tmp_path):
    return FileTarget(str(tmp_path / "other"))


@pytest.fixture
def database(spark):
    """Create an empty schema in an embedded, in-memory Derby database."""
    options = {"url": "jdbc:derby:memory:tests;create=true", "numPartitions": "4"}
    db = Database(options, schema=f"s{uuid.uuid4().hex}")
    db.execute(spark, f"CREATE SCHEMA {db.schema}")
    return db
