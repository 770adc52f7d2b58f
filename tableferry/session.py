"""Spark session utilities."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "tableferry", conf: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a Spark session for loads. ``conf`` overrides the cluster's settings."""
    # Recording the Python call site of every column makes plans several times slower to build.
    settings = {"spark.python.sql.dataFrameDebugging.enabled": "false", **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Apply ``func`` to each item on up to ``max_workers`` threads; return results in input order.

    The threads inherit the caller's job group and scheduler pool, so cancelling the group also
    cancels their jobs.
    """
    items = list(items)
    if max_workers <= 1 or len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid launching tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
