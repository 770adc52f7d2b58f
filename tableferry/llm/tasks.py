"""Helpers for running this package's Python code on Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tableferry.llm.arrays import slice_texts_by_bytes, unpack_binary
from tableferry.operators.sizing import estimate_size_bytes, get_shuffle_partitions
from tableferry.scratch import create_work_folder
from tableferry.storage import join_uri

Batches = Iterator[pa.RecordBatch]

MAX_GROUPS_PER_TASK = 128
MIN_FILE_BYTES = 2 << 20
PARTIAL_SUMS = 8
SMALL_BYTES_PER_CORE = 32 << 20

_GROUP = "_tableferry_group"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per SparkContext, so they need not have it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(__file__).parents[1]
    # If the package is not a directory, it came from an archive that Spark has already distributed.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        folder = create_work_folder(spark)
        uri = join_uri(folder.uri, f"{package.name}-{folder.name}.zip")
        folder.write_bytes(uri, buffer.getvalue())
        folder.remove_at_exit()
        spark.sparkContext.addPyFile(folder.qualified(uri))
    _shipped_contexts.add(spark.sparkContext)


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return df.sparkSession.sparkContext.defaultParallelism


def compute_num_groups(df: DataFrame, total_size: float, group_size: int) -> int:
    """Return the number of groups needed to stay within ``group_size``, at least one per core."""
    return max(get_parallelism(df), int(-(-total_size // group_size)))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input with fewer files than cores, as its files may not be splittable."""
    is_small = estimate_size_bytes(df) < SMALL_BYTES_PER_CORE * get_parallelism(df)
    return (
        df.repartition(get_parallelism(df))
        if is_small and len(df.inputFiles()) < get_parallelism(df)
        else df
    )


def repartition_for_write(df: DataFrame, size_bytes: float) -> DataFrame:
    """Repartition shuffled data of about ``size_bytes`` if it would otherwise write tiny files.

    Upstream stages keep their parallelism, and large tables are not shuffled again.
    """
    num_files = compute_num_groups(df, size_bytes, MIN_FILE_BYTES)
    return (
        df.repartition(num_files)
        if 2 * num_files < get_shuffle_partitions(df.sparkSession)
        else df
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``."""
    ship_package(df.sparkSession)

    def run(batches):
        with _releasing_memory():
            yield from func(batches)

    return df.mapInArrow(run, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    key: str,
    num_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must keep group sizes bounded.

    The ``key`` column must hold group ids in ``[0, num_groups)``.
    """

    def run(group):
        with _releasing_memory():
            return func(group.drop_columns(_GROUP))

    return _group_round_robin(df, key, num_groups).applyInArrow(
        run, from_arrow_schema(schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    num_groups: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``key``."""

    def run(left_group, right_group):
        with _releasing_memory():
            return func(
                left_group.drop_columns(_GROUP), right_group.drop_columns(_GROUP)
            )

    cogrouped = _group_round_robin(left, key, num_groups).cogroup(
        _group_round_robin(right, key, num_groups)
    )
    return cogrouped.applyInArrow(run, from_arrow_schema(schema))


@contextmanager
def _releasing_memory() -> Iterator[None]:
    """Release unused Arrow memory afterwards, so reused workers do not hold memory the JVM needs."""
    yield
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _group_round_robin(df: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Assign groups to partitions round-robin to avoid the skew of hash partitioning."""
    ship_package(df.sparkSession)
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), num_groups // MAX_GROUPS_PER_TASK
    )
    keyed_df = df.select("*", F.col(key).cast("int").alias(_GROUP))
    # Assign fresh attribute ids, since one side of a cogroup is often derived from the other.
    keyed_df = keyed_df.toDF(*keyed_df.columns)
    return keyed_df.repartitionById(min(num_partitions, num_groups), _GROUP).groupBy(
        _GROUP
    )


def map_text_column(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing a few megabytes of UTF-8 at a time."""
    ship_package(SparkSession.active())

    def apply_in_chunks(texts):
        with _releasing_memory():
            results = [func(texts[chunk]) for chunk in slice_texts_by_bytes(texts)]
        return pa.chunked_array(results, return_type).combine_chunks()

    # Marked nondeterministic only so the optimizer cannot duplicate it or move it before a shuffle.
    udf = F.arrow_udf(
        apply_in_chunks, from_arrow_type(return_type)
    ).asNondeterministic()
    return udf(text.cast("binary"))


def sum_arrays(
    df: DataFrame, count_func: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Sum the ``length``-element integer arrays from ``count_func`` by two-level tree aggregation."""
    schema = pa.schema({"counts": pa.binary()})
    zeros = np.zeros(length, np.int64)

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(count_func, batches), np.zeros(length, np.int64))
        yield pa.record_batch([[total.tobytes()]], schema)

    def merge_partial_sums(batches: Batches) -> Batches:
        arrays = (
            unpack_binary(batch["counts"], np.int64)[0].reshape(-1, length)
            for batch in batches
        )
        total = sum((array.sum(axis=0) for array in arrays), np.zeros(length, np.int64))
        yield pa.record_batch([[total.tobytes()]], schema)

    partial_sums = map_batches(df, sum_partition, schema).repartition(PARTIAL_SUMS)
    merged_sums = map_batches(partial_sums, merge_partial_sums, schema).collect()
    return sum((np.frombuffer(row.counts, np.int64) for row in merged_sums), zeros)
