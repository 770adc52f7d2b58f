"""Grouping, join and window helpers that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tableferry.operators.sizing import get_shuffle_partitions
from tableferry.scratch import Scratch

# Maximum number of identical rows that are shuffled together as one chunk.
CHUNK_ROWS = 4


def hash_bucket(num_buckets: int | Column, *columns: Column | str) -> Column:
    """Hash the columns to a bucket in ``[0, num_buckets)`` that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def _add_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    return df.withColumn(
        "salt", hash_bucket(get_shuffle_partitions(df.sparkSession), salt_by)
    )


def serial() -> Column:
    """Return a unique row id, even for identical rows. It is stable only once materialized."""
    return F.monotonically_increasing_id().alias("serial")


def has_hot_keys(df: DataFrame, key: Column | str) -> bool:
    """Return whether any key value, including null, has more than ``CHUNK_ROWS`` rows."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("rows"))
    return (key_counts.agg(F.max("rows")).first()[0] or 0) > CHUNK_ROWS


def chunk_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Split identical rows into chunks and add ``first_copy``, the chunk's offset among them.

    Hash partitioning cannot separate identical rows, and row positions change on task retry, so
    duplicates are counted before a shuffle and regenerated after it. ``key`` is a narrow column
    used as a pre-check: without hot keys, no row's copies exceed one chunk and this is skipped.
    """
    if not has_hot_keys(df, key):
        return df.withColumn("first_copy", F.lit(0).cast("long"))
    copies = F.col("copies")
    start = F.col("run")
    copy_index = F.col("copy")
    # Explode in runs of about sqrt(copies) so that no single task generates every copy.
    stride = F.ceil(F.sqrt(copies))
    return (
        df.groupBy(df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("run", F.explode(F.sequence(F.lit(0), copies - 1, stride)))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "run")
        .withColumn(
            "copy", F.explode(F.sequence(start, F.least(start + stride, copies) - 1))
        )
        .select(*df.columns, (copy_index - copy_index % CHUNK_ROWS).alias("first_copy"))
    )


def first_row_per_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Return the first row for each key. Each task shuffles only its local first row per key."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("number", row_number).filter("number = 1").drop("number")


def mark_group_representatives(
    df: DataFrame, key: str, rank_col: str, salt_by: str
) -> DataFrame:
    """Add ``least`` (the key's minimum rank), ``group_size`` and an ``elected`` flag to each row.

    Exactly one row per key is flagged as the representative, even if ranks tie; null ranks sort
    last. Keys must not be null. ``salt_by`` distinguishes rows within a key, so the task that
    aggregates a key receives only one row per salt.
    """

    def is_first_row(window: WindowSpec, order_by: str, tiebreaker: str) -> Column:
        return (
            F.row_number().over(window.orderBy(F.asc_nulls_last(order_by), tiebreaker))
            == 1
        )

    salted = _add_salt(df, salt_by)
    partials = salted.groupBy(key, "salt").agg(
        F.min(rank_col).alias("best"), F.count("*").alias("rows")
    )
    key_window = Window.partitionBy(key)
    totals = partials.select(
        key,
        "salt",
        is_first_row(key_window, "best", "salt").alias("elected"),
        F.min("best").over(key_window).alias("least"),
        F.sum("rows").over(key_window).alias("group_size"),
    )
    is_representative = F.col("elected") & is_first_row(
        Window.partitionBy(key, "salt"), rank_col, salt_by
    )
    return (
        salted.join(totals, [key, "salt"])
        .withColumn("elected", is_representative)
        .drop("salt")
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Left join to a lookup table with unique keys, replicating it only for the salts in use."""
    salted = _add_salt(df, salt_by)
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")


def exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, returning 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding), F.lit(0))


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column],
    sums: Mapping[str, Column],
    scratch: Scratch,
) -> DataFrame:
    """Add a global exclusive prefix sum column for each name and value in ``sums``.

    Sums are computed within range partitions, so only the partition totals go to a single task.
    Range boundaries are sampled, so the partitioned data is materialized before it is read twice.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned, _ = scratch.store(partitioned)
    totals = partitioned.groupBy("range").agg(
        *(F.sum(v).alias(name) for name, v in sums.items())
    )
    offsets = [
        exclusive_prefix_sum(F.col(name), Window.orderBy("range")).alias(name)
        for name in sums
    ]
    window = Window.partitionBy("range").orderBy(*order_by)
    return (
        partitioned.join(F.broadcast(totals.select("range", *offsets)), "range")
        .withColumns(
            {
                name: F.col(name) + exclusive_prefix_sum(v, window)
                for name, v in sums.items()
            }
        )
        .drop("range")
    )
