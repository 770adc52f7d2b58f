"""Single-pass estimates for planning a load. Only fixed-size sketches are shuffled, never rows.

A huge table has so many input partitions that even their sketches would overload a single task, so
each estimate first merges them in ``NUM_SLICES`` groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.hashing import key_fingerprint
from tableferry.functions.names import column, columns
from tableferry.operators.columns import cast_to_schema

NUM_SLICES = 64
# 64 slices of 2**12 registers give a standard error of 0.2%.
HLL_REGISTER_BITS = 12
# Keeps the rank error under 0.1%.
KLL_SIZE = 4096


def estimate_delta_size(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with estimated distinct counts of source, target and source-only keys.

    Keys are hash-partitioned into disjoint slices, so their HyperLogLog counts can be summed.
    """
    target_keys_df = target_df.select(*columns(keys))
    source_keys_df = cast_to_schema(
        source_df.select(*columns(keys)), target_keys_df.schema
    )
    fingerprint = key_fingerprint(keys)
    union_df = source_keys_df.select(fingerprint.alias("source")).unionByName(
        target_keys_df.select(fingerprint.alias("target")), allowMissingColumns=True
    )
    sketches_df = union_df.groupBy(
        F.pmod(F.coalesce("source", "target"), F.lit(NUM_SLICES))
    ).agg(
        *(
            F.hll_sketch_agg(side, HLL_REGISTER_BITS).alias(side)
            for side in ("source", "target")
        )
    )
    source_count, target_count, union_count = (
        F.coalesce(F.sum(F.hll_sketch_estimate(sketch)), F.lit(0))
        for sketch in ("source", "target", F.hll_union("source", "target"))
    )
    new_count = F.least(F.greatest(union_count - target_count, F.lit(0)), source_count)
    return sketches_df.agg(
        source_count.alias("source_keys"),
        target_count.alias("target_keys"),
        new_count.alias("new_keys"),
    )


def split_points(df: DataFrame, column_name: str, num_ranges: int) -> DataFrame:
    """Estimate bounds that split an integer column into ``num_ranges`` ranges of equal row count.

    A hot value appears as several equal bounds. The KLL sketch preserves all 64 bits of a value,
    which ``percentile_approx`` would round.
    """
    values_df = df.select(
        column(column_name).cast("bigint").alias("value"), _input_slice()
    ).dropna()
    sketches_df = values_df.groupBy("slice").agg(
        F.kll_sketch_agg_bigint("value", KLL_SIZE).alias("part")
    )
    merged_df = sketches_df.agg(
        F.kll_merge_agg_bigint("part", KLL_SIZE).alias("sketch")
    )
    ranks = F.lit([split / num_ranges for split in range(1, num_ranges)]).cast(
        "array<double>"
    )
    bounds = F.when(
        F.kll_sketch_get_n_bigint("sketch") > 0,
        F.kll_sketch_get_quantile_bigint("sketch", ranks),
    )
    bounds_df = merged_df.select(F.posexplode(bounds).alias("split_no", "upper_bound"))
    return bounds_df.withColumn("split_no", F.col("split_no") + 1)


def find_heavy_hitters(
    df: DataFrame, column_name: str, min_share: float = 0.01
) -> DataFrame:
    """Return the values, as strings, that occur in at least ``min_share`` of the rows.

    The result is approximate, but includes no value below half of that share. Null counts as a
    value. Each slice reports its top ``20 / min_share`` values, and any omitted value makes up at
    most ``min_share / 20`` of that slice, so counts are only slightly underestimated.
    """
    top_k = math.ceil(20 / min_share)
    values_df = df.select(
        column(column_name).cast("string").alias("value"), _input_slice()
    )
    top_k_df = values_df.groupBy("slice").agg(
        F.expr(f"approx_top_k(value, {top_k}, {2 * top_k})").alias("commonest")
    )
    total_rows = df.select(F.count("*")).scalar()
    return (
        top_k_df.select(F.inline("commonest"))
        .groupBy(F.col("item").alias("key_value"))
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= total_rows * (0.75 * min_share))
    )


def _input_slice():
    return (F.spark_partition_id() % NUM_SLICES).alias("slice")
