"""Source-to-target reconciliation and change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns, find_name
from tableferry.operators.columns import cast_to_schema
from tableferry.operators.joins import join_on_keys, lookup_join
from tableferry.operators.versions import latest_per_key


def reconcile(
    source_df: DataFrame,
    target_df: DataFrame,
    by: str,
    compared: Sequence[str],
    amount: str,
) -> DataFrame:
    """Return source and target row counts, control totals and mismatch counts per value of ``by``.

    Rows are compared on ``compared`` and ``amount`` in the target's types, including duplicates:
    ``missing_rows`` counts surplus source rows and ``extra_rows`` surplus target rows. No join is
    needed, as one aggregation over the union counts each row's occurrences on both sides.
    """
    compare_cols = columns(dict.fromkeys([by, *compared, amount]))
    union_df = (
        cast_to_schema(source_df.select(*compare_cols), target_df.schema)
        .withColumn("_in_source", F.lit(True))
        .unionByName(
            target_df.select(*compare_cols).withColumn("_in_source", F.lit(False))
        )
    )
    counts_df = union_df.groupBy(*compare_cols).agg(
        F.count_if("_in_source").alias("_source"),
        F.count_if(~F.col("_in_source")).alias("_target"),
    )
    total_type = target_df.select(F.sum(column(amount))).schema[0].dataType
    count_diff = F.col("_source") - F.col("_target")
    total_exprs = [
        F.coalesce(F.sum(column(amount) * F.col(f"_{side}")), F.lit(0))
        .cast(total_type)
        .alias(f"{side}_amount")
        for side in ("source", "target")
    ]
    return (
        counts_df.groupBy(column(by))
        .agg(
            F.sum("_source").alias("source_rows"),
            F.sum("_target").alias("target_rows"),
            *total_exprs,
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("extra_rows"),
        )
        .withColumn(
            "in_sync", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)
        )
    )


def find_missed_changes(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per target value that differs from the source value for the same key.

    A delta load that compares only keys leaves these stale. ``source_df`` must be unique by key.
    """
    column_names = [
        n
        for n in source_df.columns
        if find_name(target_df.columns, n) and not find_name(keys, n)
    ]
    source_values_df = cast_to_schema(source_df, target_df.schema).select(
        *columns(keys), F.struct(*columns(column_names)).alias("_source")
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_source")[name].cast("string").alias("source_value"),
            column(name).cast("string").alias("target_value"),
            F.col("_source")[name].eqNullSafe(column(name)).alias("_same"),
        )
        for name in column_names
    ]
    return (
        lookup_join(target_df, source_values_df, keys, "inner")
        .filter(F.col("_source") != F.struct(*columns(column_names)))
        .select(*columns(keys), F.inline(F.array(*comparisons)))
        .filter(~F.col("_same"))
        .drop("_same")
        .distinct()
    )


def classify_changes(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    hash_column: str,
    order_by: str,
) -> DataFrame:
    """Classify each source version in a pending delta as new, unchanged, reverted or changed.

    Keys found only in the target are reported as ``gone``, with their latest hash. ``order_by``
    must sort each key's latest target row first.
    """
    version_cols = columns([*keys, hash_column])
    union_df = source_df.select(
        *version_cols, F.lit(True).alias("_in_source")
    ).unionByName(target_df.select(*version_cols, F.lit(False).alias("_in_source")))
    source_versions_df = (
        union_df.groupBy(*version_cols)
        .agg(
            F.count_if("_in_source").alias("source_rows"),
            F.bool_or(~F.col("_in_source")).alias("_stored"),
        )
        .filter(F.col("source_rows") > 0)
    )
    latest_df = latest_per_key(target_df, keys, order_by, [hash_column]).select(
        *version_cols
    )
    latest_hashes_df = latest_df.select(
        *columns(keys), F.struct(column(hash_column)).alias("_latest")
    )
    change_type = (
        F.when(F.col("_latest").isNull(), "new")
        .when(F.col("_latest") == F.struct(column(hash_column)), "unchanged")
        .when(F.col("_stored"), "reverted")
        .otherwise("changed")
    )
    classified_df = lookup_join(
        source_versions_df, latest_hashes_df, keys, "left", drawn_from=source_df
    ).select(*version_cols, change_type.alias("change_type"), "source_rows")
    source_keys_df = source_df.groupBy(*columns(keys)).agg(
        F.count("*").alias("source_rows")
    )
    target_only_df = join_on_keys(latest_df, source_keys_df, keys, "left").filter(
        F.col("source_rows").isNull()
    )
    return classified_df.union(
        target_only_df.select(*version_cols, F.lit("gone"), F.lit(0))
    )
