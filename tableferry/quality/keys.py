"""Key uniqueness and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns, resolve_names
from tableferry.session import create_local_dataframe


def profile_key_uniqueness(
    df: DataFrame, candidates: Mapping[str, Sequence[str]], value_col: str
) -> DataFrame:
    """Return one row per named candidate key, with counts of duplicate and conflicting keys.

    A key conflicts if its rows differ in ``value_col``. Null counts as a value, both there and in
    the keys. All candidates are grouped in a single pass.
    """
    keys = {
        name: frozenset(resolve_names(df.columns, key))
        for name, key in candidates.items()
    }
    column_names = sorted(frozenset().union(*keys.values()))
    value, row_count = column(value_col), F.count("*")
    # Comparing min and max detects conflicts without the second shuffle of a distinct count.
    has_conflict = (F.min(value) != F.max(value)) | F.count(value).between(
        1, row_count - 1
    )
    grouping_sets = [columns(sorted(key)) for key in dict.fromkeys(keys.values())]
    per_key_df = df.groupingSets(grouping_sets, *columns(column_names)).agg(
        F.grouping_id().alias("_left_out"),
        row_count.alias("_copies"),
        has_conflict.alias("_conflicting"),
    )
    # Columns outside a candidate's grouping set are also null, so discount them.
    has_null = sum(
        key.isNull().cast("int") for key in columns(column_names)
    ) > F.bit_count("_left_out")
    stats_df = per_key_df.groupBy("_left_out").agg(
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("_copies") > 1).alias("repeated_keys"),
        F.count_if("_conflicting").alias("conflicting_keys"),
        F.max("_copies").alias("max_rows_per_key"),
        F.sum(F.when(has_null, F.col("_copies"))).alias("null_key_rows"),
    )
    grouping_ids = [
        (
            label,
            sum(
                1 << bit
                for bit, name in enumerate(reversed(column_names))
                if name not in key
            ),
        )
        for label, key in keys.items()
    ]
    grouping_ids = create_local_dataframe(
        df.sparkSession, grouping_ids, "candidate string, _left_out long"
    )
    return grouping_ids.join(stats_df, "_left_out", "left").drop("_left_out").fillna(0)


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null ``foreign_key`` values that match no ``parent_key``, with row counts.

    Both sides are reduced to one row per key first, so a hot key cannot skew the join.
    """
    child_keys_df = child_df.groupBy(column(foreign_key).alias("value")).agg(
        F.count("*").alias("child_rows")
    )
    parent_keys_df = parent_df.select(column(parent_key).alias("parent")).distinct()
    # Avoid an anti join, which the optimizer would push below the aggregation.
    joined_df = child_keys_df.join(
        parent_keys_df, F.col("value") == F.col("parent"), "left"
    )
    orphans_df = joined_df.filter(F.col("value").isNotNull() & F.col("parent").isNull())
    return orphans_df.select(
        F.col("value").cast("string").alias("missing_key"), "child_rows"
    )
