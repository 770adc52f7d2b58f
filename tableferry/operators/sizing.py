"""Size estimates and key statistics for choosing a join strategy. They never affect results."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.functions.hashing import key_fingerprint
from tableferry.functions.names import column, quoted

# Types that every database sorts the same way as Spark. Strings are excluded because of
# collations, and timestamps because of time zones.
BOUNDED_TYPES = (IntegralType, DecimalType, DateType)
FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
# Size per row and per value in a join's hash table, excluding variable-width data.
ROW_BYTES = 16
VALUE_BYTES = 8
# Spark assumes exabytes for a relation without size statistics, such as a database table.
UNKNOWN_SIZE_BYTES = 2**52
# A sample needs enough keys per shuffle partition, regardless of table size. The sampling
# fraction is clamped to compensate for poor size estimates.
SAMPLE_BYTES_PER_PARTITION = 64 * 1024
MIN_SAMPLE_FRACTION = 0.0001
MAX_SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows than this are too rare to cause skew.
MIN_SAMPLED_ROWS = 20
_SAMPLED_KEY = "_tableferry_sampled_key"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgt]?)", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` automatically, so that a join needs no tuning."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def is_external(df: DataFrame) -> bool:
    """Return whether ``df`` comes from a system that is slow to reread, such as a database."""
    return estimate_size_bytes(df) >= UNKNOWN_SIZE_BYTES


def get_remaining_broadcast_bytes(df: DataFrame, row_count: int) -> int:
    """Return the broadcast budget left for variable-width data in ``row_count`` rows of ``df``."""
    fixed_bytes = row_count * (ROW_BYTES + VALUE_BYTES * len(df.columns))
    return get_broadcast_threshold(df.sparkSession) - fixed_bytes


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether ``df``, which has ``row_count`` rows, is within the broadcast threshold.

    Variable-width columns are scanned for their size only if the row count is inconclusive.
    """
    remaining_bytes = get_remaining_broadcast_bytes(df, row_count)
    size_exprs = [
        f"coalesce(sum(octet_length(try_cast({quoted(field.name)} AS string))), 0)"
        for field in df.schema
        if not isinstance(field.dataType, FIXED_WIDTH_TYPES)
    ]
    if remaining_bytes < 0 or not size_exprs:
        return remaining_bytes >= 0
    return df.selectExpr(" + ".join(size_exprs)).first()[0] <= remaining_bytes


@dataclass(frozen=True)
class KeyStats:
    """Statistics on a batch's key columns, collected in a single pass.

    Attributes:
        never_null: The columns that contain no nulls.
        condition: A SQL predicate that every row satisfies, simple enough to push down to any
            source to skip partitions, row groups or index pages.
        hot_keys: Hot key fingerprints for :func:`hot_key_test`, if hot key detection ran.
    """

    row_count: int
    never_null: tuple[str, ...]
    condition: str
    hot_keys: Collection[int] | None = None

    @classmethod
    def of(cls, keys_df: DataFrame, joined_to: DataFrame | None = None) -> KeyStats:
        """Collect statistics, also detecting hot keys if ``joined_to`` gives the other side's keys."""
        agg_exprs = ["count(*)"]
        for field in keys_df.schema:
            name = quoted(field.name)
            bounded = name if isinstance(field.dataType, BOUNDED_TYPES) else "NULL"
            agg_exprs.append(
                f"struct(count_if({name} IS NULL), string(min({bounded})), string(max({bounded})))"
            )
        if joined_to is None:
            totals = keys_df.selectExpr(*agg_exprs).first()
            hot_keys = None
        else:
            totals, hot_keys = _collect_totals_and_hot_keys(
                keys_df, agg_exprs, joined_to
            )
        row_count, *column_stats = totals or [0]
        if not row_count:
            return cls(0, tuple(keys_df.columns), "false", hot_keys)

        never_null, conditions = [], []
        for field, (null_count, min_value, max_value) in zip(
            keys_df.schema, column_stats
        ):
            name = quoted(field.name)
            sql_type = field.dataType.simpleString()
            if not null_count:
                never_null.append(field.name)
                conditions.append(f"{name} IS NOT NULL")
            if min_value is not None:
                in_range = f"{name} BETWEEN '{min_value}'::{sql_type} AND '{max_value}'::{sql_type}"
                conditions.append(
                    f"({in_range} OR {name} IS NULL)" if null_count else in_range
                )
        condition = " AND ".join(conditions or ["true"])
        return cls(row_count, tuple(never_null), condition, hot_keys)


def hot_key_test(
    *sides: DataFrame,
    joined_to: DataFrame | None = None,
    hot_in_first: Collection[int] | None = None,
) -> Column | None:
    """Build a predicate that matches the hot keys of any side, or return None if there are none.

    A key is hot if it fills at least half a shuffle partition, so a side has at most twice as many
    hot keys as partitions, regardless of row count. All sides must have the same key columns. Keys
    are cast to the common type of ``sides`` and ``joined_to``, so equal keys of different types
    get the same fingerprint.

    The first side is not read if ``hot_in_first`` supplies its hot keys from :class:`KeyStats`.
    """
    num_partitions = get_shuffle_partitions(sides[0].sparkSession)
    fingerprint = _common_type_fingerprint(
        sides if joined_to is None else [*sides, joined_to]
    )
    hot_keys = set(hot_in_first or ())
    if sides_to_sample := sides if hot_in_first is None else sides[1:]:
        # Unlike sample(), a filter runs before the keys are computed, which is costly for hashes.
        samples = [
            side.filter(_is_sampled(side, num_partitions)) for side in sides_to_sample
        ]
        count_dfs = [
            _count_top_fingerprints(df, fingerprint, num_partitions) for df in samples
        ]
        tagged_dfs = (
            df.selectExpr(str(n), "key", "count") for n, df in enumerate(count_dfs)
        )
        counts = reduce(DataFrame.union, tagged_dfs).collect()
        for n in range(len(count_dfs)):
            hot_keys |= _select_hot_keys(
                {key: count for side, key, count in counts if side == n}, num_partitions
            )
    return fingerprint.isin(sorted(hot_keys)) if hot_keys else None


def _collect_totals_and_hot_keys(
    df: DataFrame, agg_exprs: Sequence[str], joined_to: DataFrame
) -> tuple[Row | None, set[int]]:
    """Compute ``agg_exprs`` over all rows (None if empty) and detect hot keys in a single scan."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key = F.when(
        _is_sampled(df, num_partitions), _common_type_fingerprint([df, joined_to])
    )
    counts = _count_top_fingerprints(df, key, num_partitions, agg_exprs).collect()
    totals = next((row["measures"] for row in counts if row["key"] is None), None)
    return totals, _select_hot_keys(
        {row["key"]: row["count"] for row in counts}, num_partitions
    )


def _common_type_fingerprint(sides: Sequence[DataFrame]) -> Column:
    common_schema = reduce(DataFrame.union, sides).schema
    return key_fingerprint(
        column(field.name).try_cast(field.dataType) for field in common_schema
    )


def _is_sampled(df: DataFrame, num_partitions: int) -> Column:
    fraction = (
        num_partitions * SAMPLE_BYTES_PER_PARTITION / max(estimate_size_bytes(df), 1)
    )
    return F.rand(1) < min(max(fraction, MIN_SAMPLE_FRACTION), MAX_SAMPLE_FRACTION)


def _count_top_fingerprints(
    df: DataFrame,
    fingerprint: Column,
    num_partitions: int,
    agg_exprs: Sequence[str] = (),
) -> DataFrame:
    """Count the most frequent fingerprints, adding a grand total row with a null key.

    The total counts only rows that have a fingerprint, but its ``agg_exprs`` cover all rows.
    """
    grouped = df.withColumn(_SAMPLED_KEY, fingerprint).rollup(_SAMPLED_KEY)
    counts_df = grouped.agg(
        F.count(_SAMPLED_KEY),
        F.grouping(_SAMPLED_KEY) == 1,
        F.struct(*map(F.expr, agg_exprs)),
    ).toDF("key", "count", "is_total", "measures")
    frequent_df = counts_df.filter(f"is_total OR count >= {MIN_SAMPLED_ROWS}")
    return frequent_df.orderBy(F.desc("count")).limit(2 * num_partitions + 1)


def _select_hot_keys(counts: Mapping[int | None, int], num_partitions: int) -> set[int]:
    return {
        key
        for key, count in counts.items()
        if 2 * num_partitions * count >= counts[None]
    } - {None}
