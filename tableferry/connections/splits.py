"""Partitioning strategies for parallel JDBC reads. By default, Spark uses a single partition.

Each strategy produces SQL predicates such that every row matches exactly one, including rows with
null or out-of-bounds values. Tasks use separate connections, so the partition column must not be
updated during the read.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.connections.database import Database
from tableferry.errors import SettingsError

SplitPoint = int | dt.date | str | None

RANGE_PARTITION_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)
# Any string prefix is a valid split point, so truncate before characters a database might unescape.
_SAFE_PREFIX_PATTERN = re.compile(r"[^\\{}\x00-\x1f]{0,200}")


@dataclass(frozen=True)
class Ranges:
    """Range partitioning on a numeric, date, timestamp or string column, one task per range.

    On skewed data, equal-width ranges put most rows in one partition; using quantiles as
    ``split_points`` balances them. A hot key appears as a repeated split point, and its rows are
    distributed across that many partitions using the integer columns in ``spread_by``. Nulls go
    in the last range unless None is a split point. Column names must use the database's syntax,
    and string split points must follow its collation order.
    """

    column: str
    split_points: Sequence[SplitPoint]
    spread_by: Sequence[str] = ()

    def predicates(self) -> list[str]:
        bucket_counts = Counter(self.split_points)
        null_buckets = bucket_counts.pop(None, 0)
        is_string = any(isinstance(point, str) for point in bucket_counts)
        predicates = []
        lower_bound = f"{self.column} IS NOT NULL"
        for point in bucket_counts if is_string else sorted(bucket_counts):
            range_predicate = (
                f"{lower_bound} AND {self.column} <= {_to_jdbc_literal(point)}"
            )
            predicates += self._shared(range_predicate, bucket_counts[point])
            # The collation is unknown, so each string range explicitly excludes all earlier ones.
            prefix = f"{lower_bound} AND " if is_string else ""
            lower_bound = f"{prefix}{self.column} > {_to_jdbc_literal(point)}"
        if null_buckets:
            return [
                *predicates,
                lower_bound,
                *self._shared(f"{self.column} IS NULL", null_buckets),
            ]
        return [*predicates, f"{lower_bound} OR {self.column} IS NULL"]

    def _shared(self, predicate: str, num_buckets: int) -> list[str]:
        if num_buckets == 1 or not self.spread_by:
            return [predicate]
        return [
            f"{predicate} AND {p}"
            for p in build_modulo_predicates(self.spread_by, num_buckets)
        ]


def plan_partition_ranges(
    spark: SparkSession,
    database: Database,
    relation: str,
    column: str,
    spread_by: Sequence[str] = (),
) -> Ranges | None:
    """Plan about one range per connection, or return None if ``column`` has an unsupported type.

    The ``splitPoints`` option sets explicit boundaries, while ``lowerBound`` and ``upperBound``
    produce equal-width ranges. Otherwise, quantiles are computed in the database, which requires
    one sorted scan of the column. The ``spreadColumns`` option overrides ``spread_by``. Both list
    options are semicolon-separated.
    """
    schema_query = f"(SELECT {column} AS split_value FROM {relation}) probed"
    dtype = database.read(spark, schema_query).schema[0].dataType
    if not isinstance(dtype, (*RANGE_PARTITION_TYPES, StringType)):
        return None
    bounds = [database.option("lowerBound"), database.option("upperBound")]
    num_partitions = database.connections(spark)
    if configured_points := _listed(database, "splitPoints"):
        points = [_parse_split_point(text, dtype) for text in configured_points]
    elif None not in bounds and isinstance(dtype, RANGE_PARTITION_TYPES):
        low, high = (_parse_split_point(bound, dtype) for bound in bounds)
        points = [
            low + (high - low) * i // num_partitions for i in range(1, num_partitions)
        ]
    else:
        quantiles = _compute_quantiles(
            spark, database, relation, column, num_partitions
        )
        points = [_parse_split_point(text, dtype) for text in quantiles]
    return Ranges(column, points, _listed(database, "spreadColumns") or spread_by)


def key_column(spark: SparkSession, database: Database, table: str) -> str | None:
    """Return ``partitionColumn`` if set, otherwise the first primary key column, if any."""
    if column := database.option("partitionColumn"):
        return column
    key = database.leading_key(spark, table)
    return key and database.quoted(spark, key)


def build_modulo_predicates(columns: Sequence[str], num_buckets: int) -> list[str]:
    """Build predicates that bucket rows by integer columns, regardless of their value range.

    Only one of the columns needs to vary.
    """
    # Distinct multipliers prevent correlated columns from cancelling out.
    terms = [
        f"{2**i % 251} * {{fn MOD(COALESCE({column}, 0), 32749)}}"
        for i, column in enumerate(columns)
    ]
    remainder = f"ABS({{fn MOD({{fn MOD({' + '.join(terms)}, 1009)}}, {num_buckets})}})"
    return [f"{remainder} = {bucket}" for bucket in range(num_buckets)]


def _compute_quantiles(
    spark: SparkSession,
    database: Database,
    relation: str,
    column: str,
    num_partitions: int,
) -> list[str | None]:
    """Return quantile boundaries as strings, plus one None per partition of null values."""
    count_query = f"(SELECT COUNT(*) AS all_rows, COUNT({column}) AS filled FROM {relation}) tally"
    total_rows, non_null_rows = map(int, database.read(spark, count_query).first())
    stride = max(1, -(-total_rows // num_partitions))
    values = (
        f"SELECT {column} AS split_value FROM {relation} WHERE {column} IS NOT NULL"
    )
    order_by = "ORDER BY split_value"
    if database.url.startswith("jdbc:derby:"):
        # Derby's ROW_NUMBER() only follows input order, so sort in the subquery instead.
        values, order_by = f"{values} {order_by}", ""
    ranked = f"SELECT split_value, ROW_NUMBER() OVER ({order_by}) AS split_no FROM ({values}) v"
    ranks = ", ".join(map(str, range(0, non_null_rows + 1, stride)))
    bounds = database.read(
        spark, f"(SELECT * FROM ({ranked}) n WHERE split_no IN ({ranks})) cuts"
    )
    bounds = sorted(bounds.selectExpr("split_no", "string(split_value)").collect())
    return [text for _, text in bounds] + [None] * round(
        (total_rows - non_null_rows) / stride
    )


def _listed(database: Database, option: str) -> list[str]:
    return list(
        filter(None, map(str.strip, str(database.option(option) or "").split(";")))
    )


def _parse_split_point(text: str | None, dtype: DataType) -> SplitPoint:
    if text is None:
        return None
    if isinstance(dtype, StringType):
        return _SAFE_PREFIX_PATTERN.match(text)[0]
    try:
        if isinstance(dtype, NumericType):
            return int(Decimal(text))
        return (dt.date if dtype == DateType() else dt.datetime).fromisoformat(text)
    except (ValueError, ArithmeticError):
        raise SettingsError(
            f"cannot split a read of {dtype.simpleString()} at {text}"
        ) from None


def _to_jdbc_literal(point: SplitPoint) -> str:
    """Format a split point as a SQL literal, using JDBC escape syntax for portability."""
    if isinstance(point, str):
        return "'" + point.replace("'", "''") + "'"
    if isinstance(point, dt.datetime):
        return f"{{ts '{point}'}}"
    return f"{{d '{point}'}}" if isinstance(point, dt.date) else str(point)
