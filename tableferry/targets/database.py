"""JDBC target for tables in a relational database."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from tableferry.connections import Database
from tableferry.connections.splits import (
    RANGE_PARTITION_TYPES,
    key_column,
    plan_partition_ranges,
    build_modulo_predicates,
)
from tableferry.functions.names import find_name
from tableferry.scratch import Scratch
from tableferry.targets.base import Target, conform_to_target

log = logging.getLogger(__name__)

RECEIPT_TABLE = "tableferry_loads"
_receipt_table_lock = Lock()


@dataclass(frozen=True)
class DatabaseTarget(Target):
    """A database table. Loads never alter its schema, and omitted columns get their defaults.

    Spark commits JDBC writes per task, so an interrupted job would leave a partial write. Tasks
    therefore write to a staging table, which is copied into the target in a single transaction.
    ``staged=False`` writes directly, for accounts without permission to create tables, at the cost
    of atomicity and label-based idempotency.
    """

    database: Database
    table: str
    staged: bool = True

    @property
    def address(self) -> tuple[str, ...]:
        return self.database.url, self._name.lower()

    @property
    def keeps_labels(self) -> bool:
        return self.staged

    def schema(self, spark: SparkSession) -> StructType | None:
        table_df = self.database.find(spark, self.table)
        return None if table_df is None else table_df.schema

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_by(spark, ())

    def read_by(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """Read in balanced ranges of the table's key, or else a numeric or date column in ``keys``.

        There are no concurrent writers, so the integer columns can safely be used to split a hot
        key, or the whole table, across partitions.
        """
        database = self.database
        df = database.read(spark, self._name)
        quoted_names = {
            field.name: database.quoted(spark, field.name) for field in df.schema
        }
        integer_cols = [
            quoted_names[field.name]
            for field in df.schema
            if _is_integer_type(field.dataType)
        ]
        range_cols = [
            f.name for f in df.schema if isinstance(f.dataType, RANGE_PARTITION_TYPES)
        ]
        candidate_cols = (
            quoted_names[name] for key in keys if (name := find_name(range_cols, key))
        )
        partition_col = key_column(spark, database, self.table) or next(
            candidate_cols, None
        )
        if partition_col and (
            ranges := plan_partition_ranges(
                spark, database, self._name, partition_col, integer_cols
            )
        ):
            return database.read(spark, self._name, ranges.predicates())
        if integer_cols:
            predicates = build_modulo_predicates(
                integer_cols, database.connections(spark)
            )
            return database.read(spark, self._name, predicates)
        log.warning("one task reads %s; set the option partitionColumn", self._name)
        return df

    def has_loaded(self, spark: SparkSession, label: str) -> bool:
        receipts_df = self.database.find(spark, RECEIPT_TABLE) if self.staged else None
        if receipts_df is None:
            return False
        return not receipts_df.filter(f"id = '{self._receipt_id(label)}'").isEmpty()

    def append(self, df: DataFrame, label: str | None = None) -> int:
        if label and self.has_loaded(df.sparkSession, label):
            return 0
        return self._write(df, label, clear=False)

    def overwrite(self, df: DataFrame) -> int:
        return self._write(df, None, clear=True)

    def _write(self, df: DataFrame, label: str | None, clear: bool) -> int:
        spark = df.sparkSession
        schema = self.schema(spark)
        if schema is not None:
            df = conform_to_target(df, schema, fill_missing=False)
        with Scratch(spark) as scratch:
            # Materialize first, so the rows are computed by the whole cluster rather than one task
            # per connection, and are not affected by this write's changes to the database.
            df, row_count = scratch.store(df)
            if schema is None:
                self.database.writer(df.limit(0), self.table, 0).save()
            if not self.staged:
                self._write_directly(df, row_count, clear)
            elif row_count or clear or label:
                self._write_staged(df, row_count, label, clear)
        return row_count

    def _write_directly(self, df: DataFrame, row_count: int, clear: bool) -> None:
        if clear:
            self.database.execute(df.sparkSession, self._clearing)
        self.database.writer(df, self.table, row_count).mode("append").save()

    def _write_staged(
        self, df: DataFrame, row_count: int, label: str | None, clear: bool
    ) -> None:
        spark, database = df.sparkSession, self.database
        staging_table = database.qualify(f"tableferry_{uuid.uuid4().hex[:16]}")
        cols = ", ".join(database.quoted(spark, name) for name in df.columns)
        statements = [self._clearing] if clear else []
        statements.append(
            f"INSERT INTO {self._name} ({cols}) SELECT {cols} FROM {staging_table}"
        )
        if label:
            receipt_table = self._receipt_table(spark)
            statements.append(
                f"INSERT INTO {receipt_table} VALUES ('{self._receipt_id(label)}')"
            )

        database.create_from(df, staging_table, row_count)
        try:
            database.execute(spark, *statements)
        finally:
            database.execute(spark, f"DROP TABLE {staging_table}")

    def _receipt_table(self, spark: SparkSession) -> str:
        receipt_table = self.database.qualify(RECEIPT_TABLE)
        with _receipt_table_lock:
            if self.database.find(spark, receipt_table) is None:
                ddl = f"CREATE TABLE {receipt_table} (id VARCHAR(64) NOT NULL PRIMARY KEY)"
                self.database.execute(spark, ddl)
        return receipt_table

    def _receipt_id(self, label: str) -> str:
        return hashlib.sha256(f"{self._name.lower()} {label}".encode()).hexdigest()

    @property
    def _clearing(self) -> str:
        """SQL to empty the table. ``truncate`` is faster, but some databases cannot roll it back."""
        truncate = str(self.database.option("truncate")).lower() == "true"
        return f"{'TRUNCATE TABLE' if truncate else 'DELETE FROM'} {self._name}"

    @property
    def _name(self) -> str:
        return self.database.qualify(self.table)


def _is_integer_type(dtype: DataType) -> bool:
    return isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and dtype.scale == 0
    )
