"""Target for tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tableferry.errors import LoadError, SettingsError
from tableferry.functions.names import columns
from tableferry.scratch import RowCounter
from tableferry.targets.base import (
    EMPTY_PARTITION_ERROR,
    Target,
    conform_to_target,
    build_invalid_partition_predicate,
)


@dataclass(frozen=True)
class CatalogTarget(Target):
    """A catalog table. Commit semantics depend on the table format.

    ``options`` (such as ``path``) and ``partition_by`` apply when the table is created.
    If the table is bucketed by all the columns that its delta loads compare, it is not shuffled
    for batches without null or hot keys.
    """

    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 0

    def __post_init__(self):
        if bool(self.bucket_by) != self.is_bucketed:
            raise SettingsError(
                "a bucketed target needs both its columns and a number of buckets"
            )

    @property
    def address(self) -> tuple[str, ...]:
        return "catalog", self.table.lower()

    @property
    def is_bucketed(self) -> bool:
        return self.buckets > 0

    def schema(self, spark: SparkSession) -> StructType | None:
        return (
            self.read(spark).schema if spark.catalog.tableExists(self.table) else None
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table)

    def append(self, df: DataFrame, label: str | None = None) -> int:
        return self._write(df, overwrite=False)

    def overwrite(self, df: DataFrame) -> int:
        return self._write(df, overwrite=True)

    def add_columns(self, spark: SparkSession, fields: Sequence[StructField]) -> None:
        ddl = StructType(list(fields)).toNullable().toDDL()
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({ddl})", {"name": self.table}
        )

    def _write(self, df: DataFrame, overwrite: bool) -> int:
        schema = self.schema(df.sparkSession)
        if schema is not None:
            df = conform_to_target(df, schema, fill_missing=True)
        invalid_partition_predicate = build_invalid_partition_predicate(
            df, self.partition_by
        )
        if (
            invalid_partition_predicate
            and not df.filter(invalid_partition_predicate).isEmpty()
        ):
            raise LoadError(EMPTY_PARTITION_ERROR)
        if self.buckets:
            # Rebalance to avoid writing one file per task per bucket. Skewed buckets are split.
            df = df.hint("rebalance", self.buckets, *columns(self.bucket_by))
        counter = RowCounter(df)
        if schema is None:
            self._create(counter.rows)
        else:
            counter.rows.write.insertInto(self.table, overwrite)
        return counter.count

    def _create(self, df: DataFrame) -> None:
        writer = df.write.options(**self.options).partitionBy(*self.partition_by)
        if self.buckets:
            writer = writer.bucketBy(self.buckets, *self.bucket_by).sortBy(
                *self.bucket_by
            )
        writer.saveAsTable(self.table)
