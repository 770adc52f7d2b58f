"""Snowflake table targets."""

from __future__ import annotations

import re
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.connections import Warehouse
from tableferry.scratch import Scratch
from tableferry.targets.base import Target, conform_to_target
from tableferry.targets.database import DatabaseTarget

# Matches Snowflake's error message for a missing table.
MISSING_TABLE_PATTERN = re.compile(r"(Object|Table) '[^']*' does not exist")


def warehouse_target(warehouse: Warehouse, table: str) -> Target:
    """Return a JDBC or Spark connector target, depending on the warehouse options."""
    if database := warehouse.over_jdbc:
        return DatabaseTarget(database, table)
    return ConnectorTarget(warehouse, table)


@dataclass(frozen=True)
class ConnectorTarget(Target):
    """A table written through the Spark connector, which stages files and bulk loads them."""

    warehouse: Warehouse
    table: str

    @property
    def address(self) -> tuple[str, ...]:
        options = self.warehouse.connector_options
        parts = [options.get(name, "") for name in ("sfURL", "sfDatabase", "sfSchema")]
        return tuple(part.lower() for part in [*parts, self.table])

    def schema(self, spark: SparkSession) -> StructType | None:
        try:
            return self.read(spark).schema
        except (Py4JJavaError, PySparkException) as error:
            if MISSING_TABLE_PATTERN.search(str(error)):
                return None
            raise

    def read(self, spark: SparkSession) -> DataFrame:
        return self.warehouse.reader(spark).option("dbtable", self.table).load()

    def append(self, df: DataFrame, label: str | None = None) -> int:
        return self._write(df, "append")

    def overwrite(self, df: DataFrame) -> int:
        return self._write(df, "overwrite", truncate_table="on", usestagingtable="off")

    def _write(self, df: DataFrame, mode: str, **options: str) -> int:
        schema = self.schema(df.sparkSession)
        if schema is None:
            # A table the account cannot access also appears missing; this mode won't append to it.
            mode, options = "errorifexists", {}
        else:
            df = conform_to_target(df, schema, fill_missing=False)
        with Scratch(df.sparkSession) as scratch:
            df, count = scratch.store(df)
            self.warehouse.writer(df, self.table).options(**options).mode(mode).save()
        return count
