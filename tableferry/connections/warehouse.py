"""Snowflake connection settings: account, database, schema and virtual warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from tableferry.connections.database import Database

CONNECTOR = "net.snowflake.spark.snowflake"


@dataclass(frozen=True)
class Warehouse:
    """Snowflake account ``options`` and the database, schema and virtual warehouse to use.

    With the ``sfURL`` option, data is transferred in bulk through the Snowflake Spark connector.
    With a JDBC ``url`` instead, plain JDBC is used, which is slower but has no dependencies tied
    to the cluster's Spark version.
    """

    options: Mapping[str, str] = field(repr=False)
    database: str | None = None
    schema: str | None = None
    compute: str | None = None
    connector: str = CONNECTOR

    @property
    def over_jdbc(self) -> Database | None:
        """The equivalent JDBC ``Database``, or None if no JDBC URL is configured."""
        if not self.options.get("url", "").startswith("jdbc:"):
            return None
        context = _given(db=self.database, schema=self.schema, warehouse=self.compute)
        return Database({**self.options, **context}, schema=self.schema)

    @property
    def connector_options(self) -> dict[str, str]:
        context = _given(
            sfDatabase=self.database, sfSchema=self.schema, sfWarehouse=self.compute
        )
        return {**self.options, **context}

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.connector).options(**self.connector_options)

    def writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        # By default, the connector maps columns by position.
        options = {"column_mapping": "name", **self.connector_options, "dbtable": table}
        return df.write.format(self.connector).options(**options)


def _given(**options: str | None) -> dict[str, str]:
    return {name: value for name, value in options.items() if value}
