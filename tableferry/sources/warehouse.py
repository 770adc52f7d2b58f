"""Source for Snowflake tables, table functions and queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableferry.connections import Warehouse
from tableferry.sources.base import Selection, Source
from tableferry.sources.database import DatabaseSource


@dataclass(frozen=True)
class WarehouseSource(Source):
    """Reads a selection that is pushed down to the Snowflake warehouse."""

    warehouse: Warehouse
    selection: Selection

    def read(self, spark: SparkSession) -> DataFrame:
        if database := self.warehouse.over_jdbc:
            return DatabaseSource(database, self.selection).read(spark)
        reader = self.warehouse.reader(spark)
        if query := self.selection.query(spark, "TABLE({})"):
            return reader.option("query", query).load()
        return reader.option("dbtable", self.selection.table).load()
