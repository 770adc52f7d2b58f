"""Source for tables, views and table functions in the Spark catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableferry.sources.base import Selection, Source


@dataclass(frozen=True)
class CatalogSource(Source):
    """Reads a selection with Spark SQL. ``namespace`` qualifies the table name."""

    selection: Selection
    namespace: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if query := self.selection.query(spark):
            return spark.sql(query)
        return spark.table(
            ".".join(filter(None, [self.namespace, self.selection.table]))
        )
