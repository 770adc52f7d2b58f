"""JDBC source for tables, table functions and queries in a relational database."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableferry.connections import Database, Ranges
from tableferry.connections.splits import key_column, plan_partition_ranges
from tableferry.sources.base import Selection, Source

log = logging.getLogger(__name__)

# Databases that call a table function by its bare name; the others wrap it in TABLE(...).
BARE_FUNCTION_URLS = (
    "jdbc:postgresql:",
    "jdbc:redshift:",
    "jdbc:sqlserver:",
    "jdbc:h2:",
)


@dataclass(frozen=True)
class DatabaseSource(Source):
    """Reads a selection that is pushed down to the database, in the database's SQL dialect.

    The read is partitioned by the first available of: ``predicates`` (each row must match exactly
    one), ``ranges``, or balanced ranges over the ``partitionColumn`` option or the table's primary
    key. No other column is chosen automatically, because a row whose value is updated during the
    read could be missed or read twice.
    """

    database: Database
    selection: Selection
    ranges: Ranges | None = None
    predicates: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        database = self.database
        is_bare_call = database.url.startswith(BARE_FUNCTION_URLS)
        query = self.selection.query(
            spark, "{} result_rows" if is_bare_call else "TABLE({}) result_rows"
        )
        # The newline terminates any comment on the query's last line.
        relation = (
            f"({query}\n) selected" if query else database.qualify(self.selection.table)
        )

        if self.predicates:
            return database.read(spark, relation, self.predicates)
        ranges = self.ranges
        if not ranges:
            partition_col = database.option("partitionColumn")
            partition_col = (
                partition_col if query else key_column(spark, database, relation)
            )
            ranges = partition_col and plan_partition_ranges(
                spark, database, relation, partition_col
            )
        if not ranges:
            log.warning(
                "one task reads %s; set the option partitionColumn", self.selection
            )
            return database.read(spark, relation)
        return database.read(spark, relation, ranges.predicates())
