"""Replay historical data through a streaming job as a series of simulated deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.names import column
from tableferry.scratch import create_work_folder
from tableferry.sources import FileSource
from tableferry.storage import join_uri

# Number of distinct column values sampled to estimate the range boundaries between deliveries.
BOUNDARY_SAMPLE_SIZE = 1000


def assign_deliveries_by_range(
    df: DataFrame, col_name: str, num_deliveries: int
) -> Column:
    """Assign delivery numbers by column range, with a similar number of distinct values in each."""
    col = column(col_name)
    sample_rows = (
        df.select(col)
        .dropna()
        .distinct()
        .orderBy(F.xxhash64(col))
        .take(BOUNDARY_SAMPLE_SIZE)
    )
    values = sorted(row[0] for row in sample_rows)
    bounds = [
        values[len(values) * n // num_deliveries]
        for n in range(1, num_deliveries)
        if values
    ]
    return sum(
        (F.when(col >= F.lit(bound), 1).otherwise(0) for bound in bounds), F.lit(0)
    )


def assign_deliveries_by_hash(col_name: str, num_deliveries: int) -> Column:
    """Assign delivery numbers by column hash: equal values arrive together, in arbitrary order."""
    return F.pmod(F.xxhash64(column(col_name)), F.lit(num_deliveries))


def replay(
    df: DataFrame,
    delivery_expr: Column,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    """Split ``df`` by ``delivery_expr``, then stream each delivery through a landing folder in order.

    ``start_query`` takes the streaming DataFrame and a checkpoint location, and starts a query that
    stops after processing the available data. The query is restarted from its checkpoint for each
    delivery, so it never reads a partial delivery.
    """
    spark = df.sparkSession
    folder = create_work_folder(spark)
    staging_uri = join_uri(folder.uri, "waiting")
    landing_uri = join_uri(folder.uri, "watched")
    source = FileSource(
        landing_uri, options={"recursiveFileLookup": "true"}, schema=df.schema
    )
    try:
        df.withColumn("delivery", delivery_expr).write.partitionBy("delivery").parquet(
            staging_uri
        )
        if not folder.visible_names(staging_uri):
            # Write one delivery even for empty input, so that the job creates its targets.
            df.write.parquet(join_uri(staging_uri, "delivery=0"))
        for name in sorted(
            folder.visible_names(staging_uri), key=lambda n: int(n.partition("=")[2])
        ):
            folder.move(
                join_uri(staging_uri, name),
                join_uri(landing_uri, name.replace("=", "-")),
            )
            start_query(
                source.stream(spark), join_uri(folder.uri, "progress")
            ).awaitTermination()
    finally:
        folder.remove()
