"""Incrementally extract the rows that have changed since the target was last loaded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column


@dataclass(frozen=True)
class Watermark:
    """A column that increases with every change, such as a last-updated timestamp.

    The high watermark is read from the target itself, so there is no separate state to lose. To
    capture late-arriving rows, set ``look_back`` to a SQL expression to subtract, such as
    ``INTERVAL 72 HOURS``. Rows that arrive later than that, or are null in the column, are missed.
    """

    column: str
    look_back: str | None = None

    def is_recent(self, stored_df: DataFrame | None) -> Column:
        """Return a predicate for rows past the watermark, with a literal bound for pushdown."""
        change_column = column(self.column)
        if stored_df is None:
            return change_column.isNotNull()
        watermark = (
            F.max(change_column) - F.expr(self.look_back)
            if self.look_back
            else F.max(change_column)
        )
        watermark_df = stored_df.agg(watermark.alias("mark"))
        data_type = watermark_df.schema[0].dataType
        # Include the UTC offset: session-local times are ambiguous when daylight saving time ends.
        has_tz = data_type.typeName() == "timestamp"
        text = (
            F.date_format("mark", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
            if has_tz
            else F.col("mark")
        )
        (since,) = watermark_df.select(text.cast("string")).first()
        return (
            change_column.isNotNull()
            if since is None
            else change_column > F.lit(since).cast(data_type)
        )
