"""Find the distinct dates or datasets used to split a load into separate writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import LoadError
from tableferry.functions.names import column


def get_slice_names(
    df: DataFrame, slice_col: str, max_slices: int | None = None
) -> list[str]:
    """Return the sorted distinct values of ``slice_col`` as strings.

    Strings let dates and timestamps round-trip through Python without time zone conversion.
    Exceeding ``max_slices`` raises an error, since the wrong column was probably specified.
    """
    sorted_df = df.select(column(slice_col)).distinct().orderBy(column(slice_col))
    names_df = sorted_df.select(column(slice_col).cast("string"))
    names = [
        name
        for (name,) in (
            names_df.collect() if max_slices is None else names_df.take(max_slices + 1)
        )
    ]
    if None in names:
        raise LoadError(
            f"some rows have no {slice_col}; filter them out or give them one"
        )
    if max_slices is not None and len(names) > max_slices:
        raise LoadError(f"{slice_col} has too many values to load them one by one")
    return names


def get_extract_dates(
    df: DataFrame, date_col: str, max_dates: int | None = None
) -> dict[str, Column]:
    """Map each distinct ``date_col`` value, as a string, to a typed literal, oldest first."""
    date_type = df.select(column(date_col)).schema[0].dataType
    return {
        date: F.lit(date).cast(date_type)
        for date in get_slice_names(df, date_col, max_dates)
    }
