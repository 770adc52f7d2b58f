"""Prepare columns for a target. Each operator is one projection and supports batch and streaming."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tableferry.errors import SchemaMismatch
from tableferry.functions.casting import (
    checked_cast,
    lenient_cast,
    get_char_length,
    same_type,
)
from tableferry.functions.dates import parse_datetime
from tableferry.functions.hashing import row_hash
from tableferry.functions.names import column, columns, find_name, quoted, resolve_names


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Apply all renames at once, so that two columns can swap names. Unknown names are skipped."""
    if not renames:
        return df
    new_names = [
        renames.get(find_name(list(renames), name), name) for name in df.columns
    ]
    if len({name.lower() for name in new_names}) < len(new_names):
        raise SchemaMismatch(
            f"renaming gives two columns the same name: {', '.join(new_names)}"
        )
    return df.toDF(*new_names)


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast the listed columns, preserving column order and using the names' casing from ``types``.

    Unknown names are skipped, so one mapping can be reused across datasets. A value that cannot be
    cast becomes null, or fails the job if ``strict`` is set.
    """
    casts = {}
    for name, ddl in types.items():
        if source_name := find_name(df.columns, name):
            cast_args = (
                column(source_name),
                df.schema[source_name].dataType,
                DataType.fromDDL(ddl),
            )
            cast_expr = (
                checked_cast(*cast_args, name) if strict else lenient_cast(*cast_args)
            )
            casts[source_name] = cast_expr.alias(name)
    return _replace_columns(df, casts)


def parse_datetime_columns(df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Parse dates and timestamps using one pattern per column. Unparseable values become null.

    Unknown names and columns that already have a date or timestamp type are skipped.
    """
    parsed = {}
    for name, pattern in patterns.items():
        source_name = find_name(df.columns, name)
        if source_name and not df.schema[source_name].dataType.typeName().startswith(
            ("date", "timestamp")
        ):
            text = column(source_name).cast(StringType())
            parsed[source_name] = parse_datetime(text, pattern).alias(source_name)
    return _replace_columns(df, parsed)


def add_constant_columns(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add literal columns, such as a batch id."""
    if not constants:
        return df
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def add_row_hash(
    df: DataFrame, hashed_columns: Sequence[str] = (), name: str = "row_hash"
) -> DataFrame:
    """Add or recompute a row hash over ``hashed_columns`` (all other columns by default)."""
    hashed_columns = hashed_columns or [
        c for c in df.columns if c.lower() != name.lower()
    ]
    fields = [df.schema[c] for c in resolve_names(df.columns, hashed_columns)]
    return df.withColumn(name, row_hash(fields))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``, if present. An invalid value fails the job."""
    casts = {}
    for field in df.schema:
        target_name = find_name(schema.names, field.name)
        if not target_name:
            continue
        target_type = schema[target_name].dataType
        char_length = get_char_length(schema[target_name])
        if char_length or not same_type(field.dataType, target_type):
            value = checked_cast(
                column(field.name), field.dataType, target_type, target_name
            )
            if char_length:
                value = F.rpad(
                    value, F.greatest(F.length(value), F.lit(char_length)), " "
                )
            casts[field.name] = value.alias(field.name)
    return _replace_columns(df, casts)


def conform_to_schema(
    df: DataFrame, schema: StructType, fill_missing: bool = True
) -> DataFrame:
    """Match the target schema's column order, casing and types, dropping extra columns.

    Target-only columns are filled with nulls if ``fill_missing`` is set. Otherwise they are omitted
    so that a database can apply its defaults.
    """
    cast_df = cast_to_schema(df, schema)
    if cast_df.columns == schema.names:
        return cast_df
    projection = []
    for field in schema:
        if source_name := find_name(cast_df.columns, field.name):
            projection.append(column(source_name).alias(field.name))
        elif fill_missing:
            projection.append(F.lit(None).cast(field.dataType).alias(field.name))
    return cast_df.select(*projection)


def tag_added_fields(
    fields: Sequence[StructField], schema: StructType
) -> list[StructField]:
    """Tag each new field with a comment that records the table's previous column count."""
    metadata = {"comment": f"added to a table of {len(schema)} columns"}
    return [
        StructField(field.name, field.dataType, metadata=metadata) for field in fields
    ]


def get_previous_column_counts(schema: StructType) -> list[int]:
    """Return the previous column counts recorded by :func:`tag_added_fields`, in ascending order."""
    comments = "\n".join(str(field.metadata.get("comment")) for field in schema)
    return sorted(
        set(map(int, re.findall(r"added to a table of (\d+) columns", comments)))
    )


def flatten(df: DataFrame, array_column: str, position_column: str) -> DataFrame:
    """Explode ``array_column`` into one row per element, and flatten structs into columns.

    ``position_column`` holds the 1-based element index. A null or empty array yields one row with a
    null element and position, so no source row is lost.
    """
    (array_column,) = resolve_names(df.columns, [array_column])
    other_columns = columns(name for name in df.columns if name != array_column)
    exploded_df = df.select(
        *other_columns,
        F.posexplode_outer(column(array_column)).alias(position_column, array_column),
    )
    return flatten_structs(
        exploded_df.withColumn(position_column, column(position_column) + 1)
    )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively replace each struct column with its fields as top-level columns."""
    while struct_columns := {
        f.name for f in df.schema if isinstance(f.dataType, StructType)
    }:
        df = df.select(
            *(quoted(c) + (".*" if c in struct_columns else "") for c in df.columns)
        )
    return df


def _replace_columns(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    if not replacements:
        return df
    return df.select(*(replacements.get(name, quoted(name)) for name in df.columns))
