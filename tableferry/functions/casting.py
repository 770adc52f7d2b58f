"""Casts whose result does not depend on the session's ANSI setting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
)

# Accepted string formats for each target type. \s and \d match ASCII only.
INTEGER_PATTERN = r"^\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?\s*+\z"
BOOLEAN_PATTERN = r"(?i)^\s*+(?:t|true|y|yes|1|f|false|n|no|0)\s*+\z"


def same_type(left: DataType, right: DataType) -> bool:
    """Return whether two data types are equal, ignoring nullability."""
    return left.simpleString() == right.simpleString()


def get_char_length(field: StructField) -> int | None:
    """Return the length of a CHAR(n) column (a plain string in Spark), or None for other types."""
    match = re.fullmatch(
        r"char\((\d+)\)", field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "")
    )
    return int(match[1]) if match else None


def lenient_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value``, returning null for malformed or out-of-range values.

    Casting a string to an integral type truncates any fractional part.
    """
    if same_type(source, target):
        return value
    if isinstance(source, StringType):
        if isinstance(target, IntegralType):
            integer_part = F.substring_index(value, ".", 1)
            return F.when(value.rlike(INTEGER_PATTERN), integer_part.try_cast(target))
        if isinstance(target, DecimalType):
            return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast(target))
        if isinstance(target, BooleanType):
            return F.when(value.rlike(BOOLEAN_PATTERN), value.try_cast(target))
    return value.try_cast(target)


def checked_cast(
    value: Column, source: DataType, target: DataType, name: str
) -> Column:
    """Cast like :func:`lenient_cast`, but fail if a non-null value in ``name`` cannot be cast."""
    if same_type(source, target):
        return value
    cast_error = F.raise_error(
        f"a value of {name} does not fit the type {target.simpleString()}"
    )
    return F.when(
        value.isNotNull(), F.coalesce(lenient_cast(value, source, target), cast_error)
    )
