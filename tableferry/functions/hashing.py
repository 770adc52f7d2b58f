"""Deterministic row hashes that are stable across loads."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from tableferry.functions.dates import to_utc_timestamp_ntz
from tableferry.functions.names import column, quoted

NULL_MARKER = "N"
NESTED_TYPES = (StructType, ArrayType, MapType)


@dataclass(frozen=True)
class HashMetadata:
    """Describes a :func:`row_hash` column: ``covers`` lists the hashed column names and types."""

    column: str
    covers: str

    @classmethod
    def of(cls, name: str, fields: Iterable[StructField]) -> HashMetadata:
        field_ddls = (
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
        )
        return cls(name.lower(), ", ".join(field_ddls).lower())


def row_hash(fields: Iterable[StructField]) -> Column:
    """Return the SHA-256 hash of the given columns as 64 hex digits. The result is never null.

    Values are encoded as ``<length>:<text>`` and nulls as ``N``, so nulls and column boundaries
    are unambiguous. The contents of structs, arrays and maps are enclosed in brackets.
    """
    encoded = [_encode(column(field.name), field.dataType) for field in fields]
    # The fallback is never used; it marks the result non-nullable so comparisons skip null checks.
    return F.coalesce(F.sha2(F.concat(*encoded), 256), F.lit(""))


def short_digest(full_hash: Column) -> Column:
    """Truncate a :func:`row_hash` to 128 bits: a quarter of the size, and still a safe join key."""
    return F.coalesce(F.unhex(F.substring(full_hash, 1, 32)), F.lit(b""))


def key_fingerprint(keys: Iterable[str | Column]) -> Column:
    """Return a fast 64-bit hash of the key columns, for uses that tolerate rare collisions."""
    values = [column(key) if isinstance(key, str) else key for key in keys]
    # xxhash64 skips nulls, so without null flags (a, null) and (null, a) would collide.
    return F.xxhash64(*(part for value in values for part in (value, value.isNull())))


def _encode(value: Column, dtype: DataType) -> Column:
    text = _text(value, dtype)
    if isinstance(dtype, NESTED_TYPES):
        encoded = F.when(value.isNotNull(), F.concat(F.lit("["), text, F.lit("]")))
    else:
        encoded = F.concat(F.length(text).cast("string"), F.lit(":"), text)
    return F.coalesce(encoded, F.lit(NULL_MARKER))


def _text(value: Column, dtype: DataType) -> Column:
    """Serialize to a canonical string that is unique to each distinct value of ``dtype``."""
    if isinstance(dtype, StructType):
        return F.concat(
            *(_encode(value[field.name], field.dataType) for field in dtype)
        )
    if isinstance(dtype, ArrayType):
        return F.array_join(
            F.transform(value, lambda item: _encode(item, dtype.elementType)), ""
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        entries = F.transform(
            F.map_entries(value), lambda item: _encode(item, entry_type)
        )
        return F.array_join(F.sort_array(entries), "")
    if isinstance(dtype, BinaryType):
        return F.hex(value)
    if isinstance(dtype, TimestampType):
        value = to_utc_timestamp_ntz(value)
    elif isinstance(dtype, (FloatType, DoubleType)):
        # Adding zero normalizes -0.0 to 0.0, since the two compare equal.
        value = value + F.lit(0).cast(dtype)
    return value.try_cast("string")
