"""Base class and helpers shared by all targets."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tableferry.errors import SchemaMismatch
from tableferry.functions.hashing import HashMetadata
from tableferry.functions.names import find_name, quoted, resolve_names
from tableferry.operators.columns import conform_to_schema

# Spark's placeholder for both null and the empty string in partition folder names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
EMPTY_PARTITION_ERROR = "empty text in a partition column would be stored as null"


class Target(ABC):
    """A destination table, created on first write. Concurrent writers are not supported."""

    @property
    @abstractmethod
    def address(self) -> tuple[str, ...]:
        """Canonical identifier of the underlying table. The last element is the table name."""

    @property
    def keeps_labels(self) -> bool:
        """Whether an append's ``label``, such as a batch ID, commits atomically with its rows.

        If so, the target ignores a second append with the same label, making retries idempotent.
        """
        return False

    @property
    def is_bucketed(self) -> bool:
        """Whether the table is bucketed, which lets joins avoid a shuffle."""
        return False

    @abstractmethod
    def schema(self, spark: SparkSession) -> StructType | None:
        """Return the table schema, or None if the table does not exist.

        An unreadable table must raise an error, since treating it as empty would load duplicates.
        """

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append ``df``, matching columns by name, and return the number of rows written."""

    @abstractmethod
    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""

    def read_by(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """Read the table, optimising for a comparison on ``keys``."""
        return self.read(spark)

    def read_if_exists(self, spark: SparkSession) -> DataFrame | None:
        return None if self.schema(spark) is None else self.read(spark)

    def has_loaded(self, spark: SparkSession, label: str) -> bool:
        """Return whether an append with this label is known to have committed."""
        return False

    def hash_record(self, spark: SparkSession) -> HashMetadata | None:
        """Return the metadata describing what all hashes in the table cover, if it is stored."""
        return None

    def writing_hashes(self, hash_metadata: HashMetadata | None) -> Target:
        """Return this target configured to write rows whose hashes all match ``hash_metadata``."""
        return self

    def add_columns(self, spark: SparkSession, fields: Sequence[StructField]) -> None:
        """Add columns to the table. Existing rows get null values.

        Targets in external systems raise, because only the table owner should alter the schema.
        """
        names = ", ".join(field.name for field in fields)
        raise SchemaMismatch(
            f"have the owner of {self.address[-1]} add the columns {names}"
        )


def build_invalid_partition_predicate(
    df: DataFrame, partition_by: Sequence[str]
) -> str | None:
    """Build a SQL predicate for partition strings that read back as null, or None if none can."""
    names = resolve_names(df.columns, partition_by)
    string_cols = [
        quoted(name)
        for name in names
        if isinstance(df.schema[name].dataType, StringType)
    ]
    return (
        " OR ".join(f"{name} IN ('', '{NULL_PARTITION_VALUE}')" for name in string_cols)
        or None
    )


def conform_to_target(
    df: DataFrame, schema: StructType, fill_missing: bool
) -> DataFrame:
    """Conform ``df`` to the target schema, raising on extra columns instead of dropping them."""
    extra_cols = [name for name in df.columns if not find_name(schema.names, name)]
    if extra_cols:
        raise SchemaMismatch(f"the target has no column {', '.join(extra_cols)}")
    return conform_to_schema(df, schema, fill_missing)
