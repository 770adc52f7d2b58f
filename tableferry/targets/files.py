"""A table stored as a plain directory of files that any tool can read."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tableferry.errors import LoadError, SettingsError, TargetMissing
from tableferry.functions.hashing import HashMetadata
from tableferry.functions.names import columns, find_name
from tableferry.scratch import RowCounter
from tableferry.sources.files import (
    FileSource,
    get_lossless_read_options,
    get_lossless_write_options,
)
from tableferry.storage import (
    WrittenFileRegistry,
    ManagedFolder,
    join_uri,
    to_spark_uri,
)
from tableferry.targets.base import (
    EMPTY_PARTITION_ERROR,
    NULL_PARTITION_VALUE,
    Target,
    conform_to_target,
    build_invalid_partition_predicate,
)
from tableferry.targets.commits import (
    SCHEMA_FILE,
    CommitReceipt,
    TableFolder,
    serialize_schema,
)

FILE_COLUMN = "_tableferry_file"

_written_in_this_run = WrittenFileRegistry()


@dataclass(frozen=True)
class FileTarget(Target):
    """A directory of files in a single format, partitioned by the ``partition_by`` columns.

    A failed write leaves the table unchanged. A commit interrupted while moving files into place
    is completed the next time this class is used, so only the table's writer should use this
    class; other consumers should use Spark's reader. An existing table keeps its partitioning.

    Each task writes one file per partition it has rows for, which suits ordered input such as
    extracts by date. For unordered input, ``gather`` adds a shuffle to produce fewer files.

    Replaced files are archived inside the table directory. With ``keep_replaced`` disabled, those
    written by the current run are deleted instead, so repeated upserts do not accumulate copies.
    Files from earlier runs are never deleted; ``leftovers`` lists them.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partition_by: Sequence[str] = ()
    gather: bool = False
    keep_replaced: bool = True
    written_hashes: HashMetadata | None = field(default=None, repr=False, compare=False)

    @property
    def address(self) -> tuple[str, ...]:
        return (to_spark_uri(self.path).rstrip("/"),)

    @property
    def keeps_labels(self) -> bool:
        return True

    def open(self, spark: SparkSession) -> TableFolder:
        folder = TableFolder(spark, to_spark_uri(self.path))
        folder.finish_interrupted()
        return folder

    def create(self, spark: SparkSession, schema: StructType | str) -> FileTarget:
        """Create an empty table if none exists, and return this target."""
        folder = self.open(spark)
        if self._schema(spark, folder) is None:
            declared_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            folder.files.write_text(
                join_uri(folder.uri, SCHEMA_FILE), serialize_schema(declared_schema)
            )
        return self

    def schema(self, spark: SparkSession) -> StructType | None:
        return self._schema(spark, self.open(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        schema = self._existing_schema(spark)
        df = self._scan(spark, schema)
        # Spark puts partition columns last.
        return df if df.columns == schema.names else df.select(*columns(schema.names))

    def read_with_files(
        self, spark: SparkSession, below_bytes: int | None = None
    ) -> DataFrame:
        """Read the table with each row's file path in ``FILE_COLUMN``. Filters on it prune files.

        If ``below_bytes`` is set, only files smaller than that are read.
        """
        schema = self._existing_schema(spark)
        df = self._scan(spark, schema)
        if below_bytes is not None:
            df = df.filter(F.col("_metadata.file_size") < below_bytes)
        return df.select(
            *columns(schema.names), F.col("_metadata.file_path").alias(FILE_COLUMN)
        )

    def has_loaded(self, spark: SparkSession, label: str) -> bool:
        return self.open(spark).has_loaded(label)

    def hash_record(self, spark: SparkSession) -> HashMetadata | None:
        return self.open(spark).hash_record()

    def writing_hashes(self, hash_metadata: HashMetadata | None) -> FileTarget:
        return replace(self, written_hashes=hash_metadata)

    def rewriting(self, spark: SparkSession) -> FileTarget:
        """Return a copy that preserves hash metadata, only for rewriting existing rows unchanged."""
        return self.writing_hashes(self.hash_record(spark))

    def leftovers(self, spark: SparkSession) -> dict[str, int]:
        """Return the size in bytes of each directory that is safe to delete while no load runs."""
        folder = TableFolder(spark, to_spark_uri(self.path))
        return {uri: folder.files.size(uri) for uri in folder.leftovers()}

    def append(self, df: DataFrame, label: str | None = None) -> int:
        return self.replace_files(df, [], label)

    def replace_files(
        self, df: DataFrame, files: Collection[str], label: str | None = None
    ) -> int:
        """Replace the given data files with ``df``, which may be read from this table."""
        folder = self.open(df.sparkSession)
        if label and folder.has_loaded(label):
            return 0
        conformed_df, schema = self._fit(df, folder)
        stage, count = self._stage(conformed_df, folder, self._partitioning(folder))
        hash_metadata = self._hashes_after_adding(df, count, folder)
        self._commit(
            folder,
            stage,
            schema,
            hash_metadata,
            count,
            _get_relative_paths(folder, files),
            label,
        )
        return count

    def write_partitions(
        self,
        partitions: Mapping[str | int | None, DataFrame],
        files: Collection[str] = (),
        label: str | None = None,
    ) -> int:
        """Write pre-partitioned DataFrames in a single commit, replacing ``files``.

        ``partitions`` maps each value of the table's only partition column to a DataFrame, all
        with the same non-partition columns. Rows stream directly into their partition directories,
        whereas Spark would buffer and sort each task's output to partition it.
        """
        first_df = next(iter(partitions.values()))
        folder = self.open(first_df.sparkSession)
        if label and folder.has_loaded(label):
            return 0
        (partition_col,), count = self._partitioning(folder), 0
        data_type = (
            first_df.select(F.coalesce(*map(F.lit, partitions))).schema[0].dataType
        )
        with _staging_folder(folder) as stage:
            for value, df in partitions.items():
                conformed_df, schema = self._fit(
                    df.withColumn(partition_col, F.lit(value).cast(data_type)), folder
                )
                # Spark skips the sort only if the partition column is a non-null literal set last.
                literal = F.lit(NULL_PARTITION_VALUE if value is None else value)
                count += self._save(
                    conformed_df, stage, [partition_col], {partition_col: literal}
                )
        hash_metadata = self._hashes_after_adding(first_df, count, folder)
        self._commit(
            folder,
            stage,
            schema,
            hash_metadata,
            count,
            _get_relative_paths(folder, files),
            label,
        )
        return count

    def overwrite(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the table. ``df`` may be read from it and may have a different schema."""
        folder = self.open(df.sparkSession)
        if label and folder.has_loaded(label):
            return 0
        stage, count = self._stage(
            df, folder, self.partition_by or self._partitioning(folder)
        )
        replaced_paths = [SCHEMA_FILE, *folder.files.visible_names(folder.uri)]
        self._commit(
            folder, stage, df.schema, self.written_hashes, count, replaced_paths, label
        )
        return count

    def overwrite_partitions(self, df: DataFrame) -> int:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        folder = self.open(df.sparkSession)
        partition_by = self._partitioning(folder)
        if not partition_by:
            raise SettingsError(
                "only a partitioned target can be reloaded by partition"
            )
        conformed_df, schema = self._fit(df, folder)
        stage, count = self._stage(conformed_df, folder, partition_by)
        replaced_paths = stage.partition_folders(stage.uri, len(partition_by))
        hash_metadata = self._hashes_after_adding(df, count, folder)
        self._commit(folder, stage, schema, hash_metadata, count, replaced_paths)
        return count

    def add_columns(self, spark: SparkSession, fields: Sequence[StructField]) -> None:
        """Add columns without rewriting data files. Columns missing from a file read as null."""
        evolved_schema = StructType([*self._existing_schema(spark), *fields])
        folder = self.open(spark)
        self._commit(
            folder,
            folder.new_stage(),
            evolved_schema,
            folder.hash_record(),
            0,
            [SCHEMA_FILE],
        )

    def partition_columns(self, spark: SparkSession) -> Sequence[str]:
        """Return the partition columns that the next write will use."""
        return self._partitioning(self.open(spark))

    def partition_values(self, spark: SparkSession) -> list[str]:
        """Return the first partition column's non-null values, parsed from directory names."""
        return list(self._top_partitions(self.open(spark)))

    def drop_partition(self, spark: SparkSession, value: str) -> None:
        """Drop the partition for ``value``, which must be one of :meth:`partition_values`."""
        folder = self.open(spark)
        schema = self._existing_schema(spark)
        partition_dir = self._top_partitions(folder)[value]
        self._commit(
            folder, folder.new_stage(), schema, folder.hash_record(), 0, [partition_dir]
        )

    def _top_partitions(self, folder: TableFolder) -> dict[str, str]:
        dirs_by_value = {
            unquote(n.partition("=")[2]): n
            for n in folder.files.visible_names(folder.uri)
        }
        return {
            value: name
            for value, name in dirs_by_value.items()
            if value not in ("", NULL_PARTITION_VALUE)
        }

    def _partitioning(self, folder: TableFolder) -> Sequence[str]:
        # Spark would silently skip files at a different depth from the table's partitions.
        existing_cols = folder.files.partition_columns(folder.uri)
        if existing_cols is None:
            return self.partition_by
        requested_cols = [name.lower() for name in self.partition_by]
        if requested_cols and requested_cols != [
            name.lower() for name in existing_cols
        ]:
            layout = ", ".join(existing_cols) or "nothing"
            raise SettingsError(f"the table at {self.path} is partitioned by {layout}")
        return existing_cols

    def _stage(
        self, df: DataFrame, folder: TableFolder, partition_by: Sequence[str]
    ) -> tuple[ManagedFolder, int]:
        with _staging_folder(folder) as stage:
            return stage, self._save(df, stage, partition_by)

    def _save(
        self,
        df: DataFrame,
        stage: ManagedFolder,
        partition_by: Sequence[str],
        literals: dict[str, Column] | None = None,
    ) -> int:
        if self.gather:
            # Unlike repartition, rebalance splits a large partition across several tasks.
            df = df.hint("rebalance", *columns(partition_by))
        is_invalid = build_invalid_partition_predicate(df, partition_by)
        invalid_counter = RowCounter(df, is_invalid) if is_invalid else None
        counter = RowCounter(invalid_counter.rows if invalid_counter else df)
        df = counter.rows.withColumns(literals) if literals else counter.rows
        writer = df.write.options(
            **{**get_lossless_write_options(self.format), **self.options}
        )
        writer.save(stage.uri, self.format, "append", list(partition_by))
        if invalid_counter and invalid_counter.count:
            raise LoadError(EMPTY_PARTITION_ERROR)
        return counter.count

    def _hashes_after_adding(
        self, df: DataFrame, count: int, folder: TableFolder
    ) -> HashMetadata | None:
        """Return the hash metadata to commit, or None if new hashes are not declared to match it."""
        if self.written_hashes and folder.files.partition_columns(folder.uri) is None:
            return self.written_hashes
        hash_metadata = folder.hash_record()
        writes_hashes = (
            hash_metadata and count and find_name(df.columns, hash_metadata.column)
        )
        return (
            None
            if writes_hashes and self.written_hashes != hash_metadata
            else hash_metadata
        )

    def _commit(
        self,
        folder: TableFolder,
        stage: ManagedFolder,
        schema: StructType,
        hash_metadata: HashMetadata | None,
        count: int,
        replaced_paths: Sequence[str],
        label: str | None = None,
    ) -> None:
        if SCHEMA_FILE not in replaced_paths and hash_metadata != folder.hash_record():
            replaced_paths = [SCHEMA_FILE, *replaced_paths]
        if not self.keep_replaced:
            _written_in_this_run.claim(stage)
        receipt = CommitReceipt(
            label or stage.name,
            count,
            serialize_schema(schema, hash_metadata),
            replaced_paths,
        )
        folder.commit(stage, receipt)
        if not self.keep_replaced:
            _written_in_this_run.remove_from(folder.files, folder.aside(stage.name))

    def _scan(self, spark: SparkSession, schema: StructType | None) -> DataFrame:
        options = {**get_lossless_read_options(self.format), **self.options}
        return FileSource(self.path, self.format, options, schema).read(spark)

    def _fit(self, df: DataFrame, folder: TableFolder) -> tuple[DataFrame, StructType]:
        """Return ``df`` conformed to the table schema, and that schema with its column comments."""
        schema = self._schema(df.sparkSession, folder)
        if schema is None:
            return df, df.schema
        return conform_to_target(df, schema, fill_missing=True), schema

    def _schema(self, spark: SparkSession, folder: TableFolder) -> StructType | None:
        declared_schema = folder.declared_schema()
        if (
            declared_schema is not None
            or folder.files.partition_columns(folder.uri) is None
        ):
            return declared_schema
        return self._scan(spark, None).schema

    def _existing_schema(self, spark: SparkSession) -> StructType:
        schema = self.schema(spark)
        if schema is None:
            raise TargetMissing(f"there is no table at {self.path}")
        return schema


@contextmanager
def _staging_folder(folder: TableFolder) -> Iterator[ManagedFolder]:
    """Yield a new staging directory, and remove it if the block raises."""
    stage = folder.new_stage()
    try:
        yield stage
    except BaseException:
        stage.remove()
        raise


def _get_relative_paths(folder: TableFolder, files: Collection[str]) -> list[str]:
    """Convert file URIs to paths relative to the table directory."""
    root = folder.files.absolute_path(folder.uri) + "/"
    return [unquote(urlsplit(uri).path).removeprefix(root) for uri in files]
