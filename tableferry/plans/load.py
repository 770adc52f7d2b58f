"""Run a single load: read a dataset, transform it, optionally detect changes, and write it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.errors import SettingsError, TargetExists
from tableferry.functions.names import find_name
from tableferry.operators.columns import (
    add_constant_columns,
    tag_added_fields,
    cast_columns,
    conform_to_schema,
    parse_datetime_columns,
    rename_columns,
)
from tableferry.operators.delta import Delta, get_computed_hash_record, delta_rows
from tableferry.operators.rereading import ensure_rereadable
from tableferry.operators.watermark import Watermark
from tableferry.plans.merges import upsert
from tableferry.scratch import Scratch
from tableferry.sources import Source
from tableferry.targets import FileTarget, Target


class Mode(StrEnum):
    """The write mode for an existing target. Every mode creates the target if it is missing."""

    APPEND = "append"
    DELTA = "delta"
    OVERWRITE = "overwrite"
    IGNORE = "ignore"
    ERROR_IF_EXISTS = "errorifexists"
    RELOAD_PARTITIONS = "reload"
    UPSERT = "upsert"

    @classmethod
    def parse(cls, text: str) -> Mode:
        """Parse a mode, ignoring case. As in Spark, ``error`` is an alias for ``errorifexists``."""
        name = text.strip().lower()
        try:
            return cls.ERROR_IF_EXISTS if name == "error" else cls(name)
        except ValueError:
            raise SettingsError(
                f"unknown write mode {text}; use {', '.join(cls)}"
            ) from None


@dataclass(frozen=True)
class Load:
    """Configuration for loading one dataset into one table. Steps run in attribute order.

    Attributes:
        row_filter: A Spark SQL predicate on the source columns.
        formats: The datetime pattern for each string column to parse as a date or timestamp.
        renames: New names for source columns. Later steps use the new names.
        constants: Literal columns added to every row of this run, such as a batch ID.
        casts: The target type for each column to cast. Values that cannot be cast become null.
        strict_casts: Fail on an invalid cast instead of producing null.
        watermark: Keep only the rows changed since the target's high-water mark.
        delta: Change detection settings for delta mode. Upsert mode uses the same keys.
        version: The columns that rank each key's rows in upsert mode, in descending order.
        trim_to_target: Drop columns missing from an existing target instead of failing.
        widen_target: Add those columns to the target instead (schema evolution).
        drop_repeats: Deduplicate identical rows within a run.
    """

    source: Source | DataFrame
    target: Target
    mode: Mode | str = Mode.APPEND
    row_filter: str | None = None
    formats: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, object] = field(default_factory=dict)
    casts: Mapping[str, str] = field(default_factory=dict)
    strict_casts: bool = False
    watermark: Watermark | None = None
    delta: Delta = field(default_factory=Delta)
    version: Sequence[str] = ()
    trim_to_target: bool = False
    widen_target: bool = False
    drop_repeats: bool = False

    def __post_init__(self):
        object.__setattr__(self, "mode", Mode.parse(self.mode))
        rewrites_files = self.mode in (Mode.RELOAD_PARTITIONS, Mode.UPSERT)
        if rewrites_files and not isinstance(self.target, FileTarget):
            raise SettingsError(
                f"the write mode {self.mode} needs a target kept as files"
            )
        if self.mode is Mode.UPSERT and not (self.delta.keys and self.version):
            raise SettingsError("the write mode upsert needs key and version columns")
        if self.watermark and self.mode in (Mode.OVERWRITE, Mode.RELOAD_PARTITIONS):
            raise SettingsError(
                f"with a watermark, the write mode {self.mode} would lose old rows"
            )
        if self.trim_to_target and self.widen_target:
            raise SettingsError(
                "new columns can be dropped or added to the target, not both"
            )

    def source_rows(self, spark: SparkSession) -> DataFrame:
        return (
            self.source
            if isinstance(self.source, DataFrame)
            else self.source.read(spark)
        )


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. ``rows_read`` is the source row count after filtering, if requested."""

    rows_written: int
    rows_read: int | None = None
    ignored: bool = False


def extract(spark: SparkSession, load: Load) -> DataFrame:
    """Read the source and apply the row filter, datetime parsing, renames, constants and casts."""
    df = load.source_rows(spark)
    if load.row_filter:
        df = df.filter(load.row_filter)
    df = rename_columns(parse_datetime_columns(df, load.formats), load.renames)
    return cast_columns(
        add_constant_columns(df, load.constants), load.casts, load.strict_casts
    )


def run_load(
    spark: SparkSession,
    load: Load,
    label: str | None = None,
    count_source: bool = False,
) -> LoadResult:
    """Run a load.

    ``label`` is an idempotency key: a labeled append or delta load is applied only once.
    ``count_source`` also counts the rows read, which may require an extra scan of the source.
    """
    target, mode = load.target, load.mode
    target_schema = target.schema(spark)
    target_exists = target_schema is not None
    if target_exists and mode is Mode.ERROR_IF_EXISTS:
        raise TargetExists(f"the target {target.address[-1]} exists already")
    if target_exists and mode is Mode.IGNORE:
        return LoadResult(0, ignored=True)

    with Scratch(spark) as scratch:
        df = extract(spark, load)
        if target_exists and load.widen_target:
            _evolve_schema(load, target_schema, df)
        needs_target_rows = target_exists and (mode is Mode.DELTA or load.watermark)
        target_df = (
            target.read_by(spark, load.delta.keys) if needs_target_rows else None
        )
        if load.watermark:
            df, target_df = _apply_watermark(load, df, target_df)

        if count_source:
            df = ensure_rereadable(df, scratch)
        rows_read = df.count() if count_source else None

        if mode is Mode.DELTA:
            delta_args = df, target_df, load.delta, list(load.constants)
            hash_metadata = target.hash_record(spark) if target_exists else None
            df = delta_rows(*delta_args, scratch, target.is_bucketed, hash_metadata)
            load = replace(
                load,
                target=target.writing_hashes(get_computed_hash_record(*delta_args)),
            )
        if target_exists and load.trim_to_target:
            df = conform_to_schema(df, target_schema, fill_missing=False)
        if load.drop_repeats:
            df = df.distinct()
        return LoadResult(_write(df, load, label), rows_read)


def _evolve_schema(load: Load, schema: StructType, df: DataFrame) -> None:
    # In delta mode, don't add the source's hash column: it would be null in existing rows, so
    # none of them would match.
    known_cols = (
        [*schema.names, load.delta.hash_column]
        if load.mode is Mode.DELTA
        else schema.names
    )
    if new_fields := [
        df.schema[name] for name in df.columns if not find_name(known_cols, name)
    ]:
        load.target.add_columns(df.sparkSession, tag_added_fields(new_fields, schema))


def _apply_watermark(
    load: Load, source_df: DataFrame, target_df: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the source rows past the watermark and the target rows they could match."""
    is_recent = load.watermark.is_recent(target_df)
    if target_df is not None and find_name(load.delta.keys, load.watermark.column):
        target_df = target_df.filter(is_recent)
    return source_df.filter(is_recent), target_df


def _write(df: DataFrame, load: Load, label: str | None) -> int:
    if load.mode is Mode.OVERWRITE:
        return load.target.overwrite(df)
    if load.mode is Mode.RELOAD_PARTITIONS:
        return load.target.overwrite_partitions(df)
    if load.mode is Mode.UPSERT:
        return upsert(load.target, df, load.delta.keys, load.version)
    return load.target.append(df, label)
