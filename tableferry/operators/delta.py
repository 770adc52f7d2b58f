"""Change detection for delta loads: find the source rows that are missing from the target.

Stored hashes are an optimisation and never change the result. They replace a column comparison
only if the target's metadata confirms that all its hashes were computed the same way as in this
load. Hashes from other tools or earlier settings are ignored, and the columns are compared instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tableferry.errors import SchemaMismatch, SettingsError
from tableferry.functions.hashing import (
    NESTED_TYPES,
    HashMetadata,
    row_hash,
    short_digest,
)
from tableferry.functions.names import column, columns, find_name, quoted, resolve_names
from tableferry.operators.columns import (
    add_row_hash,
    cast_to_schema,
    get_previous_column_counts,
)
from tableferry.operators.missing import select_existing_rows, missing_rows
from tableferry.operators.sizing import FIXED_WIDTH_TYPES
from tableferry.scratch import Scratch

# Above this many columns, computing a digest is cheaper than shuffling the columns.
MAX_NARROW_COLUMNS = 8
_DIGEST = "_tableferry_digest"


@dataclass(frozen=True)
class Delta:
    """Settings that determine whether a source row already exists in the target.

    Attributes:
        keys: The columns that identify a record.
        hashed: The columns included in a computed hash. Defaults to the keys, or to the whole row
            if there are no keys. Changes to other columns are not detected.
        hash_column: The column that stores the hash. If the source has it, it is used as is.
        order_by: An SQL ordering of each key's target rows, latest first. If set, only the latest
            row is compared, so a record that reverts to an earlier value is loaded again.
            Otherwise all versions are compared.
        target_filter: An SQL predicate that selects the target rows that could match, such as
            recent partitions, to avoid a full scan.
        trust_stored_hash: If False, ignore stored hashes and compare the underlying columns. This
            is required if the source has changed how it hashes its own rows, and is faster for
            loads on short keys.
    """

    keys: Sequence[str] = ()
    hashed: Sequence[str] = ()
    hash_column: str = "row_hash"
    order_by: str | None = None
    target_filter: str | None = None
    trust_stored_hash: bool = True

    def __post_init__(self):
        if self.order_by and not self.keys:
            raise SettingsError(
                "an ordering of the target's versions needs key columns"
            )

    @property
    def on_whole_rows(self) -> bool:
        return not (self.keys or self.hashed)


def delta_rows(
    source: DataFrame,
    stored: DataFrame | None,
    delta: Delta,
    stamps: Sequence[str] = (),
    scratch: Scratch | None = None,
    bucketed: bool = False,
    record: HashMetadata | None = None,
) -> DataFrame:
    """Return the source rows missing from the target, with their hash if the target stores one.

    Comparisons are null-safe, and the source is not deduplicated. ``stored`` is None if the target
    does not exist yet, and ``record`` is the target's hash metadata. ``stamps`` are per-run audit
    columns, excluded from whole-row comparisons. See :func:`missing_rows` for ``scratch`` and
    ``bucketed``.
    """
    df = align_with_target(source, stored, delta, stamps)
    if stored is None:
        return df
    comparison = _Comparison.of(source, stored, delta, stamps, record)
    df = comparison.missing(df, scratch, bucketed)
    get_fallbacks = (
        _comparisons_without_source_hash
        if comparison.by_source_hash
        else _comparisons_for_previous_schemas
    )
    for fallback in get_fallbacks(
        df, _apply_target_filter(stored, delta), delta, stamps
    ):
        df = fallback.missing(
            scratch.store(df)[0] if scratch else df, scratch, bucketed
        )
    return df


def get_target_hashes(
    source: DataFrame,
    stored: DataFrame,
    delta: Delta,
    stamps: Sequence[str] = (),
    record: HashMetadata | None = None,
) -> DataFrame:
    """Return the distinct target keys and hashes (or values) that :func:`delta_rows` compares."""
    comparison = _Comparison.of(source, stored, delta, stamps, record)
    return select_existing_rows(
        comparison.stored, comparison.keys, comparison.values, comparison.latest_by
    ).distinct()


def align_with_target(
    source: DataFrame,
    stored: DataFrame | None,
    delta: Delta,
    stamps: Sequence[str] = (),
) -> DataFrame:
    """Cast the source to the target's types, with a hash if and only if the target stores one.

    Casting must precede hashing, or a timestamp stored as a date would appear new on every run.
    """
    resolve_names(source.columns, delta.keys)
    if stored is not None:
        source = cast_to_schema(source, stored.schema)
        if not _has_columns(stored, delta.hash_column):
            return source.drop(delta.hash_column)
    if _has_columns(source, delta.hash_column):
        return source
    hashed_df = add_row_hash(
        source, _get_hashed_columns(source, stored, delta, stamps), delta.hash_column
    )
    data_columns = _exclude_names(source.columns, stamps)
    return (
        hashed_df.select(*columns([*data_columns, delta.hash_column, *stamps]))
        if stamps
        else hashed_df
    )


def get_computed_hash_record(
    source: DataFrame,
    stored: DataFrame | None,
    delta: Delta,
    stamps: Sequence[str] = (),
) -> HashMetadata | None:
    """Return metadata for the hash :func:`align_with_target` computes, or None if it adds no hash."""
    if _has_columns(source, delta.hash_column) or not (
        stored is None or _has_columns(stored, delta.hash_column)
    ):
        return None
    cast_df = source if stored is None else cast_to_schema(source, stored.schema)
    return HashMetadata.of(
        delta.hash_column,
        _get_fields(cast_df, _get_hashed_columns(cast_df, stored, delta, stamps)),
    )


def with_comparable_hashes(
    stored: DataFrame,
    source: DataFrame,
    delta: Delta,
    stamps: Sequence[str] = (),
    record: HashMetadata | None = None,
) -> DataFrame:
    """Recompute target hashes that are null or that ``record`` does not confirm as compatible."""
    expected_metadata = get_computed_hash_record(source, stored, delta, stamps)
    hashed_columns = _get_hashed_columns(source, stored, delta, stamps)
    if expected_metadata is None or not _has_columns(stored, *hashed_columns):
        return stored
    trusted_hashes = [column(delta.hash_column)] if record == expected_metadata else []
    recomputed_hash = row_hash(_get_fields(stored, hashed_columns))
    return stored.withColumn(
        delta.hash_column, F.coalesce(*trusted_hashes, recomputed_hash)
    )


@dataclass(frozen=True)
class _Comparison:
    """The target rows to compare against, and the columns on which a source row must match.

    ``hashed`` lists the hash's input columns when the only value column is a hash computed here.
    """

    stored: DataFrame
    keys: Sequence[str]
    values: Sequence[str]
    latest_by: str | None = None
    hashed: Sequence[str] = ()
    by_source_hash: bool = False

    @classmethod
    def of(
        cls,
        source: DataFrame,
        stored: DataFrame,
        delta: Delta,
        stamps: Sequence[str],
        record: HashMetadata | None,
    ) -> _Comparison:
        hash_column, stored = delta.hash_column, _apply_target_filter(stored, delta)
        keys = resolve_names(source.columns, delta.keys)
        hashed_columns = _get_hashed_columns(source, stored, delta, stamps)
        expected_metadata = get_computed_hash_record(source, stored, delta, stamps)
        if delta.trust_stored_hash and _has_columns(stored, hash_column):
            if expected_metadata is None:
                return cls(
                    stored, keys, [hash_column], delta.order_by, by_source_hash=True
                )
            if _has_columns(stored, *hashed_columns) and (
                record == expected_metadata or delta.order_by
            ):
                # The hash breaks ties between versions, so it is needed even if it must be recomputed.
                stored = with_comparable_hashes(stored, source, delta, stamps, record)
                return cls(stored, keys, [hash_column], delta.order_by, hashed_columns)
            if not _has_columns(stored, *hashed_columns) and (
                record == expected_metadata or not delta.on_whole_rows
            ):
                if record not in (None, expected_metadata):
                    raise SchemaMismatch(
                        f"the target's {hash_column} covers {record.covers}, and it lacks columns to"
                        f" compare {', '.join(hashed_columns)} instead"
                    )
                if not (delta.hashed or delta.order_by):
                    # Key columns missing from the target are compared through the hash.
                    keys = [key for key in keys if _has_columns(stored, key)]
                return cls(stored, keys, [hash_column], delta.order_by)

        if delta.on_whole_rows and not (
            hashed_columns := [c for c in hashed_columns if _has_columns(stored, c)]
        ):
            raise SchemaMismatch("the source and the target have no column in common")
        return cls(stored, keys, _exclude_names(hashed_columns, keys), delta.order_by)

    def missing(
        self, df: DataFrame, scratch: Scratch | None, bucketed: bool
    ) -> DataFrame:
        """Return rows with no match in the target. Wide columns are joined on a 16-byte digest."""
        stored, keys, values = self.stored, self.keys, self.values
        # Short keys enable data skipping. Ranking and bucketing need the keys regardless of width.
        needs_ranking = bool(self.latest_by and values)
        wide_keys = (
            [] if needs_ranking or bucketed else _get_variable_width_columns(df, keys)
        )
        if self.hashed:
            keys = _exclude_names(
                keys, [key for key in wide_keys if find_name(self.hashed, key)]
            )
            digests = [column(values[0])] * 2
        elif (
            not bucketed and _is_wide(df, [*wide_keys, *values])
        ) or _has_nested_columns(df, values):
            keys = _exclude_names(keys, wide_keys)
            digests = [
                row_hash(_get_fields(side, [*wide_keys, *values]))
                for side in (df, stored)
            ]
        else:
            digests = []
        if digests:
            df = df.withColumn(_DIGEST, short_digest(digests[0]))
            stored, values = stored.withColumn(_DIGEST, short_digest(digests[1])), [
                _DIGEST
            ]
        return missing_rows(
            df,
            stored,
            keys,
            values,
            latest_by=self.latest_by if needs_ranking else None,
            tie_break=self.values,
            bucketed=bucketed,
            scratch=scratch,
        ).drop(_DIGEST)


def _comparisons_without_source_hash(
    source: DataFrame, stored: DataFrame, delta: Delta, stamps: Sequence[str]
) -> Iterator[_Comparison]:
    """Compare target rows with a null hash by column, since a source hash cannot be recomputed."""
    unhashed_df = stored.filter(column(delta.hash_column).isNull())
    data_columns = delta.hashed or _exclude_names(
        source.columns, [delta.hash_column, *stamps]
    )
    values = [
        name
        for name in _exclude_names(data_columns, delta.keys)
        if _has_columns(stored, name)
    ]
    if values and not delta.order_by and unhashed_df.count():
        yield _Comparison(
            unhashed_df, resolve_names(source.columns, delta.keys), values
        )


def _comparisons_for_previous_schemas(
    source: DataFrame, stored: DataFrame, delta: Delta, stamps: Sequence[str]
) -> Iterator[_Comparison]:
    """Compare rows written under each previous target schema on that schema's columns.

    These rows are null in the columns added since. Newer rows can be null there too, so only the
    hash distinguishes them.
    """
    shared_columns = [
        name
        for name in _get_hashed_columns(source, stored, delta, stamps)
        if _has_columns(stored, name)
    ]
    for column_count in reversed(get_previous_column_counts(stored.schema)):
        previous_columns = _exclude_names(shared_columns, stored.columns[column_count:])
        if not previous_columns or previous_columns == shared_columns:
            continue
        added_columns = _exclude_names(shared_columns, previous_columns)
        stored = stored.filter(
            " AND ".join(f"{quoted(name)} IS NULL" for name in added_columns)
        )
        if _has_columns(stored, delta.hash_column):
            has_newer_schema = column(delta.hash_column).eqNullSafe(
                row_hash(_get_fields(stored, shared_columns))
            )
            stored = stored.filter(~has_newer_schema)
        shared_columns = previous_columns
        yield _Comparison(stored, [], shared_columns)


def _get_hashed_columns(
    source: DataFrame, stored: DataFrame | None, delta: Delta, stamps: Sequence[str]
) -> list[str]:
    """Return the columns to hash. Whole-row hashes use the target's column order, not the source's."""
    if not delta.on_whole_rows:
        return resolve_names(source.columns, delta.hashed or delta.keys)
    data_columns = _exclude_names(source.columns, [delta.hash_column, *stamps])
    if stored is None:
        return data_columns
    shared_columns = list(
        filter(None, (find_name(data_columns, name) for name in stored.columns))
    )
    return [
        *shared_columns,
        *sorted(_exclude_names(data_columns, shared_columns), key=str.lower),
    ]


def _apply_target_filter(stored: DataFrame, delta: Delta) -> DataFrame:
    return stored.filter(delta.target_filter) if delta.target_filter else stored


def _is_wide(df: DataFrame, names: Sequence[str]) -> bool:
    """Return whether the columns are wide enough to justify a digest.

    A single variable-width column is assumed to be a code or hash, too short to benefit.
    """
    has_multiple_variable_width = len(_get_variable_width_columns(df, names)) > 1
    return (
        has_multiple_variable_width
        or len(names) > MAX_NARROW_COLUMNS
        or _has_nested_columns(df, names)
    )


def _has_nested_columns(df: DataFrame, names: Sequence[str]) -> bool:
    return any(
        isinstance(field.dataType, NESTED_TYPES) for field in _get_fields(df, names)
    )


def _get_variable_width_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [
        f.name
        for f in _get_fields(df, names)
        if not isinstance(f.dataType, FIXED_WIDTH_TYPES)
    ]


def _get_fields(df: DataFrame, names: Sequence[str]) -> list[StructField]:
    return [df.schema[name] for name in resolve_names(df.columns, names)]


def _exclude_names(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    return [name for name in names if not find_name(excluded, name)]


def _has_columns(df: DataFrame, *names: str) -> bool:
    return all(find_name(df.columns, name) for name in names)
