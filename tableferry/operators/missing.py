"""The anti join used by every delta load, with a strategy chosen from the size of each side.

- If the stored keys are small, Spark broadcasts them. They are counted first, since small
  compressed files can hold millions of keys.
- If the batch's keys fit in a broadcast, they filter the table without shuffling it.
- If payload columns dominate the batch, as in a full extract, keys are compared first. The rows
  for the new keys are then fetched, with no shuffle if those keys fit in a broadcast. This
  strategy needs a scratch table.
- Otherwise each side is shuffled once, except for a bucketed table, which needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.hashing import row_hash
from tableferry.functions.names import columns, quoted, resolve_names
from tableferry.operators.joins import (
    find_match_candidates,
    select_key_columns,
    join_on_keys,
    lookup_join,
    salted_join,
)
from tableferry.operators.rereading import ensure_rereadable
from tableferry.operators.sizing import (
    get_remaining_broadcast_bytes,
    estimate_size_bytes,
    hot_key_test,
    is_external,
    is_auto_broadcastable,
)
from tableferry.operators.versions import latest_per_key
from tableferry.scratch import Scratch

# Comparing keys first is worth a second pass only if rows are this many times as wide as the keys.
# Spark estimates every string at 20 bytes, so comparing a 64-byte hash needs a higher ratio.
KEYS_FIRST_WIDTH = 3
KEYS_FIRST_WIDTH_WITH_VALUES = 8


def missing_rows(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    values: Sequence[str] = (),
    *,
    latest_by: str | None = None,
    tie_break: Sequence[str] = (),
    bucketed: bool = False,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the ``rows`` with no stored match on ``keys`` and ``values``, keeping duplicates.

    The comparison is null-safe. With the SQL ordering ``latest_by``, only each key's first stored
    row is compared; ties go to the highest ``tie_break`` columns, which default to ``values``. Set
    ``bucketed`` if ``stored`` is bucketed by the compared columns, so that shuffling only ``rows``
    is preferred.

    The result may depend on tables in ``scratch`` and is valid only for its lifetime. Without
    ``scratch``, nothing is written.
    """
    rows = ensure_rereadable(rows, scratch) if scratch else rows
    join = _AntiJoin(rows, stored, keys, values, latest_by, tie_break)
    if join.found.few_keys:
        return join.found.checked(join.for_few_keys())
    if (
        is_auto_broadcastable(join.known)
        and get_remaining_broadcast_bytes(join.known, join.found.rows.count()) >= 0
    ):
        return join.found.checked(join.plain())
    if (
        scratch
        and not bucketed
        and (is_external(join.known) or join.is_mostly_payload())
    ):
        return join.keys_first(scratch)
    return join.found.checked(join.shuffled())


def select_existing_rows(
    stored: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    latest_by: str | None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Select the stored keys and values that :func:`missing_rows` compares against."""
    if latest_by and values:
        schema = select_key_columns(stored, tie_break or values).schema
        # Maps are not orderable, so columns that contain one are ranked by their hash.
        map_hashes = {
            f.name: row_hash([f]) for f in schema if "map<" in f.dataType.simpleString()
        }
        stored = stored.withColumns(
            {f"_rank_{name}": expr for name, expr in map_hashes.items()}
        )
        sort_columns = [
            f"_rank_{name}" if name in map_hashes else name for name in schema.names
        ]
        stored = latest_per_key(stored, keys, latest_by, sort_columns)
    return select_key_columns(stored, [*keys, *values])


class _AntiJoin:
    """Strategies for anti joining a batch (``rows``) to the compared stored columns (``known``)."""

    def __init__(
        self,
        rows: DataFrame,
        stored: DataFrame,
        keys: Sequence[str],
        values: Sequence[str],
        latest_by: str | None,
        tie_break: Sequence[str],
    ):
        self.compared = resolve_names(rows.columns, [*keys, *values])
        self.keys = resolve_names(rows.columns, keys or values)
        self.has_values = bool(values)
        self.once_per_key = latest_only = bool(latest_by and values)

        projected_df = (
            stored if latest_only else select_key_columns(stored, self.compared)
        )
        self.rows, self.found = rows, find_match_candidates(
            projected_df, rows, self.keys, seek_hot_keys=True
        )
        self.known = select_existing_rows(
            self.found.rows, keys, values, latest_by, tie_break
        )
        self.never_null = self.found.never_null

    def is_mostly_payload(self) -> bool:
        """Return whether the columns that are not compared would dominate the shuffle size."""
        ratio = KEYS_FIRST_WIDTH_WITH_VALUES if self.has_values else KEYS_FIRST_WIDTH
        compared_bytes = estimate_size_bytes(
            select_key_columns(self.rows, self.compared)
        )
        return estimate_size_bytes(self.rows) > max(
            ratio * compared_bytes, estimate_size_bytes(self.known)
        )

    def plain(self) -> DataFrame:
        return join_on_keys(self.rows, self.known, self.compared, "left_anti")

    def for_few_keys(self) -> DataFrame:
        stored_df = self.known.distinct()
        # Only the keys were measured; the table may hold any number of versions of each.
        if self.keys == self.compared:
            stored_df = F.broadcast(stored_df)
        return join_on_keys(
            self._pinned_rows(), stored_df, self.compared, "left_anti", self.never_null
        )

    def keys_first(self, scratch: Scratch) -> DataFrame:
        """Find new keys in one table scan and fetch their rows. Partial aggregation avoids skew."""
        keys_df = select_key_columns(self.rows, self.compared).withColumn(
            "_known", F.lit(False)
        )
        flagged_df = (
            keys_df.union(self.known.withColumn("_known", F.lit(True)))
            .groupBy(*columns(self.compared))
            .agg(F.bool_or("_known").alias("_known"))
        )
        new_keys_df, count = scratch.store(
            self.found.checked(flagged_df.filter("NOT _known").drop("_known"))
        )
        if not count:
            return self.rows.limit(0)
        candidates = find_match_candidates(self.rows, new_keys_df, self.keys)
        if candidates.few_keys and self.keys == self.compared:
            return candidates.rows
        return lookup_join(candidates.rows, new_keys_df, self.compared, "inner")

    def shuffled(self) -> DataFrame:
        stored_df = self.known
        is_hot = self._hot_key_test(self.keys, self.found.hot_keys)
        if is_hot is not None and self.keys != self.compared:
            # Value columns are expensive to read, and can only be skewed if their key is.
            is_hot = self._hot_key_test(self.compared)
        if is_hot is not None and not self.once_per_key:
            # Deduplicate hot keys only. Other duplicates are harmless and cost a shuffle to remove.
            stored_df = stored_df.filter(~is_hot).union(
                stored_df.filter(is_hot).distinct()
            )
        if is_auto_broadcastable(self.known):
            # Force a sort-merge join: the row count is too high for Spark's automatic broadcast.
            stored_df = stored_df.hint("merge")
        batch_df = self._pinned_rows()
        return salted_join(
            batch_df, stored_df, self.compared, "left_anti", is_hot, self.never_null
        )

    def _hot_key_test(
        self, names: Sequence[str], batch_hot_keys: Collection[int] | None = None
    ) -> Column | None:
        batch_df = select_key_columns(self.rows, names)
        stored_df = select_key_columns(self.known, names)
        sides = [batch_df] if self.once_per_key else [batch_df, stored_df]
        return hot_key_test(*sides, joined_to=stored_df, hot_in_first=batch_hot_keys)

    def _pinned_rows(self) -> DataFrame:
        """Pass the batch's compared columns through a generator to block anti join pushdown.

        The optimizer pushes an anti join down as far as it can, but not past a generator. Without
        this barrier it would recompute each row's hash wherever the join needs its key, and shuffle
        hot keys before an aggregation or window has reduced them.
        """
        other_columns = [
            quoted(name) for name in self.rows.columns if name not in self.compared
        ]
        inline_expr = f"inline(array(struct({', '.join(map(quoted, self.compared))})))"
        return self.rows.selectExpr(*other_columns, inline_expr).select(
            *columns(self.rows.columns)
        )
