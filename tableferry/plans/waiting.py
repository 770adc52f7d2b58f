"""Buffer rows until the parent that their foreign key references has been loaded.

The waiting table is partitioned by ``release_id``, which is null while a row is pending. A single
commit assigns the same id to all rows that are ready. They are then appended to the target with
that id as the load label, and their partition is dropped. Because a release is persisted before it
is applied, the next run completes an interrupted one, even if more parents have arrived since.

Only the keys are compared with the parent table. Full rows are then joined to the orphan keys,
which avoids shuffling them when there are few orphans.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import SettingsError
from tableferry.functions.names import quoted
from tableferry.operators.joins import (
    find_match_candidates,
    select_key_columns,
    join_on_keys,
    lookup_join,
)
from tableferry.operators.rereading import ensure_rereadable
from tableferry.operators.sizing import is_auto_broadcastable
from tableferry.plans.merges import count_rows_per_file, filter_by_files
from tableferry.scratch import Scratch
from tableferry.targets import FileTarget, Target

RELEASE_ID = "release_id"
_MATCHED = "_tableferry_matched"


@dataclass(frozen=True)
class PendingRowBuffer:
    """Buffers rows for ``target`` in ``waiting`` until their ``keys`` exist in ``parents``.

    As with a foreign key in SQL, a row with a null in its key needs no parent.
    """

    target: Target
    waiting: FileTarget
    parents: Target
    keys: Sequence[str]

    def __post_init__(self):
        if not self.target.keeps_labels:
            raise SettingsError(
                "waiting rows need a target that remembers what it has loaded"
            )
        object.__setattr__(
            self, "waiting", replace(self.waiting, partition_by=[RELEASE_ID])
        )

    def load(
        self,
        df: DataFrame,
        audit_values: Mapping[str, object] | None = None,
        label: str | None = None,
    ) -> int:
        """Load rows whose parent exists, buffer the orphans, and return the number loaded.

        ``audit_values`` are added as constant columns to the rows loaded now. Passing a ``label``
        makes the load idempotent.
        """
        if label and self.waiting.has_loaded(df.sparkSession, label):
            return self._deliver(df.sparkSession)
        with Scratch(df.sparkSession) as scratch:
            df = ensure_rereadable(df, scratch)
            partitions = self._split(
                df, self._orphan_keys(df, scratch), audit_values, scratch
            )
            self.waiting.write_partitions(partitions, label=label)
        return self._deliver(df.sparkSession)

    def release(
        self, spark: SparkSession, audit_values: Mapping[str, object] | None = None
    ) -> int:
        """Load pending rows whose parent has arrived, rewriting only the files that contain them.

        ``audit_values`` may set different values for the constant columns added by :meth:`load`.
        """
        if self.waiting.schema(spark) is None:
            return 0
        resumed_count = self._deliver(spark)
        pending_df = self.waiting.read_with_files(spark).drop(RELEASE_ID)
        with Scratch(spark) as scratch:
            orphan_keys_df = self._orphan_keys(pending_df, scratch)
            if files := count_rows_per_file(
                lookup_join(pending_df, orphan_keys_df, self.keys, "left_anti")
            ):
                partitions = self._split(
                    filter_by_files(pending_df, files),
                    orphan_keys_df,
                    audit_values,
                    scratch,
                )
                self.waiting.write_partitions(partitions, files)
        return resumed_count + self._deliver(spark)

    def _orphan_keys(self, df: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the distinct keys in ``df`` that contain no nulls and have no parent."""
        keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in self.keys)
        child_keys_df = (
            select_key_columns(df, self.keys).filter(keys_not_null).distinct()
        )
        parent_df = self.parents.read_if_exists(df.sparkSession)
        parent_df = select_key_columns(
            df.limit(0) if parent_df is None else parent_df, self.keys
        )
        parent_keys_df = find_match_candidates(parent_df, df, self.keys).rows.distinct()
        # Force a sort-merge join: based on compressed size, Spark would broadcast millions of keys.
        parent_keys_df = parent_keys_df.withColumn(_MATCHED, F.lit(True)).hint("merge")
        joined_df = join_on_keys(
            child_keys_df, parent_keys_df, self.keys, "left", never_null=self.keys
        )
        return scratch.store(joined_df.filter(F.col(_MATCHED).isNull()).drop(_MATCHED))[
            0
        ]

    def _split(
        self,
        df: DataFrame,
        orphan_keys_df: DataFrame,
        audit_values: Mapping[str, object] | None,
        scratch: Scratch,
    ) -> dict[str | None, DataFrame]:
        """Map a new release id to the ready rows, with audit values, and None to pending rows."""
        lookup_df = orphan_keys_df.withColumn(_MATCHED, F.lit(True))
        joined_df = lookup_join(df, lookup_df, self.keys, "left")
        if not is_auto_broadcastable(lookup_df):
            # Materialize the join to avoid shuffling all rows once for each of the two outputs.
            joined_df, _ = scratch.store(joined_df)
        is_ready = F.col(_MATCHED).isNull()
        audit_cols = {
            name: F.when(is_ready, F.lit(value))
            for name, value in (audit_values or {}).items()
        }
        annotated_df = joined_df.withColumns(audit_cols)
        return {
            f"release-{uuid.uuid4().hex}": annotated_df.filter(is_ready).drop(_MATCHED),
            None: annotated_df.filter(~is_ready).drop(_MATCHED),
        }

    def _deliver(self, spark: SparkSession) -> int:
        loaded_count = 0
        for release_id in self.waiting.partition_values(spark):
            released_df = self.waiting.read(spark).filter(
                F.col(RELEASE_ID) == release_id
            )
            loaded_count += self.target.append(released_df.drop(RELEASE_ID), release_id)
            self.waiting.drop_partition(spark, release_id)
        return loaded_count
