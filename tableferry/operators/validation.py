"""Validate rows against a table's constraints before writing them."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.functions.names import column, columns, resolve_names
from tableferry.operators.joins import find_match_candidates, lookup_join

OUTCOME_COLUMN = "outcome"
LOADED = "loaded"
# Rejection reason for a null in a required column, by column type, in order of precedence.
NULL_REASONS = {
    "date": "bad_date",
    "timestamp": "bad_date",
    "timestamp_ntz": "bad_date",
    "string": "missing_text",
}
DEFAULT_NULL_REASON = "missing_value"


@dataclass(frozen=True)
class Constraints:
    """A table's primary key, other NOT NULL columns and maximum string lengths in code points."""

    keys: Sequence[str]
    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def first_violation(self, schema: StructType) -> Column:
        """Return a column naming the first row-level constraint violated, or null if none is."""
        rules = {
            "bad_key": [key.isNull() for key in columns(self.keys)],
            **{reason: [] for reason in [*NULL_REASONS.values(), DEFAULT_NULL_REASON]},
            "too_long": [
                F.length(column(name)) > n for name, n in self.max_lengths.items()
            ],
        }
        for name in resolve_names(schema.names, self.required):
            reason = NULL_REASONS.get(
                schema[name].dataType.typeName(), DEFAULT_NULL_REASON
            )
            rules[reason].append(column(name).isNull())
        return F.coalesce(
            *(
                F.when(reduce(operator.or_, checks), name)
                for name, checks in rules.items()
                if checks
            )
        )


def validate_rows(
    df: DataFrame, stored_df: DataFrame, constraints: Constraints, arrival_column: str
) -> DataFrame:
    """Add ``OUTCOME_COLUMN``: the first violation, otherwise known_key, repeated_key or loaded.

    Among valid rows that share a new key, the first by the unique ``arrival_column`` is loaded.
    """
    keys = constraints.keys
    checked_df = df.withColumn(OUTCOME_COLUMN, constraints.first_violation(df.schema))
    valid_df = checked_df.filter(F.col(OUTCOME_COLUMN).isNull()).select(
        *columns([*keys, arrival_column])
    )
    stored_keys_df = find_match_candidates(
        stored_df.select(*columns(keys)), df, keys
    ).rows
    key_status_df = (
        valid_df.unionByName(
            stored_keys_df.withColumn("_held", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*columns(keys))
        .agg(
            F.max("_held").alias("_held"), F.min(column(arrival_column)).alias("_first")
        )
    )
    key_outcome = (
        F.when(F.col("_held"), "known_key")
        .when(column(arrival_column) > F.col("_first"), "repeated_key")
        .otherwise(LOADED)
    )
    joined_df = lookup_join(checked_df, key_status_df, keys, "left")
    return joined_df.withColumn(
        OUTCOME_COLUMN, F.coalesce(OUTCOME_COLUMN, key_outcome)
    ).drop("_held", "_first")
