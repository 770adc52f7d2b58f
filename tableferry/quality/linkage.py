"""Probabilistic record linkage: match records by content when their keys are unreliable.

Uses the Fellegi-Sunter model (1969): each column that agrees raises the odds that a pair is a
match, and each that differs lowers them, by a weight estimated from the data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns
from tableferry.operators.columns import cast_to_schema
from tableferry.operators.joins import lookup_join
from tableferry.scratch import Scratch

# Low enough to accept one of two tied candidates, but high enough to reject larger ties.
MIN_CONFIDENCE = 0.4


@dataclass(frozen=True)
class LinkModel:
    """Per-column linkage parameters, estimated from pairs whose keys still match.

    Attributes:
        stability: The probability that a target value still equals the source's (m-probability).
        variety: The number of distinct values. Its inverse is the u-probability (chance agreement).
        prior_odds: The odds that a target row matches a given source row, before any column
            has been compared.
    """

    stability: Mapping[str, float]
    variety: Mapping[str, float]
    prior_odds: float

    @classmethod
    def fit(
        cls,
        source_df: DataFrame,
        target_df: DataFrame,
        key: str,
        column_names: Sequence[str],
    ) -> LinkModel:
        """Fit the model on all pairs that share ``key``, which must be unique in ``source_df``."""
        source_df = cast_to_schema(source_df, target_df.schema)
        reference_df = source_df.select(
            column(key), F.struct(*columns(column_names)).alias("_truth")
        )
        agreements = [F.col("_truth")[name] == column(name) for name in column_names]
        matched_count, unmatched_count, *m_probabilities = (
            lookup_join(target_df, reference_df, [key], "left")
            .agg(
                F.count("_truth"),
                F.count_if(F.col("_truth").isNull()),
                *(
                    (F.count_if(agrees) + 1) / (F.count(agrees) + 2)
                    for agrees in agreements
                ),
            )
            .first()
        )
        distinct_counts = map(F.approx_count_distinct, columns(column_names))
        source_count, *cardinalities = source_df.agg(
            F.count("*"), *distinct_counts
        ).first()
        return cls(
            dict(zip(column_names, m_probabilities)),
            {
                name: max(cardinality, 2)
                for name, cardinality in zip(column_names, cardinalities)
            },
            (matched_count + 1) / (unmatched_count + 1) / max(source_count, 1),
        )

    def odds(self, differing_col: str) -> Column:
        """Return the match odds of a pair that agrees on every column except ``differing_col``."""
        agreeing_cols = [name for name in self.stability if name != differing_col]
        odds = self.prior_odds * math.prod(
            self.stability[n] * self.variety[n] for n in agreeing_cols
        )
        penalty = (1 - self.stability[differing_col]) / (
            1 - 1 / self.variety[differing_col]
        )
        # A null is not evidence for or against a match, so it carries no penalty.
        return F.when(column(differing_col).isNull(), odds).otherwise(odds * penalty)


def link_records(
    source_df: DataFrame, target_df: DataFrame, key: str, model: LinkModel, matched: str
) -> DataFrame:
    """Return each distinct target row with its most likely source key in the column ``matched``.

    The target's key is ignored. Candidates must agree on all of the model's columns, or all but
    one. Pairs are never enumerated: the source is grouped by a blocking key for each such column
    subset, so a target row joins at most one row per blocking key, however many records share it.
    """
    column_names = list(model.stability)
    source_df = cast_to_schema(source_df, target_df.schema)
    target_cols = columns(target_df.columns)

    # Most rows are unchanged, so resolving exact matches first leaves few for the costlier search.
    row_hash = _view(column_names, None)
    exact_candidates_df = _count_source_matches(source_df, key, [row_hash])
    joined_df = lookup_join(
        target_df.withColumn("_view", row_hash), exact_candidates_df, ["_view"], "left"
    )
    joined_df, _ = Scratch(target_df.sparkSession).store(joined_df.distinct())
    has_candidate = F.col("_candidate").isNotNull()
    unchanged_df = joined_df.filter(has_candidate).select(
        *target_cols, "_candidate", (1 / F.col("_ties")).alias("_confidence")
    )

    blocking_keys = [_view(column_names, name) for name in column_names]
    probes = [
        F.struct(blocking_key.alias("_view"), model.odds(name).alias("_odds"))
        for name, blocking_key in zip(column_names, blocking_keys)
    ]
    probes_df = joined_df.filter(~has_candidate).select(
        *target_cols, F.inline(F.array(*probes))
    )
    best_candidate = F.min(
        F.when(has_candidate, F.struct(-F.col("_odds"), "_candidate"))
    )["_candidate"]
    # Sum the odds of all candidates, plus 1 for the case where none of them is a match.
    total_odds = F.sum(F.col("_odds") * F.col("_ties")) + 1
    confidence = F.max(F.when(has_candidate, F.col("_odds"))) / total_odds
    changed_df = (
        lookup_join(
            probes_df,
            _count_source_matches(source_df, key, blocking_keys),
            ["_view"],
            "left",
        )
        .groupBy(*target_cols)
        .agg(best_candidate.alias("_candidate"), confidence.alias("_confidence"))
    )

    matched_key = F.when(F.col("_confidence") >= MIN_CONFIDENCE, F.col("_candidate"))
    return unchanged_df.unionByName(changed_df).select(
        *target_cols, matched_key.alias(matched)
    )


def _count_source_matches(
    source_df: DataFrame, key: str, blocking_keys: Sequence[Column]
) -> DataFrame:
    """Return the row count and minimum ``key`` for each blocking key value in the source."""
    exploded_df = source_df.select(
        column(key), F.explode(F.array(*blocking_keys)).alias("_view")
    ).dropna()
    return exploded_df.groupBy("_view").agg(
        F.min(column(key)).alias("_candidate"), F.count("*").alias("_ties")
    )


def _view(column_names: Sequence[str], excluded_col: str | None) -> Column:
    """Hash all columns but ``excluded_col``; return null if any is null, as nulls never match."""
    hashed_cols = columns(name for name in column_names if name != excluded_col)
    all_not_null = F.least(F.lit(True), *(value.isNotNull() for value in hashed_cols))
    return F.when(all_not_null, F.xxhash64(F.lit(excluded_col or ""), *hashed_cols))
