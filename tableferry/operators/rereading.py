"""Make sources safe to read more than once, as comparisons require."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.scratch import Scratch

# Plan nodes that contain their own data or reference another part of the plan.
SELF_CONTAINED_PLAN_NODES = {
    "LocalRelation",
    "Range",
    "OneRowRelation",
    "CTERelationRef",
}
COLUMNAR_FORMATS = {"parquet", "orc"}


def is_rereadable(df: DataFrame) -> bool:
    """Return whether reads of ``df`` are known to be repeatable and to support column pruning.

    This requires a fixed list of columnar files and no nondeterministic or current-time
    expressions. Databases and live tables may change, and text files are reparsed on every read.
    """
    plan = df._jdf.queryExecution().analyzed()
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    if not plan.deterministic() or plan.containsPattern(patterns.CURRENT_LIKE()):
        return False
    leaves = plan.collectLeaves()
    leaf_is_static = (
        _is_static_relation(leaves.apply(index)) for index in range(leaves.size())
    )
    return plan.subqueriesAll().isEmpty() and all(leaf_is_static)


def ensure_rereadable(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``df``, materializing it in ``scratch`` first unless it is already rereadable."""
    return df if is_rereadable(df) else scratch.store(df)[0]


def _is_static_relation(leaf) -> bool:
    if leaf.nodeName() != "LogicalRelation":
        return leaf.nodeName() in SELF_CONTAINED_PLAN_NODES
    relation = leaf.relation()
    return relation.toString() in COLUMNAR_FORMATS and "InMemoryFileIndex" in str(
        relation.location()
    )
