"""Distributed connected components for graphs too large for a single machine.

The algorithm alternates two steps that preserve connectivity (Kiveris et al., 2014): each task
contracts its edges into stars, then each edge is redirected to the minimum neighbour of its lower
endpoint. Neither step needs all the edges of a high-degree node in one partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import find_roots
from tableferry.llm.groups import salted_left_join
from tableferry.llm.tasks import Batches, repartition_for_write, map_batches
from tableferry.operators.sizing import estimate_size_bytes
from tableferry.scratch import Scratch

EDGE_SCHEMA = pa.schema({"high": pa.int64(), "low": pa.int64()})
MAX_EDGES_IN_MEMORY = 1 << 20


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a ``(2, n)`` edge array into stars rooted at each component's minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        roots = find_roots(roots)
        endpoints = roots[endpoints]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return np.vstack((nodes[leaves], nodes[roots[leaves]]))


def connected_components(
    edges: DataFrame, scratch: Scratch, size: int | None = None
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum node in its component.

    Edges must satisfy ``high > low``. ``size`` overrides Spark's estimate of their size in bytes
    and does not affect the result.
    """
    size = size or estimate_size_bytes(edges)
    while True:
        sorted_edges = edges.repartition("high").sortWithinPartitions("high", "low")
        edges, _ = scratch.store(
            repartition_for_write(
                map_batches(sorted_edges, _contract_partition, EDGE_SCHEMA), size
            )
        )
        size = estimate_size_bytes(edges)
        # At convergence the graph is a forest of stars, so each high endpoint occurs only once.
        stacked = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, root)")
        nodes = stacked.groupBy("node").agg(
            F.min("root").alias("root"), F.count("*").alias("links")
        )
        parents = repartition_for_write(nodes.filter("root IS NOT NULL"), size)
        parents, unconverged = scratch.store(parents, "links > 1")
        if not unconverged:
            return parents.select("node", "root")
        parents = parents.select(F.col("node").alias("low"), "root")
        edges = salted_left_join(edges, parents, "low", "high")
        edges = edges.select("high", F.coalesce("root", "low").alias("low"))


def _contract_partition(batches: Batches) -> Batches:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.vstack([batch[name].to_numpy() for name in EDGE_SCHEMA.names]))
        num_edges += batch.num_rows
        if num_edges >= MAX_EDGES_IN_MEMORY:
            edges = contract_to_stars(np.hstack(buffer))
            # Keep the largest node's edge buffered so it merges with any later edges of that node.
            yield pa.record_batch(list(edges[:, :-1]), EDGE_SCHEMA)
            buffer, num_edges = [edges[:, -1:]], 0
    if buffer:
        yield pa.record_batch(list(contract_to_stars(np.hstack(buffer))), EDGE_SCHEMA)
