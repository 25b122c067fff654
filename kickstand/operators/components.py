"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size, and every task merges the nodes
connected by its own edges. A node that appears in several partitions links its local roots, and
those links form the smaller graph for the next iteration. Roots are chosen by a new hash in each
iteration, as in randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020), so even a long chain needs only a logarithmic number of iterations.
The edges of a high-degree node are split across partitions like any others.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.operators.groups import find_duplicates_by_key
from kickstand.session import checkpoint_rows

# Maximum edges per task, and the minimum task size when splitting further to use idle cores.
EDGES_PER_TASK = 500_000
MIN_EDGES_PER_TASK = 20_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of bigint ``nodes`` and undirected, two-column ``edges``.

    Returns ``node``, ``component`` (the component's lowest node id) and ``component_size``.
    """
    return (
        nodes.toDF("node")
        .join(
            find_duplicates_by_key(
                find_component_roots(edges, links_per_task), ["root"], "node"
            ),
            "node",
            "left",
        )
        .selectExpr(
            "node",
            "coalesce(first_id, node) AS component",
            "coalesce(group_size, 1) AS component_size",
        )
    )


def find_component_roots(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-isolated ``node`` to a ``root``, an arbitrary representative of its component."""
    edges = checkpoint_rows(edges.toDF("a", "b").where("a <> b"))
    # A node has at most one row per task, which bounds the size of each window partition.
    window = Window.partitionBy("node").orderBy("root")
    window_cols = {
        "survivor": F.first("root").over(window),
        "sighting": F.row_number().over(window),
    }
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    root_mappings = []
    while num_edges := edges.count():
        min_partitions = min(parallelism, num_edges // MIN_EDGES_PER_TASK)
        num_partitions = max(min_partitions, math.ceil(num_edges / links_per_task))
        local_roots = checkpoint_rows(
            _merge_within_partitions(
                edges, num_partitions, seed=len(root_mappings)
            ).withColumns(window_cols)
        )
        root_mappings.append(local_roots.where("sighting = 1").select("node", "root"))
        contracted_edges = local_roots.where("root <> survivor").selectExpr(
            "root AS a", "survivor AS b"
        )
        edges = checkpoint_rows(contracted_edges.distinct())

    roots = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for mapping in reversed(root_mappings):
        joined_df = mapping.join(roots.toDF("root", "final"), "root", "left")
        roots = joined_df.selectExpr("node", "coalesce(final, root) AS root")
    return roots


def _merge_within_partitions(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Return one ``(node, root)`` row per partition and node; locally connected nodes share a root."""

    # Nested so that it is serialised by value and executors don't need this package installed.
    def find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        # Index the nodes in hash order; the lowest index in a component becomes its root.
        a, b, a_rank, b_rank = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        ids, first_idx, endpoints = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.append(a_rank, b_rank)[first_idx])
        ids = ids[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

        # Union-find: attach each root to its lowest neighbour and compress paths, until no edge
        # connects two different roots.
        parent = np.arange(len(ids))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": ids, "root": ids[parent]})

    # Emit both directions so that a task sees all neighbours of the nodes in its range.
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    partitioned_df = (
        symmetric_edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else symmetric_edges.coalesce(1)
    )
    return partitioned_df.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS a_rank", f"xxhash64(b, {seed}) AS b_rank"
    ).mapInArrow(find_local_roots, "node bigint, root bigint")
