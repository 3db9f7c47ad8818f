"""Distributed union-find over a partitioned edge list.

Each task runs union-find on its own edges and emits only a star forest. Between rounds, one join moves
every edge closer to its root, and the edges are repartitioned by their higher endpoint to co-locate the
different roots that tasks assigned to a node. This is the alternating large-star/small-star algorithm
(Kiveris et al., 2014) with union-find as the small-star step, and it converges in as few rounds. A root's
edges never have to fit in one task, so components can be arbitrarily large.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termtide.llm.batches import coalesce_batches
from termtide.operators.graphs import is_star_forest, large_star
from termtide.sources.scratch import Workspace

EDGE_SCHEMA = "high bigint, low bigint"
LINKS_PER_TASK = 1_000_000


def union_find(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two non-null node id columns. It is read twice, so it should be materialized.
    """
    num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    forest = workspace.store(
        _union_within_partitions(edges.toDF("high", "low").repartition(num_partitions))
    )
    while num_partitions > 1 and not is_star_forest(forest):
        previous = forest
        forest = workspace.store(
            _union_within_partitions(
                large_star(forest).repartition(num_partitions, "high")
            )
        )
        workspace.release(previous)
    return forest.toDF("node", "root")


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(node, root)`` edges with the same connectivity as the input edges."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = find_roots(len(nodes), endpoints[: len(src)], endpoints[len(src) :])
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def find_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the root of each node in ``0 .. count - 1``, using vectorized unions followed by pointer jumping."""
    parent = np.arange(count)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent


def _union_within_partitions(edges: DataFrame) -> DataFrame:
    batch_size = 4 * LINKS_PER_TASK

    def union_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, batch_size):
            yield pa.record_batch(
                list(to_star_edges(batch["high"].to_numpy(), batch["low"].to_numpy())),
                ["high", "low"],
            )

    return edges.mapInArrow(union_edges, EDGE_SCHEMA)
