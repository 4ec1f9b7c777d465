"""Connected components of a graph of 64-bit node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starloom.operators.joins import skew_join
from starloom.session import stage

# Below this edge count (about 8 MB), it is cheaper to process the contracted graph in a single task.
MAX_LOCAL_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(node, component, size)`` for a two-column edge list. A component's id is its smallest node id.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into
    its first neighbour in a new pseudo-random order, which shrinks even a long path by a constant
    factor. Each iteration is staged to truncate lineage, so losing an executor costs at most one iteration.
    ``edges`` is read more than once.
    """
    edges = edges.toDF("a", "b")
    levels = []
    while not levels or edges.count() > max_local_edges:
        levels.append(stage(_select_representatives(edges, seed=len(levels))))
        edges = stage(_contract_edges(edges, levels[-1]))

    roots = stage(
        edges.repartition(1).mapInArrow(_finish, "node bigint, leader bigint")
    )
    for level in reversed(levels):
        joined = skew_join(level, roots.toDF("leader", "root"), "leader", "left")
        roots = stage(joined.select("node", coalesce("root", "leader").alias("leader")))
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join(roots, components, "leader").select("node", "component", "size")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, leader)``, where ``leader`` has the lowest seeded hash among the node and its neighbours."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in "ab")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("offer"),
        least(hash_a, hash_b).alias("place"),
    )
    return candidates.groupBy("node").agg(min_by("offer", "place").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = skew_join(
            edges,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            costly_left=endpoint == "b",
        )
    cross_edges = edges.filter("leader_a != leader_b")
    return (
        cross_edges.select(
            least("leader_a", "leader_b"), greatest("leader_a", "leader_b")
        )
        .toDF("a", "b")
        .distinct()
    )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with its component's smallest node, using hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        leaders = nodes[local_connected_components(len(nodes), *indices.reshape(2, -1))]
        yield pa.record_batch([nodes, leaders], names=["node", "leader"])
