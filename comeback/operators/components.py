"""Connected components of a graph with long chains and very high-degree nodes."""

import sys
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, sort_array

from comeback.operators.keyed import join_lookup
from comeback.workspace import checkpoint

# A task holds about this many edges in memory at a time.
EDGES_PER_CHUNK = 250_000

# Serialize the helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_chunk_roots(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Map each node in a chunk to the root of its local component: the node with the lowest hash."""
    codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]), sort=True)
    hash_order = np.argsort(
        pd.util.hash_array(nodes, hash_key=f"{seed:016}"), kind="stable"
    )
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[codes].reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pd.DataFrame({"node": nodes, "root": nodes[parent]})


def _iter_chunk_roots(
    frames: Iterator[pd.DataFrame], seed: int, size: int
) -> Iterator[pd.DataFrame]:
    chunk = []
    for frame in frames:
        chunk.append(frame)
        if sum(map(len, chunk)) >= size:
            yield _find_chunk_roots(pd.concat(chunk), seed)
            chunk = []
    if chunk:
        yield _find_chunk_roots(pd.concat(chunk), seed)


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label every `node` of the string edges `(a, b)` with a `component`, the ID of one member.

    Each iteration finds and contracts the components within bounded chunks of the edge list.
    A node with different roots in different chunks links those roots, and these edges form the
    next, smaller graph. Any partitioning of the edges is valid, so a high-degree node can span many
    chunks. Roots are chosen with a new hash seed, so chains shrink by a constant factor each time.
    """
    contractions = []
    while True:
        find_roots = partial(
            _iter_chunk_roots, seed=len(contractions), size=edges_per_chunk
        )
        roots = checkpoint(
            # Sorting keeps a node's edges together and makes chunks deterministic on task retry.
            edges.sortWithinPartitions("a", "b")
            .mapInPandas(find_roots, "node string, root string")
            .groupBy("node")
            .agg(sort_array(collect_set("root")).alias("roots"))
        )
        first_root = col("roots")[0]
        contractions.append(roots.select("node", first_root.alias("component")))
        root_edges = roots.select(
            first_root.alias("a"), explode("roots").alias("b")
        ).where("a != b")
        edge_count = root_edges.count()
        if not edge_count:
            break
        edges = root_edges.distinct().repartitionByRange(
            ceil(edge_count / edges_per_chunk), "a", "b"
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        component_mapping = labels.toDF("component", "merged_into")
        labels = checkpoint(
            join_lookup(contraction, component_mapping, ["component"], "left").select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels
