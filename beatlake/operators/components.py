"""Connected components by randomised contraction.

In each iteration every node merges into the lowest-ranked of itself and its neighbours, ranked by a
newly seeded hash. This removes a constant fraction of the nodes for any graph, so even a long chain
takes a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Once the edge count is small enough, a single task labels the remaining graph.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.storage.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns ``a`` and ``b``.

    Returns ``node`` and ``component``, where the component ID is one of its nodes. Isolated
    nodes are omitted; each is its own component.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    edges = _materialize_distinct_edges(edges)
    contractions: list[DataFrame] = []
    while edges.count() > edges_per_task:
        merges = materialize(_choose_merges(edges, seed=len(contractions)), "merges")
        contractions.append(merges)
        for endpoint in ("a", "b"):
            edges = edges.join(merges.withColumnRenamed("node", endpoint), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("merged_into", endpoint)
        edges = _materialize_distinct_edges(edges)

    labels = edges.coalesce(1).mapInPandas(
        _label_components, f"node {node_type}, component {node_type}"
    )
    for merges in reversed(contractions):
        parent_labels = labels.withColumnRenamed("node", "merged_into")
        labels = merges.join(parent_labels, "merged_into", "left").select(
            "node", F.coalesce("component", "merged_into").alias("component")
        )
    return materialize(labels, "components")


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct(), "edges")


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_rank("a"), hash_rank("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("merged_into"))


def _label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label components with a vectorised union-find, linking each edge's larger root to the smaller."""
    batches = list(batches)
    if not batches:
        return
    endpoints, nodes = pd.factorize(pd.concat(batches)[["a", "b"]].to_numpy().ravel())
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    yield pd.DataFrame({"node": nodes, "component": nodes[root]})
