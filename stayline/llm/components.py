"""Connected components for arbitrarily large graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.bounded import salted_join
from stayline.sources.scratch import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges (`node`, `root`) with `node` > `root`.

    Component roots are omitted from the result. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    no edge changes. They never increase the edge count and converge in few iterations, even on long chains. Minima are
    pre-aggregated and both joins are salted to avoid skew from giant components and high-degree nodes.
    """
    while True:
        parents_df = edges_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("lower")
        )
        large_star_df = salted_join(edges_df, parents_df, ["root"], "left").select(
            "node",
            F.coalesce("lower", "root").alias("root"),
            F.col("lower").isNotNull().alias("moved"),
        )
        min_df = large_star_df.groupBy("node").agg(
            F.min("root").alias("lowest"), F.max("moved").alias("was_lifted")
        )
        needs_rewire = F.col("root") != F.col("lowest")
        small_star_groups = salted_join(large_star_df, min_df, ["node"]).groupBy(
            F.when(needs_rewire, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("lowest").alias("root"),
        )
        flagged_df = checkpoint(
            small_star_groups.agg(
                F.max(needs_rewire | F.col("was_lifted")).alias("moved")
            )
        )
        edges_df = flagged_df.drop("moved")
        if not flagged_df.agg(F.max("moved")).first()[0]:
            return edges_df


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `connected_components` in memory for the edges of a single task.

    Returns at most one (node, root) edge per node, preserving the connectivity of the input.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]
