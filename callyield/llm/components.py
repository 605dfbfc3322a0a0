"""Connected components of a graph whose nodes are hashes.

Edges are partitioned into groups of bounded size, and a local union-find reduces each group to star graphs rooted at
their minimum nodes. Pointer jumping then links every node to its grandparent. Both steps preserve the components and
repeat until only disjoint stars remain, which takes a logarithmic number of iterations. The first iteration partitions
edges evenly. Later ones partition by the larger endpoint, which by then has at most one edge per group, so the centre
of a large star never becomes a hot key.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.llm.corpus import skew_safe_join, materialize

EDGES_PER_GROUP = 500_000


def connected_components(
    links: DataFrame, links_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``links`` is a two-column edge list and should already be materialized.
    """
    endpoint_cols = links.columns
    links = links.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    hash_cols = ["node", "root"]
    while True:
        num_groups = max(1, math.ceil(links.count() / links_per_group))
        bucketed_df = links.withColumn(
            "group", F.pmod(F.xxhash64(*hash_cols), num_groups)
        )
        hash_cols = ["node"]
        stars_df = materialize(
            bucketed_df.groupBy("group").applyInArrow(
                _union_find, "node long, root long"
            )
        )
        if num_groups == 1:
            return stars_df
        roots_df = stars_df.select(
            F.col("root").alias("node"), F.lit(None).alias("root")
        )
        parents_df = materialize(
            stars_df.union(roots_df)
            .groupBy("node")
            .agg(
                F.min("root").alias("parent"),
                ((F.count("root") > 0) & (F.count("*") > 1)).alias("unsettled"),
            )
        )
        if parents_df.where("unsettled").isEmpty():
            return stars_df
        joined_df = skew_safe_join(
            stars_df,
            parents_df.select(F.col("node").alias("root"), "parent"),
            "root",
            "node",
        )
        links = materialize(
            joined_df.select(
                "node", F.coalesce("parent", "root").alias("root")
            ).distinct()
        )


def _union_find(links: pa.Table) -> pa.Table:
    """Run vectorised union-find: attach each edge's larger root to its smaller root, then apply path compression."""
    nodes, endpoints = np.unique(
        np.stack([links["node"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parents != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "root": nodes[parents[is_child]]})
