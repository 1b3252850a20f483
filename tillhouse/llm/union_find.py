"""Distributed union-find.

Edges are hashed into partitions of bounded size, and a local union-find contracts each partition to
star graphs. If an id gets different roots in different partitions, those roots are merged in the
next iteration. A self-join performs pointer jumping until every id has one final root. Rows are
never grouped by root, so even a very large component stays distributed across partitions.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import broadcast_if_small, configure_session, settle

EDGES_PER_PARTITION = 1 << 20


def union_find(
    links: DataFrame, links_per_part: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Map each ``id`` in a two-column edge list to ``root``, its connected component's minimum id.

    Roots have no row of their own. ``links`` is read twice, so it should be materialized.
    """
    configure_session(links.sparkSession)
    num_partitions = max(1, math.ceil(links.count() / links_per_part))

    def contract_partitions(edges: DataFrame, *partition_cols: str) -> DataFrame:
        partitioned = edges.withColumn(
            "part", F.pmod(F.xxhash64(*partition_cols), F.lit(num_partitions))
        )
        return settle(
            partitioned.groupBy("part").applyInArrow(
                _contract_edges, "id long, root long"
            )
        )

    forest = contract_partitions(links.toDF("id", "root"), "id", "root")
    while num_partitions > 1 and not _is_flat(forest):
        min_roots = forest.groupBy(F.col("id").alias("via")).agg(
            F.min("root").alias("further")
        )
        joined = forest.join(
            broadcast_if_small(settle(min_roots)), F.col("root") == F.col("via"), "left"
        )
        root = F.coalesce("further", "root").alias("root")
        forest = contract_partitions(joined.select("id", root), "id")
    return forest


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every id has exactly one root and is not itself used as a root."""
    endpoints = forest.select(
        F.posexplode(F.array("id", "root")).alias("is_root", "id")
    )
    is_unresolved = (F.min("is_root") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _contract_edges(links: pa.Table) -> pa.Table:
    edges = np.stack([links["id"].to_numpy(), links["root"].to_numpy()])
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, compressed := parent[parent]):
            parent = compressed
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(ids)))
    return pa.table({"id": ids[non_roots], "root": ids[parent[non_roots]]})
