"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wattloom.llm.arrays import union_sets
from wattloom.llm.partitioning import (
    Materializer,
    explode_salts,
    with_salt,
    salt_bitmask_agg,
)


def connected_components(
    edges: DataFrame, materializer: Materializer, task_links: int = 1 << 20
) -> DataFrame:
    """Return each non-root `node` with the smallest node in its component as `root`.

    `edges` must be materialized, with each `node` (a long) pointing to a smaller `parent`; duplicates are allowed.
    Each iteration repartitions to about `task_links` edges per task, contracts each partition with union-find, and
    then applies pointer jumping. Path lengths at least halve per iteration, until every node points to its root.
    Edges are partitioned by their larger endpoint to avoid skew when millions of nodes point to the same root.
    """
    while True:
        partitioned = edges.select("node", "parent").repartition(
            edges.count() // task_links + 1, "node"
        )
        contracted = materializer(
            partitioned.mapInArrow(
                _contract_edges, "node long, parent long, moved boolean"
            )
        )
        edges = materializer(_jump_pointers(contracted))
        if edges.filter("moved").isEmpty():
            return edges.select("node", col("parent").alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["parent"]]) for batch in batches]
    if not endpoints:
        return
    node_ids, (nodes, parents) = np.unique(np.hstack(endpoints), return_inverse=True)
    roots = union_sets(np.arange(len(node_ids)), nodes, parents)
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    moved = np.isin(non_roots, nodes[roots[nodes] != parents])
    yield pa.record_batch(
        {
            "node": node_ids[non_roots],
            "parent": node_ids[roots[non_roots]],
            "moved": moved,
        }
    )


def _jump_pointers(edges: DataFrame) -> DataFrame:
    edges = with_salt(edges, "node")
    grandparents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    grandparent_lookup = (
        edges.groupBy("parent").agg(salt_bitmask_agg()).join(grandparents, "parent")
    )
    return edges.join(
        explode_salts(grandparent_lookup), ["parent", "salt"], "left"
    ).select(
        "node",
        coalesce("grandparent", "parent").alias("parent"),
        (col("moved") | col("grandparent").isNotNull()).alias("moved"),
    )
