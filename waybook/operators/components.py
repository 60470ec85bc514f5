"""Connected components of a graph represented as an edge list.

Each iteration applies the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014), which never increase the edge count and shorten long paths
quickly. They use aggregations and splittable joins, so a high-degree node is never confined to one
task. Between iterations, each task also merges its edges locally, which saves most iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybook.operators.joins import splittable_join
from waybook.sources.scratch import checkpoint

# Number of edges a task merges at a time. This limits its memory to a few hundred megabytes.
EDGES_PER_MERGE = 2_000_000


def connected_components(
    edges_df: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, omitting that root's own row.

    `edges_df` has two non-null integer columns. Direction, duplicates and self-loops are ignored.
    """
    edges_df = edges_df.toDF("a", "b").filter("a <> b")
    edges_df = edges_df.selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS parent"
    )
    edges_df = checkpoint(edges_df)
    # The edge count never grows, and more edges per partition means fewer iterations.
    num_partitions = 1 + edges_df.count() // edges_per_merge
    while True:
        edges_df = checkpoint(
            _merge_within_partitions(
                edges_df.distinct().coalesce(num_partitions), edges_per_merge
            )
        )
        if num_partitions == 1 or _has_converged(edges_df):
            return edges_df.withColumnRenamed("parent", "component")
        edges_df = _small_star(_large_star(edges_df))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every component is a star, i.e. no node with a parent has another edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(has_parent) AND count(*) > 1 AS unsettled")
    )
    return degrees_df.filter("unsettled").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's smallest parent, if it has one."""
    min_parents_df = edges_df.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    joined_df = splittable_join(edges_df, min_parents_df, "parent", "left")
    return joined_df.selectExpr("node", "coalesce(smallest, parent) AS parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))
    joined_df = splittable_join(edges_df, min_parents_df, "node")
    return joined_df.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _merge_within_partitions(edges_df: DataFrame, edges_per_merge: int) -> DataFrame:
    """Replace each partition's edges with stars of the same connectivity, using union-find."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def merge_edges(batches):
        endpoints = [
            batch[column].to_numpy()
            for column in ("node", "parent")
            for batch in batches
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        src, dst = node_indices.reshape(2, -1)
        roots = np.arange(len(nodes))
        while len(src):
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            is_unmerged = roots[src] != roots[dst]
            src = roots[src[is_unmerged]]
            dst = roots[dst[is_unmerged]]
        is_child = roots != np.arange(len(nodes))
        return pa.record_batch(
            {"node": nodes[is_child], "parent": nodes[roots[is_child]]}
        )

    def merge_partition(batches):
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_merge):
                buffer.append(batch.slice(start, edges_per_merge))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= edges_per_merge:
                    yield merge_edges(buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield merge_edges(buffer)

    return edges_df.mapInArrow(merge_partition, "node BIGINT, parent BIGINT")
