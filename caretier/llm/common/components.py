"""Connected components using alternating partition-local contraction and large-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Contracting the edges
within each task replaces the paper's small-star step.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretier.llm.common.arrays import to_numpy_columns
from caretier.llm.common.frames import join_totals_skew_safe
from caretier.llm.common.tasks import coalesce_batches, map_partitions
from caretier.runtime import materialize

_EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Compute ``(node, component_id)`` rows from a two-column edge list.

    The component ID is the smallest node in the component; that node is omitted from the output.
    Each task holds at most ``edges_per_task`` edges plus one Arrow batch at a time.
    """
    edges_df = materialize(
        edges_df.toDF("node", "root").filter(F.col("node") != F.col("root"))
    )
    num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
    contract = partial(_contract_edges, limit=edges_per_task)
    # Run the first contraction without a shuffle, which also reduces skew from high-degree nodes.
    partitioned_df = edges_df.coalesce(num_partitions)
    while True:
        # Sort so that a retried task contracts the same groups of edges.
        stars_df = map_partitions(
            partitioned_df.sortWithinPartitions("node", "root"), contract, _EDGE_SCHEMA
        )
        edges_df = materialize(stars_df.distinct())
        bidirectional_df = edges_df.union(edges_df.select("root", "node")).toDF(
            "node", "neighbor"
        )
        node_stats_df = bidirectional_df.groupBy("node").agg(
            F.least(F.min("neighbor"), "node").alias("lowest"),
            F.count("*").alias("degree"),
        )
        if node_stats_df.filter(
            (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return edges_df.withColumnRenamed("root", "component_id")
        large_star_df = join_totals_skew_safe(
            edges_df.toDF("neighbor", "node"), node_stats_df, "node"
        )
        partitioned_df = (
            large_star_df.select("neighbor", "lowest").toDF("node", "root").distinct()
        )
        partitioned_df = partitioned_df.repartition(num_partitions, "node")


def with_component_id(
    df: DataFrame, components_df: DataFrame, node_col: str
) -> DataFrame:
    """Add the ``component_id`` for ``node_col``, defaulting to the node's own ID if unmatched."""
    joined_df = df.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", node_col))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` in memory with the smallest node in their component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, limit):
        nodes, indices = np.unique(
            to_numpy_columns(edges, "node", "root"), return_inverse=True
        )
        roots = nodes[local_connected_components(len(nodes), *indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
