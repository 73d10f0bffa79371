"""Connected components for graphs of any size, using iterative partition-local contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, count, explode, sort_array

from footfall.llm.skew import salted_join
from footfall.session import ROWS_PER_TASK, get_size_limit
from footfall.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID reachable from it.

    ``edges_df`` must have long columns ``low`` and ``high``, with ``low`` < ``high``.

    Each iteration range-partitions the edges, in both directions, into about ``spark.footfall.rowsPerTask`` rows per
    task. This co-locates a node's edges unless its degree is very high, and each task finds a local root per node.
    When a node has several roots, edges between them feed the next iteration. The final labels are then propagated
    back through the iterations. Those joins are salted because a single root may cover most of the graph.
    """
    rows_per_task = get_size_limit(edges_df.sparkSession, ROWS_PER_TASK)
    pending_df = materialize(edges_df.select("low", "high"))
    iteration_labels = []
    edge_count = pending_df.count()
    while edge_count:
        bidirectional_df = pending_df.selectExpr(
            "stack(2, low, high, high, low) AS (node, other)"
        )
        partitioned_df = bidirectional_df.repartitionByRange(
            math.ceil(2 * edge_count / rows_per_task), "node", "other"
        )
        local_roots_df = partitioned_df.mapInArrow(
            _find_local_roots, "node long, root long"
        )
        roots_df = materialize(
            local_roots_df.groupBy("node").agg(
                sort_array(collect_set("root")).alias("roots")
            )
        )
        iteration_labels.append(
            roots_df.select("node", col("roots")[0].alias("component"))
        )
        root_edges_df = roots_df.select(
            col("roots")[0].alias("low"), explode("roots").alias("high")
        ).filter("low < high")
        pending_df = root_edges_df.distinct()
        edge_count = root_edges_df.count()

    labels_df = (
        iteration_labels.pop()
        if iteration_labels
        else pending_df.toDF("node", "component")
    )
    for previous_labels_df in reversed(iteration_labels):
        sizes_df = previous_labels_df.groupBy("component").agg(
            count("*").alias("members")
        )
        updates_df = materialize(
            sizes_df.join(
                labels_df.toDF("component", "last").filter("last < component"),
                "component",
            )
        )
        joined_df = salted_join(
            previous_labels_df, updates_df, ["component"], ["node"], "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("last", "component").alias("component")
        )
    return labels_df


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the smallest node reachable from each node within a partition, using union-find with pointer jumping."""
    edges = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
