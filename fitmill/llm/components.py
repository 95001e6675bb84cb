"""Connected components for graphs of any size, using partition-local contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from fitmill.llm.tasks import rebatch
from fitmill.operators.frames import shuffle_partitions
from fitmill.operators.joins import join_many_to_one
from fitmill.workspace import stage_and_release

_MIN_EDGES_PER_TASK = 1000


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node reachable through this partition's edges."""
    for edges in rebatch(batches, math.inf):
        endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        pairs = node_indices.reshape(2, -1)
        while pairs.size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            pairs = roots[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def with_component(
    df: DataFrame,
    components_df: DataFrame,
    node_col: str = "node",
    output_col: str = "component",
) -> DataFrame:
    """Add each row's component label. An isolated node is its own component."""
    labels_df = components_df.select(
        col("node").alias(node_col), col("component").alias(output_col)
    )
    return join_many_to_one(df, labels_df, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each `node` with the smallest node reachable from it as its `component`.

    `edges_df` (a, b) should already be materialized. Edges are spread evenly over the session's
    shuffle partitions, or more if a partition would exceed `links_per_task`, and contracted
    locally. A node with different roots in different partitions adds edges between those roots.
    The contracted graph is solved recursively until it is small enough for one task. Recursion
    depth is logarithmic for randomly ordered node ids.
    """
    n_edges = edges_df.count()
    target_parallelism = min(
        shuffle_partitions(edges_df), n_edges // _MIN_EDGES_PER_TASK
    )
    n_partitions = max(math.ceil(n_edges / links_per_task), target_parallelism, 1)
    partitioned_df = edges_df.select("a", "b").repartition(n_partitions)
    local_roots_df = stage_and_release(
        partitioned_df.mapInArrow(_find_local_roots, "node bigint, root bigint")
    )
    if n_partitions == 1:
        return local_roots_df.withColumnRenamed("root", "component")
    parents_df = local_roots_df.groupBy("node").agg(F.min("root").alias("parent"))
    root_edges_df = local_roots_df.join(parents_df, "node").where("root != parent")
    contracted_df = stage_and_release(
        root_edges_df.selectExpr("parent AS a", "root AS b").distinct()
    )
    labelled_df = with_component(
        parents_df, connected_components(contracted_df, links_per_task), "parent"
    )
    return stage_and_release(labelled_df.select("node", "component"))
