"""Distributed connected components using hooking and pointer jumping (based on Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.sources.scratch import checkpoint_df


def _with_min_parent(edges_df: DataFrame) -> DataFrame:
    """Deduplicate the edges, add each node's minimum parent as ``best``, and checkpoint to truncate the lineage."""
    deduplicated_df = edges_df.groupBy("node", "parent").agg(
        F.bool_or("moved").alias("moved")
    )
    return checkpoint_df(
        deduplicated_df.withColumn(
            "best", F.min("parent").over(Window.partitionBy("node"))
        )
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the minimum reachable node id. Component roots are omitted.

    ``edges_df`` has two columns of node ids. Each edge is directed from the larger node to the smaller, its parent.
    Each iteration attaches a node and its other parents to its minimum parent, or to that parent's own minimum parent
    if it has one, until every component is a star. Duplicate edges are merged before the shuffle, so a task sees only
    the distinct parents of a node. A parent with many children is a hot key in a plain join of checkpoints, which AQE
    skew join handling can split.
    """
    endpoints = [F.col(name) for name in edges_df.columns]
    directed_df = edges_df.filter(endpoints[0] != endpoints[1]).select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    state_df = _with_min_parent(directed_df.distinct().withColumn("moved", F.lit(True)))
    while not state_df.filter("moved").isEmpty():
        is_min_parent = F.col("parent") == F.col("best")
        pointers_df = state_df.filter(is_min_parent).select(
            F.col("node").alias("best"), F.col("parent").alias("beyond")
        )
        state_df = _with_min_parent(
            state_df.join(pointers_df, "best", "left").select(
                F.when(is_min_parent, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("node"),
                F.coalesce("beyond", "best").alias("parent"),
                (~is_min_parent | F.col("beyond").isNotNull()).alias("moved"),
            )
        )
    return state_df.select("node", F.col("parent").alias("component"))
