"""Connected components of a graph represented as an edge list."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    In each iteration, every node takes its smallest neighbour as its parent and shortcuts to its grandparent, and
    its other edges are rewired to the parents of their endpoints (Liu and Tarjan, SOSA 2019). Path lengths halve
    each time, so few iterations are needed. Adjacency lists are never collected, and each iteration is
    materialised, which also truncates the lineage.
    """
    edges = materialize(edges.select(_orient_edge(*edges.columns))).filter(
        "node > root"
    )
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above_root"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        endpoints = F.when(is_parent_edge, F.col("node")).otherwise(
            F.col("parent")
        ), F.coalesce("above_root", "root")

        observation = Observation()
        observed = joined.observe(
            observation,
            F.count_if(~is_parent_edge | F.isnotnull("above_root")).alias("n_moved"),
        )
        edges = materialize(observed.select(_orient_edge(*endpoints))).filter(
            "node > root"
        )
        if not observation.get["n_moved"]:
            return parents.toDF("node", "root")


def with_component_roots(
    df: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Add the component ``root`` of each row's node. A node missing from ``components`` is its own root."""
    return df.join(components.toDF(node_col, "root"), node_col, "left").withColumn(
        "root", F.coalesce("root", node_col)
    )


def _orient_edge(src: Column | str, dst: Column | str) -> list[Column]:
    return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]
