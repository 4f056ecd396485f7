"""Connected components by alternating large-star and small-star passes.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
passes is logarithmic in the length of the longest path, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.skew import lookup
from eventmart.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges ``(node, low)`` with ``node > low``.

    The minimum node itself has no output row.
    """
    edges = materialize(input_edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return lookup(edges, min_neighbours, ["low"], "left").select(
        "node", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("low").alias("lowest"))
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("node")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, min_neighbours, ["node"])
        .select(source_node.alias("node"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
