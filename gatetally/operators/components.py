"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and each iteration roughly halves the length of a chain. No step collects adjacency lists:
each aggregates the minimum neighbour per node and joins it back with a skew-tolerant join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from gatetally.operators.joins import join_many_to_one
from gatetally.session import staged


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` in an edge list to its `component`, the smallest node connected to it.

    The smallest node of each component is omitted, as are nodes that only have self-loops.
    """
    edges = staged(
        df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum lower neighbour, if any."""
    joined = join_many_to_one(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower neighbours to its minimum neighbour."""
    edges = join_many_to_one(edges, _min_neighbours(edges, "high"), ["high"])
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return edges.select(high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()
