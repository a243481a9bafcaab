"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows with
the logarithm of a component's size, not with its diameter, and no step increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from ratelake.storage import stage


def build_star_edges(df: DataFrame, node_col: str, keys: list[str]) -> DataFrame:
    """Build edges connecting nodes with the same ``keys``, using one star per key instead of all pairs."""
    hubs = df.groupBy(keys).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("high")
    )
    hubs = stage(hubs.filter(col("low") != col("high")).drop("high"), "hubs")
    return (
        df.join(hubs, keys)
        .select(col(node_col).alias("high"), "low")
        .filter(col("high") != col("low"))
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each edge's ``high`` node to the minimum neighbour of its ``low`` node."""
    parents = min_neighbours.select(col("high").alias("low"), "lowest")
    return edges.join(parents, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_find_min_neighbours(edges), "high")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return stage(edges.groupBy("high").agg(F.min("low").alias("lowest")), "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("n_up"), count("*").alias("degree")
    )
    return degrees.filter((col("n_up") > 0) & (col("degree") > 1)).isEmpty()


def label_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col``, the smallest node in each row's connected component, given ``(high, low)`` edges."""
    edges = stage(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stage(
            _small_star(_large_star(edges, _find_min_neighbours(edges))).distinct(),
            "edges",
        )
    labels = edges.select(col("high").alias(node_col), col("low").alias(label_col))
    return nodes.join(labels, node_col, "left").withColumn(
        label_col, coalesce(label_col, node_col)
    )
