"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from secondsale.operators.joins import lookup_join
from secondsale.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``a, b`` between integer nodes, label each ``node`` with the minimum node id in its ``component``.

    The root nodes themselves are omitted. The number of iterations is logarithmic in the longest path.
    Neighbours are only aggregated or joined, never collected, so a high-degree node cannot overload a task.
    """
    edges = pairs.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood minimum. Edges always point to the smaller id."""
    min_ids = edges.groupBy(col("node").alias("other")).agg(
        F.min("other").alias("lowest")
    )
    return lookup_join(edges, min_ids, ["other"]).select(
        "node", coalesce("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_ids = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    source = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return (
        lookup_join(edges, min_ids, ["node"])
        .select(source.alias("node"), col("lowest").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return stats.filter("degree > 1 AND lowest < node").isEmpty()
