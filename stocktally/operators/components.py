"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from stocktally.operators.joins import skew_aware_join
from stocktally.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, return each node with the minimum node of its component as ``root``.

    Root nodes themselves are omitted. Each iteration roughly halves path lengths and never adds edges. A node's
    neighbours are only ever aggregated to their minimum, so high-degree nodes cost no more than others.
    """
    node = col("node")
    root = col("root")
    min_neighbour = col("_lowest")
    edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    edges = materialize(edges.filter(node != root).distinct())
    while True:
        # Large-star: if an edge's target has a smaller neighbour, redirect the edge to the smallest one.
        min_neighbours = edges.groupBy(node.alias("root")).agg(
            F.min("root").alias("_lowest")
        )
        large_star = skew_aware_join(edges, min_neighbours, ["root"]).select(
            node,
            coalesce(min_neighbour, root).alias("root"),
            min_neighbour.isNotNull().alias("_changed"),
        )
        # Small-star: keep each node's edge to its smallest neighbour and reattach its other edges to that neighbour.
        needs_relink = root != min_neighbour
        small_star = skew_aware_join(
            large_star,
            large_star.groupBy(node).agg(F.min(root).alias("_lowest")),
            ["node"],
        ).select(
            when(needs_relink, root).otherwise(node).alias("node"),
            min_neighbour.alias("root"),
            (col("_changed") | needs_relink).alias("_changed"),
        )
        next_edges = materialize(
            small_star.groupBy(node, root).agg(bool_or("_changed").alias("_changed"))
        )
        edges = next_edges.drop("_changed")
        if next_edges.filter("_changed").isEmpty():
            return edges
