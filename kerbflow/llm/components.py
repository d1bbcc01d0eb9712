"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.grouping import look_up
from kerbflow.sources.scratch import materialize, release


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges must satisfy ``high`` > ``low``. Roots have no output row of their own. Converges in
    O(log² nodes) iterations for any graph. Each iteration is materialized, and neighbours are
    reduced to their minimum rather than collected into a list.
    """
    edges = materialize(input_edges.select("high", "low").distinct())
    while True:
        adjacency = edges.select(
            F.stack(F.lit(2), "high", "low", "low", "high").alias("low", "other")
        )
        neighbour_bounds = materialize(
            adjacency.groupBy("low").agg(
                F.min("other").alias("least"), F.max("other").alias("greatest")
            )
        )
        # Converged to a star forest once every node with a smaller neighbour has no others.
        if neighbour_bounds.filter("least < low AND least != greatest").isEmpty():
            release(neighbour_bounds)
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))

        # Large-star: link each node's larger neighbours to the minimum of it and its neighbours.
        large_star = look_up(edges, neighbour_bounds, ["low"]).select(
            "high", F.least("low", "least").alias("low")
        )
        # Small-star: link each node and its smaller neighbours to their minimum.
        min_neighbours = materialize(
            large_star.groupBy("high").agg(F.min("low").alias("least"))
        )
        new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        small_star = look_up(large_star, min_neighbours, ["high"]).select(
            new_high.alias("high"), F.col("least").alias("low")
        )
        previous_edges = edges
        edges = materialize(small_star.distinct())
        release(previous_edges, neighbour_bounds, min_neighbours)
