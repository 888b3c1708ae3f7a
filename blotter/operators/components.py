"""Connected components of a graph held as DataFrames of vertices and edges.

Each round, every vertex joins the neighbour that comes first in a random-like
order, and follows that neighbour's own choice one step further. Edges are then
redrawn between the vertices that were joined, so the graph shrinks several times
over in each round, whatever its shape: a long chain or a wide mesh takes no more
rounds than a star. The choices of all rounds are put together at the end. Every
step is stored as a table, as planning over checkpoints took longer in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import stored


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    `vertices` has an orderable column `id` (a struct works); `edges` has
    `src` and `dst` of the same type, in either or both directions. Returns
    `id`, `component`.
    """
    return vertices.select("id").distinct().join(_joined_vertices(edges), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def _joined_vertices(edges: DataFrame) -> DataFrame:
    """`id` and `component` of every vertex with an edge to another."""
    ends = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    links = stored(ends.unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    rounds = []
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(rounds))).alias("place"), F.col(c).alias("id"))
        first = links.groupBy("src").agg(F.min(order("dst")).alias("_first"))
        chosen = stored(first.select(F.col("src").alias("id"), F.least("_first", order("src"))["id"].alias("to")))
        further = chosen.select(F.col("id").alias("to"), F.col("to").alias("_further"))
        joined = stored(chosen.join(further, "to").select("id", F.col("_further").alias("to")))
        rounds.append(joined)
        moved = links.join(joined.select(F.col("id").alias("src"), F.col("to").alias("_src")), "src").join(
            joined.select(F.col("id").alias("dst"), F.col("to").alias("_dst")), "dst"
        )
        links = stored(moved.where("_src != _dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).distinct())
    if not rounds:
        return links.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    # Vertices without edges in a later round stay where they are.
    groups = rounds.pop()
    while rounds:
        final = groups.select(F.col("id").alias("to"), F.col("to").alias("_final"))
        groups = stored(rounds.pop().join(final, "to", "left").select("id", F.coalesce("_final", "to").alias("to")))
    least = groups.groupBy("to").agg(F.min("id").alias("component"))
    return stored(groups.join(least, "to").select("id", "component"))
