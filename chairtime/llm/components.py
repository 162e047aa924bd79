"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairtime.session import shared_dir


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges``: the smallest
    node that can be reached. Edges with a null end and loops are ignored.

    Each round every node points at its smallest neighbour, pointers are followed to
    their roots, and the edges between different roots form the next, smaller graph.
    Every step is an aggregate or a join of two stored tables, so a node that a third
    of all edges share is split by adaptive execution, and a lost executor costs no
    more than one step.
    """
    shared_dir(edges.sparkSession)
    one_way = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b")
    graph = one_way.union(one_way.select("b", "a")).distinct().checkpoint()
    found = None
    while not graph.isEmpty():
        roots = _roots(graph.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                       .withColumn("root", F.least("node", "root")).checkpoint())
        found = roots if found is None else _follow(found, roots).checkpoint()
        near = roots.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        far = roots.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        graph = (graph.join(near, "a").join(far, "b").filter("ra != rb")
                 .select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct().checkpoint())
    if found is None:
        return one_way.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    return found.withColumnRenamed("root", "component")


def _follow(pointers: DataFrame, roots: DataFrame) -> DataFrame:
    """Pointers moved on by one step, where their target points further."""
    onward = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
    return pointers.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))


def _roots(pointers: DataFrame) -> DataFrame:
    while True:
        onward = pointers.filter("node != root").select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = pointers.join(onward, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        pointers = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return pointers
