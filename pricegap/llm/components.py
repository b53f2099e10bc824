"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegap.llm.tables import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours to the smallest node around: every node's larger neighbours,
    or every node itself and its smaller neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        both = both.filter("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    around = both.join(least.withColumn("m", F.least("a", "m")), "a")
    if larger_only:
        moved = around.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = around.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            around.select("a", F.col("m").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node but roots.

    ``links`` has two columns of one type, ``a`` and ``b``.  Rounds of relinking
    towards smaller nodes, a distributed union-find, leave a star for each
    component; each round is stored, and only whether one more is needed
    reaches the driver.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        parents = edges.select(F.col("b").alias("a")).distinct()
        twice = edges.groupBy("a").count().filter("count > 1")
        if edges.join(parents, "a", "left_semi").isEmpty() and twice.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "links")
