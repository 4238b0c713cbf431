"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.llm.storage import stored

HOT_NODE = 1000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); ``root`` is the smallest node it can reach.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of rounds grows with the logarithm of the longest chain. Edges stay
    distributed. A node with more than its part of all edges is looked up in a
    broadcast table, which has at most one row per shuffle partition, so its
    edges need not meet in one task.
    """
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "edges")
    before = None
    state = (links.count(), None)
    while True:
        most = max(HOT_NODE, 2 * state[0] // partitions)
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.min("root").alias("least"), F.count(F.lit(1)).alias("n")).select("node", F.least("node", "least").alias("least"), "n")
        hot = F.broadcast(nearest.where(F.col("n") > most).drop("n"))
        found = both.join(hot, "node").unionByName(both.join(hot, "node", "left_anti").join(nearest.where(F.col("n") <= most).drop("n"), "node"))
        large = found.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(smallest, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
        )).alias("e")).select("e.*").where("node != root").distinct()
        links = stored(small, "edges")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select("root").distinct().select(F.col("root").alias("node"), "root")
    return links.unionByName(roots)
