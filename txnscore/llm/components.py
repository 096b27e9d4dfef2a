"""Connected components of a link table, without gathering links on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from txnscore.scratch import new_folder


def _staged(edges: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """The edges as a written table, with a count and checksum that tell whether a step changed them."""
    spark, folder, seen = edges.sparkSession, new_folder(edges.sparkSession, "links"), Observation()
    edges.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("sum")).write.parquet(folder)
    return spark.read.parquet(folder), (seen.get["n"], seen.get["sum"])


def _hang_on_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: move each node's larger (or smaller) neighbours to its smallest neighbour."""
    if larger:
        edges = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    roots = edges.groupBy("u").agg(F.min("v").alias("root")).select("u", F.least("u", "root").alias("root"))
    moved = edges.join(roots, "u")
    if larger:
        out = moved.where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    else:
        out = moved.where("v <> root").select(F.col("v").alias("u"), F.col("root").alias("v")).union(roots.select("u", F.col("root").alias("v")))
    return out.where("u <> v").distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (node, label) with each label replaced by the smallest label of the node's component.

    ``links`` (a, b) are undirected; their ends are nodes. Large-star and small-star
    steps alternate until every component is one star around its smallest node,
    after a number of steps that grows with the logarithm of the component size.
    Every step is a written table, so a lost executor repeats one step at most.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges, state = _staged(edges)
    before = None
    while state != before and state[0]:
        before = state
        edges, state = _staged(_hang_on_smallest(_hang_on_smallest(edges, larger=True), larger=False))
    rooted = nodes.join(edges.select(F.col("u").alias("node"), F.col("v").alias("root")), "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("label").alias("smallest"))
    return rooted.join(smallest, "root").select("node", F.col("smallest").alias("label"))
