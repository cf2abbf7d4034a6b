"""Connected components in a number of rounds that grows with the logarithm of
the longest chain.

Every round joins each node's neighbours to its least neighbour (first for the
larger neighbours, then for the smaller ones), which about halves distances.
A node with very many neighbours is handled by a grouped minimum, combined
map-side, and a join; no node's neighbours are gathered as one value. Each round is written as a table, so lost executors cost at most
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from docstage.session import scratch_path
from docstage.sources.broadcast import materialize


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _join_larger(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its least neighbour (or itself)."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _least_neighbour(both).select("u", F.least("u", "m").alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _join_smaller(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the least of them."""
    least = _least_neighbour(links)
    moved = links.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def components_of_links(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``links`` holds pairs of linked nodes. Returns (node, component) for every
    node that has a link to another one; component is the least node of its
    component. Links with a NULL end and links of a node to itself are ignored."""
    spark = links.sparkSession
    stars = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    before = None
    while True:
        seen = Observation()
        path = scratch_path(spark, "components")
        stars.observe(seen, F.count(F.lit(1)).alias("n"),
                      F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).write.parquet(path)
        state = (seen.get["n"], seen.get["h"])
        stars = spark.read.schema(stars.schema).parquet(path)
        if state == before or not state[0]:
            break
        before = state
        stars = _join_smaller(_join_larger(stars))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def connected_components(members: DataFrame, node: str = "node", attr: str = "attr") -> DataFrame:
    """``members`` holds (node, attr) pairs (attr NULL for a lone node). Nodes that
    share an attribute value are linked through that value's least node, so a
    value held by many nodes adds one link per node instead of all pairs.

    Returns (node, component): component is the least node of its component
    (binary order).
    """
    m = materialize(members.select(F.col(node).alias("n"), F.col(attr).alias("at")).distinct())
    shared = m.filter(F.col("at").isNotNull())
    hubs = shared.groupBy("at").agg(F.min("n").alias("hub"))
    found = components_of_links(shared.join(hubs, "at").filter("n != hub").select("n", "hub"), "n", "hub")
    return (m.select("n").distinct().join(found, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component")))
