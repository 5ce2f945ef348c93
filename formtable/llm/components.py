"""Connected components of a graph of ids, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtable.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of each node at the least id among them and the node.

    The large star moves the greater neighbours, the small star the lesser ones
    and the node itself. Either keeps the components as they are.
    """
    if large:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    least = sides.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    met = sides.join(least, "a")
    if large:
        out = met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = met.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return out.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every id in ``edges(a, b)``; the least id names a component.

    Runs until a pass changes nothing: the links then form one star per
    component. Each pass is stored, so the lineage stays short.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a > b").distinct(), "links")
    seen = None
    while True:
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 2**40),
                                F.bit_xor(F.xxhash64("b", "a"))).first())
        if state == seen:
            break
        seen = state
        links = stored(_star(_star(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
