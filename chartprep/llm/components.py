"""Connected components of a graph given as a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.config import stored


def _toward_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and the node itself.

    With ``only_larger`` this moves the larger neighbours, else the node and its smaller ones.
    """
    both = links.union(links.select("b", "a")) if only_larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    near = both.join(least, F.col("a") == F.col("node"))
    moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not only_larger:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("node", "m"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for links in columns a and b.

    Larger and smaller neighbours are moved to the smallest one in turn until every component is
    a star around its root.  Nodes without links, and null links, give no row.  Groups are only
    aggregated and joined, never gathered.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        links = stored(_toward_smallest(_toward_smallest(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
