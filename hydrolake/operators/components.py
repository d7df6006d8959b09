"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.session import stored


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges (a, b)``: the smallest id it can reach.

    Alternates two star operations until the edges no longer change: first every node passes its
    smallest neighbour on to its larger neighbours, then to its smaller ones.  The edges never grow in
    number, and the smallest neighbour is an ordinary aggregate, so a node with very many edges is
    combined before the shuffle.  Loops, repeated edges and nulls count for nothing.  Every step is
    written to the shared folder, which keeps plans short and lets a lost executor's work be read again.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    now = stored(links.distinct(), "components")
    state = None
    while True:
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
            .where("u <> v")
            .distinct()
        )
        now = stored(small, "components")
        after = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).union(now.select("v", "v").distinct())
