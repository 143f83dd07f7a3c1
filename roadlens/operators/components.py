"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.runtime import saved


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of a link table: columns ``node`` and ``component`` (its smallest node).

    Alternating star contraction: every node's larger neighbours, then its smaller ones, are hung
    on the smallest node seen, until nothing changes. Each pass joins and groups the link table,
    never holds a component in one place, and the number of passes grows with the logarithm of
    the longest path. Links with a null end or from a node to itself are ignored.
    """
    edges = saved(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
                  .distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("lo", "hi")).toDF("u", "v")
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(low, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
                 .distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi")
                 .select(F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
                         F.col("m").alias("lo")).distinct())
        edges = saved(small, "links")
        before, state = state, _state(edges)
        if state == before:
            break
    top = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(top)


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return tuple(row)
