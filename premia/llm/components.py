"""Connected components of a link table, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    ``links`` is read more than once, so it should be a table or cheap to compute.

    Each round hangs the larger neighbours of every id, then the smaller ones, on its smallest neighbour,
    until the links form stars.  Rounds grow with the logarithm of the longest chain.  Smallest neighbours
    are found by grouping, which combines before it shuffles, so an id with very many links is no burden.
    """
    edges = links.where("a <> b")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small_least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(small_least, "a")
        after = stored(small.select("a", F.col("least").alias("b")).union(small.where("b <> least").select("b", "least")).distinct(), "links")
        # stars: no id is both a centre and a leaf, and each leaf has one centre
        ends = after.select(F.col("a").alias("id"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).union(after.select("b", F.lit(0), F.lit(1)))
        tangled = ends.groupBy("id").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre")).where("leaf + centre > 1").limit(1).count()
        edges = after
        if not tangled:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
