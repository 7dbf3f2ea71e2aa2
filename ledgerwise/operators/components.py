"""Connected components of a graph given as a table of links.

Two steps alternate until nothing changes: every vertex hands the smallest
vertex it knows of to its larger neighbours, then to its smaller ones. Links
so turn into stars around the smallest vertex of each component, in a number
of rounds that grows with the logarithm of its size. Smallest neighbours are
aggregated before the shuffle, so a vertex with very many links is no problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.lineage import pin


def _smallest(links: DataFrame) -> DataFrame:
    """For every ``u`` the smallest ``v`` it is linked to; pinned, so that a join with it can be split."""
    return pin(links.groupBy("u").agg(F.min("v").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """(vertex, component) for each vertex in ``links``, a table of two columns.

    The component is its smallest vertex. Direction, repeats and links of a
    vertex with itself don't matter, except that a vertex which is only linked
    with itself is a component of its own; links with a null are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    given = pin(links.filter(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    stars, before = given.filter("u != v"), None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = pin(
            both.join(_smallest(both), "u")
            .filter("v > u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
            .distinct()
        )
        low = _smallest(large)
        small = large.join(low, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = pin(small.unionByName(low.select("u", F.col("low").alias("v"))).distinct())
        now = stars.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = given.select(F.explode(F.array("u", "v")).alias("vertex")).distinct()
    return roots.join(stars, F.col("vertex") == F.col("u"), "left").select(
        "vertex", F.coalesce("v", "vertex").alias("component")
    )
