"""Connected components of an edge table, by alternating large and small stars.

Each round links every vertex to the smallest one it knows, using joins and map-side minima
only; no neighbour list is ever gathered.  The edge table is checkpointed once per round.  The
search ends as soon as the edges are separate stars, which may be before the first round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icurisk.session import ensure_checkpoint_dir


SALTS = 64


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``u`` has one ``v`` and no ``v`` is a ``u`` too."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("v").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    known = ends.groupBy("e.id").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down"))
    return known.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def _with_lowest(edges: DataFrame, at_most: Column) -> tuple[DataFrame, DataFrame]:
    """``edges`` with the smallest known ``low`` of their ``u``, and ``(u, low)`` itself.

    ``at_most`` is a further bound.  The edges of a vertex are dealt over ``SALTS`` groups, so that one
    with very many is not joined in one task; only a row per group is.
    """
    dealt = edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)))
    part = dealt.groupBy("u", "salt").agg(F.min("v").alias("low"))
    lowest = part.groupBy("u").agg(F.min("low").alias("low")).select("u", F.least("low", at_most).alias("low"))
    return dealt.join(part.select("u", "salt").join(lowest, "u"), ["u", "salt"]).select("u", "v", "low"), lowest


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for each vertex of ``edges(u long, v long)`` but the smallest of its component.

    ``component`` is the smallest vertex reachable.  Self-links and rows with a null are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    while not _are_stars(stars):
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near, _ = _with_lowest(both, F.col("u"))
        large = near.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        near, lowest = _with_lowest(large, F.lit(None).cast("long"))
        small = near.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        stars = small.union(lowest.select("u", F.col("low").alias("v"))).distinct().checkpoint()
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
