"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star / small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star centred on its smallest node in O(log^2 n) rounds.  Each round is a
keyed ``min`` aggregation plus a join, so a node of huge degree is reduced on
the map side rather than collected into one task.  Lineage is cut after each
round by writing the edge set to a table under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import stored


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    d = _both_ways(e)
    m = d.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    return (d.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    d = _both_ways(e).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    to_min = d.join(m, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_link = m.select("u", F.col("m").alias("v"))
    return to_min.union(self_link).distinct()


def _normalise(e: DataFrame) -> DataFrame:
    """Store each undirected edge once as (larger, smaller)."""
    return (e.where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _fingerprint(e: DataFrame) -> tuple:
    """Count and two order-free hash sums of an edge set (one small aggregate).

    The star rounds only ever shrink or re-point edges; an unchanged
    fingerprint between rounds means the edge set reached its fixed point.
    """
    r = e.agg(F.count(F.lit(1)).alias("n"),
              F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h1"),
              F.sum(F.hash("v", "u").cast("decimal(38,0)")).alias("h2")).first()
    return (r.n, r.h1, r.h2)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node that has an edge to its component's smallest node.

    ``edges`` has string (or orderable) columns ``u`` and ``v``; self loops are
    ignored.  Returns ``node, root`` for every node in a component of two or
    more nodes (the root maps to itself).  Rounds go on until the edge set
    stops changing.
    """
    # A written table in the shared folder cuts the lineage; unlike an RDD
    # checkpoint it computes the round only once.
    e, seen = stored(_normalise(edges), "components"), None
    while (now := _fingerprint(e)) != seen:
        seen = now
        e = stored(_normalise(_small_star(_normalise(_large_star(e)))), "components")
    # After convergence every edge is (node, root) with root the component minimum.
    members = e.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return members.union(roots)
