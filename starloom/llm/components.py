"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import Stored


#: Tasks that the rows of one key can be dealt to in a join.
SHARES = 256


def _towards_minimum(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them.

    With ``both_ways`` larger neighbours move to the minimum of the whole
    neighbourhood, otherwise the node and its smaller neighbours do.
    """
    seen = edges.union(edges.select("b", "a")) if both_ways else edges
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = seen.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable node of every node that has an edge to another.

    Returns ``node`` and ``component`` (both long), one row per node that an
    edge joins to a different node; isolated nodes, loops and edges with a
    null end have no row.  The graph shrinks to stars around the minima in a
    logarithmic number of rounds.  A round only takes minima per node and
    joins them back, so that a node with very many edges is aggregated
    before the shuffle and split by adaptive joins.
    """
    now = edges.select(
        F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b")
    ).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    now, state = Stored(now, "edges"), None
    while True:
        count = tuple(now.df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if count == state or not count[0]:
            return now.df.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.df.select("b", "b").distinct()
            )
        state = count
        after = Stored(_towards_minimum(_towards_minimum(now.df, True), False), "edges")
        now.drop()
        now = after


def join_spread(rows: DataFrame, figures: DataFrame, key: str) -> DataFrame:
    """Left join of ``figures``, one row per ``key``, to rows of which very many may share one.

    The rows of a key are dealt over ``SHARES`` shares, and its figures go to
    those that have any.  So a key that a third of all rows hold is joined by
    many tasks.  ``rows`` is read twice and should be stored.
    """
    share = F.pmod(F.xxhash64(*(c for c in rows.columns if c != key)), F.lit(SHARES)).cast("int")
    dealt = rows.withColumn("share", share)
    present = dealt.where(F.col(key).isNotNull()).select(key, "share").distinct()
    return dealt.join(figures.join(present, key), [key, "share"], "left").drop("share")
