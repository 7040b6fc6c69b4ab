"""Interval operators over versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.modeling import WINDOW_GROUP_ROWS, largest_group, lookup, number_rows


def overlapping_pairs(
    df: DataFrame,
    groups: Sequence[str],
    id_col: str,
    start: str,
    end: str,
    max_group_rows: int = WINDOW_GROUP_ROWS,
) -> DataFrame:
    """Pairs of intervals of one group that share at least one point.

    Intervals are closed ``[start, end]``; a NULL end is open.  Returns
    ``(id_a, id_b, *groups)`` with ``id_a < id_b``, plus ``(id, id, *groups)``
    for each interval whose end lies before its start (an inverted interval,
    which overlaps nothing).  ``id_col`` must be unique.

    The pairs are found by a sweep, not by joining every pair of a group:
    intervals are ranked by start within their group, and an interval ``a``
    can only overlap the later-starting intervals whose start is at most
    ``a``'s end, a contiguous run of ranks.  The run's upper rank is the
    number of starts up to ``a``'s end.  Only candidates inside the run are
    generated, and each is checked once.

    Ranks and counts come from windows per group when the largest group is
    measured to hold at most ``max_group_rows`` intervals; otherwise from
    global gap-free numberings, so one group holding a large share of the
    intervals is spread over all tasks.
    """
    g = list(groups)
    base = df.select(*g, F.col(id_col).alias("_id"), F.col(start).alias("_s"), F.col(end).alias("_e"))
    inverted = base.where(F.col("_e") < F.col("_s")).select(
        F.col("_id").alias("id_a"), F.col("_id").alias("id_b"), *g
    )
    valid = base.where(F.col("_s").isNotNull())
    if largest_group(valid, g) <= max_group_rows:
        pairs = _pairs_by_window(valid, g)
    else:
        pairs = _pairs_by_numbering(valid, g)
    return pairs.unionByName(inverted)


def _group_key(g: list[str]) -> Column:
    """One comparable value per group (NULL members kept distinct from text)."""
    return F.to_json(F.struct(*[F.col(c) for c in g]))


def _candidates(ranked: DataFrame, g: list[str]) -> DataFrame:
    """(a, partner rank) for every partner inside a's reach (ranks rank+1..hi)."""
    return ranked.where(F.col("_hi") > F.col("_rank")).select(
        *g, "_id", "_rank", "_rn",
        F.explode(F.sequence(F.col("_rank") + 1, F.col("_hi"))).alias("_brank"),
    )


def _keep_overlapping(candidates: DataFrame, partners: DataFrame, g: list[str]) -> DataFrame:
    pairs = candidates.join(partners, "_brn", "inner").where(
        F.col("_be").isNull() | (F.col("_bs") <= F.col("_be"))
    )
    return pairs.select(F.least("_id", "_b").alias("id_a"), F.greatest("_id", "_b").alias("id_b"), *g)


def _pairs_by_window(valid: DataFrame, g: list[str]) -> DataFrame:
    by_start = Window.partitionBy(*g).orderBy("_s", "_id")
    ranked = valid.select(
        "*",
        F.row_number().over(by_start).alias("_rank"),
        F.count(F.lit(1)).over(Window.partitionBy(*g)).alias("_size"),
    )
    # Merge starts (kind 0) and closed ends (kind 1); at equal positions the
    # starts come first, so a start on the end day still counts.
    starts = ranked.select(*g, F.col("_s").alias("_pos"), F.lit(0).alias("_kind"), "_id")
    ends = ranked.where(F.col("_e").isNotNull()).select(*g, F.col("_e").alias("_pos"), F.lit(1).alias("_kind"), "_id")
    sweep = Window.partitionBy(*g).orderBy("_pos", "_kind", "_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reach = (
        starts.unionByName(ends)
        .select("*", F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(sweep).alias("_upto"))
        .where(F.col("_kind") == 1)
        .select(F.col("_id").alias("_rid"), "_upto")
    )
    a = ranked.join(reach, ranked["_id"] == reach["_rid"], "left").select(
        *g, "_id", "_rank", F.lit(0).cast("long").alias("_rn"),
        F.when(F.col("_e").isNull(), F.col("_size")).otherwise(F.col("_upto")).alias("_hi"),
    )
    # Within a group the partner is found by its rank; (group, rank) is unique.
    candidates = _candidates(a, g).select(
        *g, "_id", F.struct(*[F.col(c) for c in g], F.col("_brank").cast("long").alias("_r")).alias("_brn")
    )
    partners = ranked.select(
        F.struct(*[F.col(c) for c in g], F.col("_rank").cast("long").alias("_r")).alias("_brn"),
        F.col("_id").alias("_b"), F.col("_s").alias("_bs"), F.col("_e").alias("_be"),
    )
    return _keep_overlapping(candidates, partners, g)


def _pairs_by_numbering(valid: DataFrame, g: list[str]) -> DataFrame:
    gk = _group_key(g)
    order_g = [F.col(c).asc_nulls_last() for c in g]

    # Global position in (group, start, id); a group's ranks are a run of it.
    starts = number_rows(valid, [*order_g, F.col("_s"), F.col("_id")], "_rn").withColumn("_gk", gk)
    first = starts.groupBy(F.col("_gk").alias("_g1")).agg(
        F.min("_rn").alias("_first"), F.count(F.lit(1)).alias("_size")
    )
    ranked = lookup(starts, first, F.col("_gk"), F.col("_g1")).select(
        *g, "_id", "_s", "_e", "_rn", "_gk", "_size",
        (F.col("_rn") - F.col("_first") + 1).alias("_rank"),
    )

    # Starts up to each closed end: in the merged order (group, pos, kind, id)
    # the elements before an end, minus the ends before it, are starts.
    merged = ranked.select(*g, "_gk", F.col("_s").alias("_pos"), F.lit(0).alias("_kind"), "_id").unionByName(
        ranked.where(F.col("_e").isNotNull()).select(
            *g, "_gk", F.col("_e").alias("_pos"), F.lit(1).alias("_kind"), "_id"
        )
    )
    merged_n = number_rows(merged, [*order_g, F.col("_pos"), F.col("_kind"), F.col("_id")], "_p")
    ends_n = number_rows(
        merged.where(F.col("_kind") == 1), [*order_g, F.col("_pos"), F.col("_id")], "_q"
    )
    p_first = merged_n.groupBy(F.col("_gk").alias("_g2")).agg(F.min("_p").alias("_p0"))
    q_first = ends_n.groupBy(F.col("_gk").alias("_g3")).agg(F.min("_q").alias("_q0"))
    probes = merged_n.where(F.col("_kind") == 1).select(F.col("_id").alias("_pid"), "_p", "_gk")
    probes = probes.join(ends_n.select(F.col("_id").alias("_pid"), "_q"), "_pid")
    probes = lookup(probes, p_first, F.col("_gk"), F.col("_g2"))
    probes = lookup(probes, q_first, F.col("_gk"), F.col("_g3")).select(
        "_pid", ((F.col("_p") - F.col("_p0")) - (F.col("_q") - F.col("_q0"))).alias("_upto")
    )

    a = ranked.join(probes, ranked["_id"] == probes["_pid"], "left").select(
        *g, "_id", "_rank", "_rn",
        F.when(F.col("_e").isNull(), F.col("_size")).otherwise(F.col("_upto")).alias("_hi"),
    )
    # The partner's global position follows from its rank: a unique integer key.
    candidates = _candidates(a, g).select(
        *g, "_id", (F.col("_rn") + F.col("_brank") - F.col("_rank")).alias("_brn")
    )
    partners = ranked.select(
        F.col("_rn").alias("_brn"), F.col("_id").alias("_b"), F.col("_s").alias("_bs"), F.col("_e").alias("_be"),
    )
    return _keep_overlapping(candidates, partners, g)
