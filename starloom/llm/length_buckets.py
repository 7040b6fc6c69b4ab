"""Batches of texts of similar length, with bucket boundaries that waste the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import stored

#: Texts that one task numbers at once, about.
ROWS_PER_TASK = 500_000


def _with_one_more(best: np.ndarray, tops: np.ndarray, n: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least padding of the first j lengths with one more bucket than ``best``, and where that last bucket starts.

    The start never falls as j grows.  So the middle j are solved first, all
    of one level together, and each limits the search of its neighbours.
    """
    size = len(n)
    least, cut = np.zeros(size), np.zeros(size, np.int64)
    step = 1 << (size - 1).bit_length()
    while step := step // 2:
        j = np.arange(step, size, 2 * step)
        low = cut[j - step]
        high = np.minimum(j, np.where(j + step < size, cut[np.minimum(j + step, size - 1)], size - 1))
        widths = high - low + 1
        first = np.cumsum(widths) - widths
        i, upto = np.arange(widths.sum()) - np.repeat(first - low, widths), np.repeat(j, widths)
        padding = best[i] + tops[upto] * (n[upto] - n[i]) - (t[upto] - t[i])
        least[j] = np.minimum.reduceat(padding, first)
        hits = np.flatnonzero(padding == np.repeat(least[j], widths))
        cut[j] = i[hits[np.searchsorted(hits, first)]]
    return least, cut


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of the buckets that pad the least, by dynamic programming.

    ``lengths`` are rising distinct lengths of ``counts`` texts each.  Every
    text is padded to its bucket's bound.
    """
    size = len(lengths)
    n, t, tops = (np.r_[0, x].astype(float) for x in (np.cumsum(counts), np.cumsum(counts * lengths), lengths))
    best, cuts = tops * n - t, []
    for _ in range(1, min(buckets, size)):
        best, cut = _with_one_more(best, tops, n, t)
        cuts.append(cut)
    bounds, j = [], size
    for cut in [*reversed(cuts), np.zeros(size + 1, np.int64)]:
        if cut[j] < j:
            bounds.append(int(lengths[j - 1]))
        j = int(cut[j])
    return bounds[::-1]


def pack(texts: DataFrame, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Put texts into batches of at most ``batch_tokens`` padded tokens.

    Needs ``doc_id`` and ``n_tokens`` (null counts as 0).  Returns one row per
    input row: doc_id, n_tokens, bucket (from 0, by length), padded_length,
    batch_id (gapless from 0) and place in the batch.  All texts of a batch
    are padded to the bucket's length.  A text longer than ``batch_tokens``
    is a batch of its own and stays whole.  An empty table gives none.
    """
    spark = texts.sparkSession
    texts = stored(texts.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")), "lengths")
    # One row per distinct length, so no more than the longest text has tokens.
    histogram = texts.groupBy("n_tokens").count().orderBy("n_tokens").toArrow()
    if not len(histogram):
        return spark.createDataFrame([], "doc_id long, n_tokens long, bucket int, padded_length long, batch_id long, place int")
    lengths, counts = (c.to_numpy() for c in histogram.columns)
    bounds = best_boundaries(lengths, counts, buckets)
    bucket = F.lit(len(bounds) - 1)
    for k in reversed(range(len(bounds) - 1)):
        bucket = F.when(F.col("n_tokens") <= bounds[k], k).otherwise(bucket)
    parts = int(counts.sum()) // ROWS_PER_TASK + 1
    rows = texts.withColumn("bucket", bucket).withColumn("part", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(parts)).cast("int"))
    # A full bucket is numbered by many tasks; each starts where the one before ends.
    before = Window.partitionBy("bucket").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("bucket", "part").count().select("bucket", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("bucket", "part").orderBy("n_tokens", "doc_id")
    ends = np.searchsorted(lengths, bounds, "right")
    held = np.diff(np.r_[0, np.cumsum(counts)[ends - 1]])
    per_batch = [max(1, batch_tokens // max(1, b)) for b in bounds]
    batches = np.r_[0, np.cumsum([-(-int(h) // p) for h, p in zip(held, per_batch, strict=True)])]
    plan = spark.createDataFrame(
        [(k, b, p, int(f)) for k, (b, p, f) in enumerate(zip(bounds, per_batch, batches[:-1], strict=True))],
        "bucket int, padded_length long, per_batch int, first_batch long")
    numbered = rows.withColumn("row", F.row_number().over(within) - 1).join(starts, ["bucket", "part"]).withColumn("row", F.col("row") + F.col("start"))
    return numbered.join(F.broadcast(plan), "bucket").select(
        "doc_id", "n_tokens", "bucket", "padded_length",
        (F.col("first_batch") + F.floor(F.col("row") / F.col("per_batch"))).alias("batch_id"),
        (F.col("row") % F.col("per_batch")).cast("int").alias("place"))
