"""Importance resampling: draw the documents that resemble a target collection.

Words and word runs are hashed into buckets.  A bucket that is more frequent
in the target than in the corpus has a positive gain, and a document weighs
as much as the mean gain of its features.  Adding random noise of the Gumbel
distribution to the weights and taking the highest sums draws documents
without replacement, in proportion to their weights.

The weights are exact sums of integers, found bit by bit: a document's bucket
counts become planes with one bit per bucket, one plane for each power of
two, and so do the gains.  The bits that a plane of counts and a plane of
gains have in common are counted, and the count stands for as many times the
product of their powers.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.llm.sums import sum_over_tasks
from starloom.operators.modeling import number_rows

#: Gains and scores are whole thousandths.
SCALE = 1000
#: Bytes that belong to words once A-Z are lower-cased: digits, a-z and all of other scripts; the rest separate them.
_WORD_BYTES = bytes(b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else 32 for b in range(256))
#: Characters of a text that are split at once.
_PIECE = 1 << 20


def _pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size."""
    data, start = (text or "").encode("utf-8", "surrogatepass").lower().translate(_WORD_BYTES), 0
    while start < len(data):
        stop = data.find(b" ", start + _PIECE)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


def bucket_counts(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and how many of its runs of 1 to ``longest`` words fall into each bucket."""
    counts, n_words, before = np.zeros(buckets, np.int64), 0, []
    for words in _pieces(text):
        n_words += len(words)
        for n in range(1, longest + 1):
            # Runs that began in the words before this piece count here.
            own = before[len(before) - n + 1 :] + words if n > 1 else words
            runs = own if n == 1 else map(b" ".join, zip(*(own[k:] for k in range(n))))
            counts += np.bincount(np.fromiter(map(zlib.crc32, runs), np.uint32) % buckets, minlength=buckets)
        before = (before + words)[-longest:]
    return n_words, counts


def _totals(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += bucket_counts(text.as_py(), longest, buckets)[1]
        return total

    return sum_over_tasks(texts.select("text"), count, buckets)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and in the corpus, every bucket counted once more than it occurs."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([
        math.floor(SCALE * math.log((int(b) + 1) * (s + n) / ((int(a) + 1) * (t + n)))) for a, b in zip(corpus, target)
    ], np.int64)


def bit_planes(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of packed bits: bit k of every number in row k."""
    bits = np.zeros((width, -(-len(values) // 64) * 64), bool)
    for k in range(width):
        bits[k, : len(values)] = values >> k & 1
    return np.packbits(bits, axis=1).view(np.uint64)


class GainPlanes:
    """Gains as signed bit planes (two's complement), which turn bucket counts into exact sums."""

    def __init__(self, gains: np.ndarray) -> None:
        width = int(np.abs(gains).max(initial=0)).bit_length() + 1
        self._planes = bit_planes(gains, width)[:, None, :]
        self._powers = 1 << np.arange(width)
        self._powers[-1] *= -1

    def total(self, counts: np.ndarray) -> int:
        """Sum of count times gain over all buckets."""
        planes = bit_planes(counts, int(counts.max(initial=0)).bit_length())
        common = np.bitwise_count(self._planes & planes).sum(axis=2, dtype=np.int64)
        return int(self._powers @ common @ (1 << np.arange(len(planes))))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents, those most like the texts of ``target`` most often.

    ``documents`` needs ``doc_id`` and ``text``, ``target`` needs ``text``.
    Returns a row per document: doc_id, n_features, weight, score and rank
    (all long), the rank from 1 for the highest score and null for documents
    that aren't drawn.  The share is taken of the documents with at least
    ``least_words`` words, and only they are drawn.

    A null or empty text has no features and weight 0.  Equal scores are
    ranked by doc_id.  Rows that repeat a doc_id are documents of their own
    with the same noise; a row without doc_id has a null score, since its
    noise follows from the id, and is never drawn.  Without target texts
    rare buckets gain most; without documents the result is empty.
    """
    planes = GainPlanes(bucket_gains(_totals(documents, longest, buckets), _totals(target, longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words, counts = bucket_counts(text.as_py(), longest, buckets)
                features = int(counts.sum())
                rows.append((n_words, features, planes.total(counts) // features if features else 0))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_features", "weight"])

    weighed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-SCALE * F.log(-F.log(uniform)))
    # Documents that may be drawn come first, so that the number of a row is its rank.
    scored = weighed.select("*", score.cast("long").alias("score")).withColumn("eligible", (F.col("n_words") >= least_words) & F.col("score").isNotNull())
    order = [F.col("eligible").desc(), F.col("score").desc_nulls_last(), F.col("doc_id").asc_nulls_last()]
    # Sorting looks at its input twice, so the weights are stored first.
    numbered = number_rows(stored(scored, "scored"), order, "place")
    draws = numbered.agg(F.count_if(F.col("n_words") >= least_words)).first()[0] * percent // 100
    return numbered.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (F.col("place") <= draws), F.col("place")).alias("rank"))
