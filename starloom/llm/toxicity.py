"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes.

Every distinct n-gram of a text is a feature.  Its value is the log ratio of
its smoothed shares among toxic and other training texts, and a logistic
regression learns one weight per feature on top of that.  N-grams that say
nothing about the label thus have values near zero, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.ngrams import ngram_cells

SIZES = (3, 4, 5)
BITS = 18
#: Labelled texts of each class that the fit reads at most.
SAMPLE_PER_CLASS = 3000


def _features(text: str | None) -> np.ndarray:
    seen = np.zeros(1 << BITS, dtype=bool)
    for cells in ngram_cells((text or "").lower(), SIZES, BITS):
        seen[cells] = True
    return np.flatnonzero(seen)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; an empty one gets the intercept's."""
        margin = self.intercept + float(self.weights[_features(text)].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    def column(self, text: Column) -> Column:
        """The score as a column expression."""

        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([self.score(t) for t in batch], dtype="float64")

        scores.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(scores, "double")(text)


def _regression(rows: list[np.ndarray], toxic: np.ndarray, least_ratio: float, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights over the n-gram cells, with the naive Bayes ratios multiplied in."""
    share = [np.ones(1 << BITS), np.ones(1 << BITS)]
    for row, label in zip(rows, toxic, strict=True):
        share[label][row] += 1
    ratio = np.log(share[1] / (1 + toxic.sum())) - np.log(share[0] / (1 + len(toxic) - toxic.sum()))
    ratio[np.abs(ratio) < least_ratio] = 0
    rows = [row[ratio[row] != 0] for row in rows]
    cells = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = ratio[cells]
    weights, bias = np.zeros(1 << BITS), 0.0
    ahead, ahead_bias = weights, bias
    # Accelerated gradient steps, their length from the mean squared norm of a row.
    rate = 1 / (0.25 * (value @ value) / len(rows) + 1)
    for k in range(steps):
        margin = np.bincount(owner, value * ahead[cells], len(rows)) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic
        slope = np.bincount(cells, value * error[owner], 1 << BITS) / len(rows) + penalty * ahead
        after, after_bias = ahead - rate * slope, ahead_bias - rate * error.mean()
        pace = k / (k + 3)
        ahead, ahead_bias = after + pace * (after - weights), after_bias + pace * (after_bias - bias)
        weights, bias = after, after_bias
    return weights * ratio, bias


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_class: int = SAMPLE_PER_CLASS,
    least_ratio: float = 1.0,
    penalty: float = 1e-4,
    steps: int = 150,
) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    At most ``sample_per_class`` texts of each label are read, chosen by a
    hash of doc_id; the intercept follows the label's share among all
    labelled rows.  Labels that are null are left out, and of several for
    one doc_id the highest counts.  Without texts of both labels every text
    scores the share of toxic labels, 0 without any.  N-grams whose log ratio
    is below ``least_ratio`` either way are left out.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = dict(known.groupBy("toxic").count().collect())
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class) for c in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [_features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "toxic": batch.column("toxic").cast(pa.int32()),
                "cells": pa.array([c.astype(np.int32).tobytes() for c in cells], pa.binary()),
            })

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, cells = [], []
        for batch in batches:
            toxic += batch.column("toxic").to_pylist()
            cells += [np.frombuffer(c, dtype=np.int32) for c in batch.column("cells").to_pylist()]
        if len(set(toxic)) == 2:
            weights, bias = _regression(cells, np.array(toxic), least_ratio, penalty, steps)
            yield pa.RecordBatch.from_pydict({
                "weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary()), "bias": pa.array([float(bias)]), "sampled": pa.array([float(np.mean(toxic))])})

    # The sample is bounded, so one task can hold its features.
    rows = sample.select("toxic", "text").mapInArrow(features, "toxic int, cells binary").repartition(1)
    fitted = rows.mapInArrow(train, "weights binary, bias double, sampled double").first()
    share = (counts.get(1, 0) + 1e-9) / (sum(counts.values()) + 1e-3)
    if fitted is None:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))) if share < 1 else 10.0)
    bias = fitted["bias"] + np.log(share / (1 - share)) - np.log(fitted["sampled"] / (1 - fitted["sampled"]))
    return ToxicityModel(np.frombuffer(fitted["weights"], dtype=np.float32), float(bias))
