"""Language identification by the nearest of several centroids per language.

A text becomes a unit vector of its character n-grams, weighted by TF-IDF.
The training texts of each language are clustered, and a text gets the
language of the centroid with the largest cosine.  A text is marked as rejected
if its cosine is below what the language's own texts of that length reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.ngrams import ngram_cells
from starloom.llm.storage import stored

SIZES = (1, 2, 3)
BITS = 13
#: Texts per language that the fit reads, about.
SAMPLE_PER_LANGUAGE = 1500
#: One text in so many sets limits instead of centroids, in languages with at least twice that number.
_LIMIT_TEXTS = 5
#: Limits are learnt for beginnings of so many words, since short texts reach smaller cosines.
_BEGINNINGS = tuple(1 << k for k in range(10))
UNDETERMINED = "und"


def _letters(text: str | None) -> str:
    """The words of a text in lower case, all but letters replaced by single spaces; empty without letters."""
    text = (text or "").lower()
    if not text.isascii() or not text.replace(" ", "").isalpha():
        text = "".join([c if c.isalpha() else " " for c in text])
    words = text.split()
    return f" {' '.join(words)} " if words else ""


def _counts(text: str) -> np.ndarray:
    total = np.zeros(1 << BITS, dtype=np.int64)
    for cells in ngram_cells(text, SIZES, BITS):
        total += np.bincount(cells, minlength=1 << BITS)
    return total


def _vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cells = np.flatnonzero(counts)
    values = (1 + np.log(counts[cells])) * idf[cells]
    return cells, values / max(np.sqrt(values @ values), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray  # one column per entry of languages
    idf: np.ndarray
    #: Per language: rising logarithms of the number of distinct n-grams, and the cosines under which such texts are rejected.
    limits: dict[str, tuple[np.ndarray, np.ndarray]]

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid (0 to 1), and whether the text is near enough."""
        letters = _letters(text)
        if not letters or not self.languages:
            return UNDETERMINED, 0.0, False
        cells, values = _vector(_counts(letters), self.idf)
        cosines = values @ self.centroids[cells]
        best = int(np.argmax(cosines))
        score = float(np.clip(cosines[best], 0, 1))
        lang = self.languages[best]
        return lang, score, lang not in self.limits or bool(score >= np.interp(np.log(len(cells)), *self.limits[lang]))

    def column(self, text: Column) -> Column:
        """The prediction as a struct column: lang, score, accepted."""

        def predictions(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([self.predict(t) for t in batch], columns=["lang", "score", "accepted"])

        predictions.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
        return F.pandas_udf(predictions, "lang string, score double, accepted boolean")(text)


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids, their shares of the rows, and the rows' cosines to the nearest.

    Starts at the rows that, one after the other, bring all rows nearest to a
    start, so that a small group unlike the rest gets one too.
    """
    near, reached, starts = vectors @ vectors.T, np.zeros(len(vectors), vectors.dtype), []
    for _ in range(min(clusters, len(vectors))):
        starts.append(int(np.argmax(np.maximum(near, reached[:, None]).sum(axis=0))))
        reached = np.maximum(reached, near[:, starts[-1]])
    centroids = vectors[starts]
    for _ in range(rounds):
        own = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[own == k].sum(axis=0) for k in np.unique(own)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    cosines = vectors @ centroids.T
    return centroids, np.bincount(np.argmax(cosines, axis=1), minlength=len(centroids)) / len(vectors), cosines.max(axis=1)


def _rightly_labelled(languages: np.ndarray, centroids: np.ndarray, shares: np.ndarray, usual: np.ndarray, least_share: float = 0.1) -> np.ndarray:
    """Which centroids (rows) to keep.

    A small cluster goes if it is as near to another language as that one's
    own texts (``usual``) and nearer than to its own, since its texts then
    have a wrong label.  Being merely nearer is no reason: a second script
    of a language resembles others that use the script.
    """
    cosines = np.where(shares >= least_share, centroids @ centroids.T, -1)
    same = languages[:, None] == languages
    own = np.where(same, cosines, -1).max(axis=1, initial=-1)
    return (shares >= least_share) | ~(~same & (cosines >= usual) & (cosines > own[:, None])).any(axis=1)


def _limits(texts: DataFrame, model: LanguageModel) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Limits of cosines, from ``texts`` (lang, text) that the centroids were not learnt from.

    The limit of a language is the cosine that 99 percent of its own texts
    reach.  It is lowered half-way to the cosine under which 99 percent of
    the texts of other languages stay, where that is smaller.  Texts nearer
    to another language than to their own may have a wrong label and don't
    count as own.  A language without such texts gets the middle limits of
    the others.
    """
    names = np.array(model.languages)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = _letters(text).split()
                for count in [c for c in _BEGINNINGS if c <= len(words)]:
                    cells, values = _vector(_counts(f" {' '.join(words[:count])} "), model.idf)
                    cosines = values @ model.centroids[cells]
                    own = cosines[names == lang].max(initial=-1)
                    others = np.where(names == lang, -1, cosines)
                    nearest = int(np.argmax(others))
                    size = float(np.log(len(cells)))
                    if own >= others[nearest]:
                        rows.append((lang, count, size, float(own), None))
                    if names[nearest] != lang:
                        rows.append((str(names[nearest]), count, size, None, float(others[nearest])))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.float64(), pa.float64(), pa.float64()), strict=True)],
                ["lang", "words", "size", "own", "other"])

    found = texts.mapInArrow(measure, "lang string, words int, size double, own double, other double").groupBy("lang", "words").agg(
        F.avg("size").alias("size"), F.percentile("own", 0.01).alias("low"), F.percentile("other", 0.99).alias("high")).where("low is not null")
    out, by_words = {}, {}
    for row in sorted(found.collect(), key=lambda r: r["words"]):
        limit = row["low"] if row["high"] is None else min(row["low"], (row["low"] + row["high"]) / 2)
        out.setdefault(row["lang"], []).append((row["size"], limit))
        by_words.setdefault(row["words"], []).append((row["size"], limit))
    middle = [tuple(np.median(pairs, axis=0)) for pairs in by_words.values()]
    curves = {lang: np.array(out.get(lang, middle)).T for lang in model.languages} if middle else {}
    return {lang: (np.maximum.accumulate(sizes), limits) for lang, (sizes, limits) in curves.items()}


def fit_languages(documents: DataFrame, clusters: int = 4, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages of ``documents`` (doc_id, text, lang) whose lang is not null.

    Reads about ``sample_per_language`` texts of each, chosen by a hash of
    doc_id.  A fifth of them sets the cosines under which texts are rejected
    later.  Without training texts every text is undetermined.
    """
    known = documents.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    # Stored, so that Spark sees how small the counts are and sends them to the texts, not the texts to them.
    sizes = stored(known.groupBy("lang").agg(F.count("*").alias("n")), "sizes")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).cast("double") * F.col("n") < float(sample_per_language << 30)
    for_limits = (F.col("n") >= 2 * _LIMIT_TEXTS) & (F.pmod(F.xxhash64("text", "doc_id"), F.lit(_LIMIT_TEXTS)) == 0)
    both = stored(known.join(sizes, "lang").where(share).select("lang", "text", for_limits.alias("for_limits")), "languages")
    sample = both.where("not for_limits")

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(1 << BITS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total += _counts(_letters(text)) > 0
                texts += 1
        yield pa.RecordBatch.from_pydict({"texts": pa.array([texts], pa.int64()), "found": pa.array([total.tobytes()], pa.binary())})

    parts = sample.select("text").mapInArrow(document_counts, "texts long, found binary").collect()
    found = sum((np.frombuffer(p["found"], dtype=np.int64) for p in parts), np.zeros(1 << BITS, np.int64))
    idf = np.log((1 + sum(p["texts"] for p in parts)) / (1 + found)) + 1

    def centroids(table: pa.Table) -> pa.Table:
        texts = [t for t in map(_letters, table.column("text").to_pylist()) if t]
        rows = np.zeros((len(texts), 1 << BITS), dtype=np.float32)
        for row, text in zip(rows, sorted(texts), strict=True):
            cells, values = _vector(_counts(text), idf)
            row[cells] = values
        found, shares, cosines = _cluster(rows, clusters) if texts else (rows, np.empty(0), np.empty(0))
        lang = table.column("lang")[0].as_py()
        return pa.table({
            "lang": pa.array([lang] * len(found), pa.string()),
            "centroid": pa.array([c.astype(np.float32).tobytes() for c in found], pa.binary()),
            "share": pa.array(shares, pa.float64()),
            "usual": pa.array([float(np.quantile(cosines, 0.1)) for _ in found], pa.float64()),
        })

    rows = sample.groupBy("lang").applyInArrow(centroids, "lang string, centroid binary, share double, usual double").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    matrix = np.array([np.frombuffer(r["centroid"], dtype=np.float32) for r in rows]).reshape(len(rows), 1 << BITS)
    if rows:
        kept = _rightly_labelled(*(np.array(x) for x in ([r["lang"] for r in rows], matrix, [r["share"] for r in rows], [r["usual"] for r in rows])))
        rows, matrix = [r for r, k in zip(rows, kept, strict=True) if k], matrix[kept]
    model = LanguageModel([r["lang"] for r in rows], np.ascontiguousarray(matrix.T), idf, {})
    return replace(model, limits=_limits(both.where("for_limits"), model)) if rows else model
