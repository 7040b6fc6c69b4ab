"""Quality rules: documents whose statistics lie far from those of their kind.

Each document is described by a few statistics of its text.  For every
language and source a minimum-covariance-determinant estimate gives centre
and covariance of the half of the documents that lie closest together, so
that bad ones can't pull them.  Documents beyond a Mahalanobis distance from
the centre are rejected.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 8
#: Statistics, and the least standard deviation of each, since many documents can share one value.
FEATURES = {"length": 0.35, "word_length": 0.08, "symbols": 0.05, "repeats": 0.1}
#: Half of a chi-squared variable with four degrees of freedom lies below this.
_MEDIAN_DISTANCE = 3.357
#: Figures (up to 15 numbers) of at most so many kinds go to every task; more are joined by a shuffle.
BROADCAST_KINDS = 10_000


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of 8 that occur twice or more; windows are told apart by 64-bit hashes."""

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        pairs = _bind(ordered, lambda s: F.zip_with(
            F.slice(s, F.lit(1), F.size(s) - 1), F.slice(s, F.lit(2), F.size(s) - 1),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
        starts = F.array_sort(F.array_distinct(F.flatten(pairs)))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
            lambda acc, at: F.struct((acc["total"] + at + _WINDOW - F.greatest(at, acc["end"])).alias("total"), (at + _WINDOW).alias("end")),
            lambda acc: acc["total"])

    # Near the end fewer than 8 words are left; such windows equal no other.
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, _WINDOW))))
    return _bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def text_statistics(text: Column) -> Column:
    """Counts of a text as a struct of longs; all 0 for a null or empty one.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words in windows of 8 that the text holds twice).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{_SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    spaces_and_symbols = F.regexp_replace(text, rf"[^{_SPACE}{_SYMBOLS}]+", "")
    symbols = F.regexp_replace(spaces_and_symbols, f"[{_SPACE}]+", "")
    counts = F.struct(
        F.length(text).alias("chars"), F.length(spaces_and_symbols).alias("both"), F.length(symbols).alias("symbols"))
    return _bind(words, lambda w: _bind(counts, lambda c: F.struct(
        F.size(w).cast("long").alias("n_words"),
        (c["chars"] - c["both"] + c["symbols"]).cast("long").alias("word_chars"),
        c["symbols"].cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"))))


def _transformed() -> dict[str, Column]:
    """Statistics brought near a normal shape."""
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "length": F.log(n),
        "word_length": F.log((F.col("word_chars") + 1) / n),
        "symbols": F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 1)),
        "repeats": F.sqrt(F.col("n_repeat_words") / n),
    }


def _join_small(rows: DataFrame, figures: DataFrame, key: str, few: bool, how: str = "inner") -> DataFrame:
    """Join figures, one row per ``key``; where these are ``few``, the rows of a frequent key stay spread over all tasks."""
    return rows.join(F.broadcast(figures) if few else figures, key, how)


def _kinds(rows: DataFrame, least_group: int) -> DataFrame:
    """Add ``kind``: language and source, or the language's small sources together; null for fewer documents than ``least_group``."""
    pair, alone = F.xxhash64(F.col("lang").isNull(), "lang", F.col("source").isNull(), "source"), F.xxhash64(F.col("lang").isNull(), "lang")
    sources = rows.groupBy("lang", "source").count().select(
        pair.alias("pair"), "count", F.when(F.col("count") >= least_group, pair).otherwise(alone).alias("kind"))
    large = sources.groupBy("kind").agg(F.sum("count").alias("n")).where(F.col("n") >= least_group).select("kind")
    named = stored(sources.join(large, "kind").select("pair", "kind"), "kinds")
    return _join_small(rows.withColumn("pair", pair), named, "pair", named.count() <= BROADCAST_KINDS, "left").drop("pair")


def _first_distance(rows: DataFrame, few: bool) -> DataFrame:
    """Squared distances from each kind's medians, every statistic scaled by its quartiles."""
    quartiles = rows.groupBy("kind").agg(*(F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f"_{f}") for f in FEATURES))
    total = sum((((F.col(f) - F.col(f"_{f}")[1]) / F.greatest((F.col(f"_{f}")[2] - F.col(f"_{f}")[0]) / 1.349, F.lit(least))) ** 2
                 for f, least in FEATURES.items()), F.lit(0.0))
    return _join_small(rows, quartiles, "kind", few).withColumn("distance", total)


def _estimate(measured: DataFrame, few: bool) -> DataFrame:
    """Centre and inverse triangular root of the covariance, from the half of each kind that has the least distances."""
    names = list(FEATURES)
    half = measured.groupBy("kind").agg(F.percentile_approx("distance", 0.5).alias("cut"))
    inner = _join_small(measured.select("kind", "distance", *names), half, "kind", few).where("distance <= cut")
    moments = inner.groupBy("kind").agg(
        *(F.avg(f).alias(f"m{i}") for i, f in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i in range(len(names)) for j in range(i + 1)))
    # Cholesky root column by column, then its inverse row by row.
    for j, least in enumerate(FEATURES.values()):
        rest = F.col(f"c{j}{j}") + least**2 - sum((F.col(f"r{j}{k}") ** 2 for k in range(j)), F.lit(0.0))
        moments = moments.withColumn(f"r{j}{j}", F.sqrt(F.greatest(rest, F.lit(least**2 / 4))))
        moments = moments.withColumns({
            f"r{i}{j}": (F.col(f"c{i}{j}") - sum((F.col(f"r{i}{k}") * F.col(f"r{j}{k}") for k in range(j)), F.lit(0.0))) / F.col(f"r{j}{j}")
            for i in range(j + 1, len(names))})
    for i in range(len(names)):
        moments = moments.withColumns({
            f"w{i}{j}": ((1.0 if i == j else 0.0) - sum((F.col(f"r{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))) / F.col(f"r{i}{i}")
            for j in range(i + 1)})
    return moments.select("kind", *(f"m{i}" for i in range(len(names))), *(f"w{i}{j}" for i in range(len(names)) for j in range(i + 1)))


def _distance(rows: DataFrame, estimate: DataFrame, few: bool) -> DataFrame:
    """Squared Mahalanobis distances from the (stored) estimate of each row's kind."""
    parts = [sum(((F.col(f) - F.col(f"m{j}")) * F.col(f"w{i}{j}") for j, f in enumerate(list(FEATURES)[: i + 1])), F.lit(0.0)) for i in range(len(FEATURES))]
    return _join_small(rows, estimate, "kind", few).withColumn("distance", sum((p**2 for p in parts), F.lit(0.0))).select(*rows.columns, "distance")


def judge_quality(
    documents: DataFrame, max_distance: float = 7.0, least_group: int = 50, steps: int = 3, least_words: int = 20, most_repeated: int = 30
) -> DataFrame:
    """Judge documents by fixed rules and by their distance from others of their language and source.

    Needs ``doc_id``, ``text``, ``lang`` and ``source``.  Returns one row per
    input row: doc_id, the columns of ``text_statistics``, base_failed (fewer
    than ``least_words`` words, or over ``most_repeated`` percent of them in
    repeated windows), distance (null where none was computed) and kept.
    The estimate takes ``steps`` concentration steps from a start at the
    medians; each can only shrink the covariance's determinant.  A null
    language or source is a value of its own.  Sources with fewer than
    ``least_group`` sound documents are judged together, and kept where even
    together they are too few.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = documents.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("s")).select("doc_id", "lang", "source", "s.*")
    rows = stored(rows.withColumns({"base_failed": failed, **_transformed()}), "statistics")
    sound = stored(_kinds(rows.where(~F.col("base_failed")), least_group), "sound")
    judged = sound.where("kind is not null")
    few = judged.select("kind").distinct().count() <= BROADCAST_KINDS
    measured = _first_distance(judged, few)
    for _ in range(steps):
        estimate = stored(_estimate(measured, few), "estimate")
        measured = _distance(judged, estimate, few)
    middle = measured.groupBy("kind").agg((F.percentile_approx("distance", 0.5) / _MEDIAN_DISTANCE).alias("unit"))
    scaled = _join_small(measured, middle, "kind", few).withColumn("distance", F.sqrt(F.col("distance") / F.greatest("unit", F.lit(1.0))))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    none = F.lit(None).cast("double").alias("distance")
    out = scaled.select(*counts, "distance").unionByName(sound.where("kind is null").select(*counts, none)).unionByName(
        rows.where("base_failed").select(*counts, none))
    return out.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True)))
