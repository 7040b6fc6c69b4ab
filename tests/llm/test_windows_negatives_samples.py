"""Repeated passages, hard negatives and importance samples against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import hard_negatives, importance, repeated_windows

#: Made-up texts: missing, empty, blank, short, repetitive and unusual ones.
ODD = [None, "", " \t\n", "one two", "w " * 300, "W " * 300, "día niño ß 😀 \x00 end " * 3, "x" * 5000, "x" * 5000]


def passages(seed, count):
    """Texts put together from a few made-up passages and words of their own."""
    rng = random.Random(seed)
    shared = [" ".join(f"s{k}w{n}" for n in range(rng.randint(5, 40))) for k in range(6)]
    for n in range(count):
        parts = [rng.choice(shared), " ".join(f"own{n}x{k}" for k in range(rng.randint(0, 20))), rng.choice(shared)]
        yield " \n".join(rng.sample(parts, 3))


def rows_of(texts):
    """Documents in random order, with an id repeated for two texts, a repeated row and rows without id."""
    rows = list(enumerate(texts)) + [(3, "other text " * 9), (12, texts[12]), (None, texts[12]), (None, None)]
    return random.Random(1).sample(rows, len(rows))


@pytest.mark.parametrize("block", [1 << 20, 50])
def test_words_of_earlier_windows_go(spark, monkeypatch, block):
    monkeypatch.setattr(repeated_windows, "BLOCK_WINDOWS", block)
    rows = rows_of(ODD + list(passages(2, 40)))
    df = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, starts string, n_words long")
    split = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - 12 if i is not None else 0):
            window = tuple(words[k : k + 13])
            first[window] = min(i, first.get(window, i))
    want = []
    for i, words in split:
        gone = {k + n for k in range(len(words) - 12 if i is not None else 0) if first[tuple(words[k : k + 13])] < i for n in range(13)}
        want.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    got = [tuple(r) for r in repeated_windows.remove_repeats(df.repartition(3)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(r[2] for r in got) > 300
    assert repeated_windows.remove_repeats(df.limit(0)).count() == 0


def test_a_full_sketch_loses_no_window(spark, monkeypatch):
    monkeypatch.setattr(repeated_windows, "SKETCH_CELLS", 1 << 7)
    df = spark.createDataFrame(list(enumerate(passages(5, 60))), "doc_id long, text string")
    crowded = sorted(map(tuple, repeated_windows.remove_repeats(df).collect()))
    monkeypatch.undo()
    assert crowded == sorted(map(tuple, repeated_windows.remove_repeats(df).collect()))


@pytest.mark.parametrize("rows_per_block", [1 << 13, 40])
def test_hard_negatives_match_brute_force(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", rows_per_block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", max(1, rows_per_block // 10))
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    vectors = [(n, [float(x) for x in np.round(centres[n % 4] + rng.normal(size=20), 1)], int(n % 4 if n % 5 else (n + 1) % 4)) for n in range(200)]
    vectors += [(200, vectors[10][1], vectors[10][2]), (201, [-x for x in vectors[10][1]], 1)]  # ties and negative scores
    odd = [(300, None, 1), (301, vectors[0][1], None), (302, [float("nan")] * 20, 1), (303, [None] * 20, 1), (304, [1.0], 1), (305, [], 1), (None, vectors[0][1], 1), (306, [1e30] * 20, 1)]
    df = spark.createDataFrame([(*v, "clash") for v in vectors + odd + vectors[:3]], "vec_id long, embedding array<double>, label int, row string")
    x, labels = np.floor(256 * np.array([v[1] for v in vectors])).astype(int), [v[2] for v in vectors]
    want = set()
    for a in range(0, 202, 10):
        scores = x @ x[a]
        order = sorted(range(202), key=lambda n: (-scores[n], n))
        for p in [n for n in order if labels[n] == labels[a] and n != a][:5]:
            hard = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]][:3]
            want |= {(a, p, k, n, int(scores[p]), int(scores[n])) for k, n in enumerate(hard, 1)}
    got = [tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 10 == 0).collect()]
    assert set(got) == want and len(got) == len(want) > 100
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_samples_match_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "_PIECE", 40)
    rows = rows_of(ODD + list(passages(7, 80)))
    target = ["s1w1 s1w2 S1W3", None, "own3x1, own4x2"]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        words = split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, Counter(zlib.crc32(" ".join(words[k : k + n]).encode()) % 500 for n in range(1, longest + 1) for k in range(len(words) - n + 1))

    corpus, wanted = (sum((features(t)[1] for t in texts), Counter()) for texts in ([r[1] for r in rows], target))
    s, t = corpus.total(), wanted.total()
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 500) / ((corpus[b] + 1) * (t + 500)))) for b in range(500)]
    want, able = [], []
    for i, text in rows:
        words, counts = features(text)
        weight = sum(n * gains[b] for b, n in counts.items()) // counts.total() if counts else 0
        noise = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        want.append((i, counts.total(), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log(noise)))))
        able.append(len(words) >= 20)
    order = sorted((-w[3], w[0]) for w, enough in zip(want, able) if enough and w[3] is not None)[: sum(able) * 30 // 100]
    df = spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, score int")
    got = importance.resample(df, spark.createDataFrame([(x,) for x in target], "text string"), 30, longest, 500).collect()
    assert sorted((tuple(r)[:4] for r in got), key=str) == sorted(want, key=str)
    assert [(-r["score"], r["doc_id"]) for r in sorted(got, key=lambda r: r["rank"] or 0) if r["rank"]] == order
    assert importance.resample(df.limit(0), df.select("text")).count() == 0
