"""Corpus operators against brute force, exact round trips and held-out texts, on small made-up rows."""

from __future__ import annotations

import base64
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from starloom.llm import bpe_words, embedding_tiles, jaccard_orders, languages, length_buckets, license_scan, outliers, slots, toxicity, warc
from starloom.llm.components import connected_components, join_spread
from starloom.llm.storage import stored

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
#: Made-up texts: missing, empty, blank, repeated, long and unusual ones.
ODD = [None, "", " \t\n", "one", "one", "a b c", "ONE two three four five", "x" * 5000, "día niño ß 😀 \x00 end", "# # #\n# # #\n\n#", "w " * 3000]


def documents(spark, texts, **more):
    rows = [(n if n != 1 else None, t, "clash", "en", None if n % 3 else "s") for n, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component string, lang string, source string")
    return stored(df, "test-documents")


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def near_copies(seed, groups, copies, words=60):
    """Texts in groups whose members differ in a few words; all share one passage."""
    rng = random.Random(seed)
    passage = [f"shared{k}" for k in range(12)]
    for g in range(groups):
        base = [f"g{g}w{rng.randrange(1000)}" for _ in range(words)] + passage
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(words)] = f"edit{rng.random()}"
            yield " ".join(text)


@pytest.mark.parametrize("chunk", [1_000_000, 200])
def test_similar_groups_match_brute_force(spark, chunk):
    texts = ODD + list(near_copies(3, 4, 8))
    got = {r["doc_id"]: r for r in jaccard_orders.similar_groups(documents(spark, texts), chunk_shingles=chunk).collect() if r["doc_id"] is not None}
    sets = {}
    for n, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[n] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    ids = [n for n in sets if n != 1]
    links = [(a, b) for a, b in itertools.combinations(ids, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(ids, links)
    assert {n: (r["n_shingles"], r["component_id"]) for n, r in got.items()} == {n: (len(sets[n]), want[n]) for n in ids}


@pytest.mark.parametrize("turned", [False, True])
def test_texts_of_a_repeated_id_keep_their_own_links(spark, turned):
    first, second = (" ".join(f"{name}{n}" for n in range(60)) for name in "ab")
    rows = [(1, first), (1, second), (2, f"{first} end"), (3, f"{second} end")]
    df = spark.createDataFrame(rows[::-1] if turned else rows, "doc_id long, text string").coalesce(1)
    got = sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in jaccard_orders.similar_groups(stored(df, "test-documents")).collect())
    assert got == [(1, 57, 1), (1, 57, 1), (2, 58, 1), (3, 58, 1)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{n: 0 for n in range(41)}, 100: 100, 101: 100}


def test_rows_of_a_hot_key_are_joined_by_many_tasks(spark):
    rows = stored(spark.range(4000).select("id", F.when(F.col("id") < 3000, 7).when(F.col("id") < 3999, F.col("id")).alias("k")), "test-rows")
    figures = spark.createDataFrame([(7, "hot"), (3500, "rare"), (9999, "absent")], "k long, figure string")
    joined = join_spread(rows, figures, "k")
    assert joined.columns == ["k", "id", "figure"]
    got = {r["id"]: r["figure"] for r in joined.collect()}
    assert got == {n: "hot" if n < 3000 else "rare" if n == 3500 else None for n in range(4000)}
    assert joined.count() == 4000


def test_a_passage_in_every_text_and_a_large_group_of_copies(spark):
    passage = " ".join(f"common{n}" for n in range(30))
    texts = [f"{passage} " + " ".join(f"t{n}w{k}" for k in range(40)) for n in range(150)]
    texts += [f"{passage} " + " ".join(f"copy{k}" for k in range(60 + n % 3)) for n in range(300)]
    df = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "test-documents")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_orders.similar_groups(df, chunk_shingles=500).collect()}
    assert got == {n: min(n, 150) for n in range(450)}


@pytest.mark.parametrize("tile", [4096, 20])  # vectors in a tile
def test_near_duplicate_vectors_match_brute_force(spark, tile):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 24))
    vectors = [list(map(float, centres[k % 6] + rng.normal(size=24) * 0.25)) for k in range(120)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], None, [0.0] * 24, [float("nan")] + [1.0] * 23, [1.0, None] * 12, [1.0, 2.0], [3.0], [2.0, 4.0], [2.0, -1.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    usable = range(122)
    x = np.array([vectors[n] for n in usable])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = [(a, b) for a, b in itertools.combinations(usable, 2) if x[a] @ x[b] >= 0.95] + [(126, 128)]
    want = smallest_reachable(range(len(vectors)), links)
    got = embedding_tiles.near_duplicates(df, tile_bytes=tile * 24 * 8).collect()
    assert len(got) == len(vectors)
    assert links
    for r in got:
        assert (r["n_links"], r["component_id"]) == (sum(r["vec_id"] in link for link in links), want[r["vec_id"]])


def test_clustered_vectors_reach_few_cells():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(400, 16))
    copies = []
    for clusters in (100, 400):
        x = np.repeat(centres[:clusters], 30, axis=0) + rng.normal(size=(clusters * 30, 16)) * 0.02
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        own = embedding_tiles.Cells(x, clusters // 2).of(x)
        low, high = (np.array([f(x[own == c], axis=0) for c in range(clusters // 2)]) for f in (np.min, np.max))
        found = [embedding_tiles.reached(x[own == c], c, low, high, 0.1**0.5) for c in range(clusters // 2)]
        assert all(len(set(i)) == (own == c).sum() for c, (i, _) in enumerate(found))
        copies.append(sum(len(i) for i, _ in found) / len(x))
    assert max(copies) < 4  # of 50 and 200 cells


def test_bpe_round_trip(spark):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    whole = tiktoken.Encoding("whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, "it's  2024,  isn't it?\x1c <|endoftext|>"]
    docs = documents(spark, texts)
    rows = bpe_words.decode(bpe_words.encode(docs, ranks), ranks).collect()
    assert sorted((list(r["ids"]), bytes(r["decoded"])) for r in rows) == sorted((whole.encode_ordinary(t or ""), (t or "").encode()) for t in texts)
    counts = [r["n_tokens"] for r in bpe_words.token_counts(docs, ranks).collect()]
    assert sorted(counts) == sorted(len(whole.encode_ordinary(t or "")) for t in texts)


def test_text_statistics(spark):
    texts = [*ODD, "a b c d e f g h i a b c d e f g h", "line one\nline one\nother $ line", "a b c d e f g h " * 4]
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in documents(spark, texts).select("text", outliers.text_statistics(F.col("text")).alias("s")).collect():
        text, words = row["text"] or "", word.findall(row["text"] or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {w for w in windows if windows.count(w) > 1} if len(windows) < 100 else set(windows)
        lines = [line for line in text.split("\n") if word.search(line)]
        covered = {i + k for i, w in enumerate(windows) if w in repeated for k in range(8)}
        assert tuple(row["s"]) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_outliers_go_and_others_stay(spark):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(rng.randint(60, 200))) for _ in range(200)]
    texts += [" ".join("ab$$$ &&&" for _ in range(40 + k)) + f" {k}" for k in range(3)] + [None, "short"]
    df = spark.createDataFrame([(n, t, "xx", None) for n, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    rows = {r["doc_id"]: r for r in outliers.judge_quality(df, most_repeated=100).collect()}
    assert len(rows) == len(texts)
    assert {n for n, r in rows.items() if not r["kept"]} == set(range(200, 205))


def test_license_notices(spark):
    texts = [None, "", "x CC BY-NC 4.0 y", "All rights reserved. all RIGHTS reserved", "Licensed under the Apache License, Version 2.0.", "by cc rights", "licence of the public"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(n["label"], n["start"]) for n in r["notices"]] for r in license_scan.scan_licenses(df).collect()}
    assert got[0] == got[1] == got[5] == got[6] == []
    assert ("cc-by", 1) in got[2]
    assert got[3] == [("reserved", 0), ("reserved", 3)]
    assert "apache-2.0" in dict(got[4])


def test_every_known_notice_is_told_from_its_relatives(spark):
    notices = license_scan.NOTICES
    texts = [f"made up words {n.text} and more of them" for n in notices]
    texts += [" ".join(re.findall(r"\w+", n.text)[::-1]) for n in notices]  # the same words, but no notice
    texts += [f"{'filler ' * 50_000}{notices[0].text}"] * 2
    df = spark.createDataFrame([(k, t, "clash", -1) for k, t in enumerate(texts)], "doc_id long, text string, notices string, n_words int")
    rows = {r["doc_id"]: [n for n in r["notices"] if not n["exact"]] for r in license_scan.scan_licenses(df).collect()}
    for k, notice in enumerate(notices):
        assert {(n["label"], n["start"], n["score"]) for n in rows[k]} == {(notice.label, 3, 1.0)}
        assert rows[len(notices) + k] == []
    assert [[(n["label"], n["start"]) for n in rows[2 * len(notices) + k]] for k in (0, 1)] == [[(notices[0].label, 50_000)]] * 2
    assert license_scan.scan_licenses(df.limit(0)).count() == 0


def test_slots_balance_and_versions(spark, tmp_path):
    records = slots.with_slots(documents(spark, ODD * 30), 64)
    sizes, rows = slots.slot_usage(records, 64)
    first = slots.even_map(sizes, 4)
    placed = slots.assign(records, first, rows).collect()
    for shard in range(4):
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in placed)))
    first.save(spark, str(tmp_path))
    second = slots.SlotMap.load(spark, str(tmp_path)).rebalanced(sizes, 5)
    second.save(spark, str(tmp_path))
    assert slots.SlotMap.load(spark, str(tmp_path)) == second
    assert slots.SlotMap.load(spark, str(tmp_path), 1) == first
    assert max(second.loads(sizes, 5)) < max(first.loads(sizes, 5))


def test_bucket_bounds_are_best():
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths = np.sort(rng.choice(50, 7, replace=False))
        counts = rng.integers(1, 9, 7)

        def padding(bounds):
            return sum(c * (min(b for b in bounds if b >= x) - x) for x, c in zip(lengths, counts))

        best = min(padding([*some, lengths[-1]]) for some in itertools.combinations(lengths[:-1], 2))
        assert padding(length_buckets.best_boundaries(lengths, counts, 3)) == best


def test_bucket_bounds_are_best_over_many_long_lengths():
    rng = np.random.default_rng(3)
    lengths, counts = np.sort(rng.choice(20_000, 400, replace=False)), rng.integers(1, 1000, 400)
    best = [0] + [sum(int(c) * int(top - x) for x, c in zip(lengths[:j], counts)) for j, top in enumerate(lengths, 1)]
    for _ in range(5):
        # Padding of a last bucket grows from its top downwards.
        more = [0]
        for j in range(1, 401):
            padding = np.r_[0, np.cumsum((counts[:j] * (lengths[j - 1] - lengths[:j]))[::-1])]
            more.append(min(best[j - k] + int(padding[k]) for k in range(j + 1)))
        best = more
    bounds = np.array(length_buckets.best_boundaries(lengths, counts, 6))
    assert (counts * (bounds[np.searchsorted(bounds, lengths)] - lengths)).sum() == best[-1]


def test_batches_hold_every_text_once(spark):
    lengths = [None, 0, 0, 5, 5, 5, 90, 1000, *range(40)]
    df = spark.createDataFrame([(n, v) for n, v in enumerate(lengths)], "doc_id long, n_tokens long")
    rows = length_buckets.pack(df, buckets=4, batch_tokens=100).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(lengths)))
    batches = {r["batch_id"] for r in rows}
    assert batches == set(range(len(batches)))
    for b in batches:
        own = [r for r in rows if r["batch_id"] == b]
        assert len(own) == 1 or sum(r["padded_length"] for r in own) <= 100
        assert all(r["n_tokens"] <= r["padded_length"] for r in own)
    assert length_buckets.pack(df.limit(0)).count() == 0


def test_languages_on_held_out_texts(spark):
    rng = random.Random(7)
    words = {"aa": ["lorem", "dolor", "amet"], "bb": ["zyx", "qwerty", "wk"], "cc": ["ñandú", "über", "çok"]}
    rows = [(n, " ".join(rng.choices(words[lang], k=15)), lang) for n, lang in enumerate(["aa", "bb", "cc"] * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(df.where("doc_id < 90"))
    got = df.where("doc_id >= 90").select("lang", model.column(F.col("text")).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and r["p"]["accepted"] for r in got)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0, False)
    assert languages.fit_languages(df.limit(0)).predict("text")[0] == "und"


def made_up_language(seed, letters="abcdefghijklmnoprstuvz"):
    """A function that gives made-up texts of a number of words, always from the same 150 words."""
    rng = random.Random(seed)
    syllables = ["".join(rng.choices(letters, k=rng.randint(2, 3))) for _ in range(25)]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(150)]
    return lambda count: " ".join(rng.choices(words, k=count))


def test_a_rare_script_of_a_language_is_learnt_and_wrong_labels_are_not(spark):
    other_script = "абвгдежзиклмнопрстуф"
    first, rare, second = made_up_language(1), made_up_language(2, other_script), made_up_language(3, other_script)
    texts = [(first(40), "aa") for _ in range(200)] + [(rare(40), "aa") for _ in range(12)]
    texts += [(second(40), "aa") for _ in range(8)] + [(second(40), "bb") for _ in range(200)]  # eight made-up wrong labels
    df = spark.createDataFrame([(n, *row) for n, row in enumerate(texts)], "doc_id long, text string, lang string")
    model = languages.fit_languages(df)
    for lang, speak in (("aa", first), ("aa", rare), ("bb", second)):
        assert [model.predict(speak(40))[0] for _ in range(20)] == [lang] * 20


def test_texts_of_an_unlearnt_language_are_rejected(spark):
    speak = {lang: made_up_language(seed, "aeinorst") for seed, lang in enumerate(["aa", "bb", "cc", "dd"])}
    rows = [(n, speak[lang](10 + n % 90), lang) for n, lang in enumerate(["aa", "bb", "cc"] * 150)]
    model = languages.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for lang, text in speak.items():
        accepted = [model.predict(text(count))[2] for count in range(10, 210)]
        assert np.mean(accepted) < 0.02 if lang == "dd" else np.mean(accepted) > 0.98


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    rows = [(n, " ".join(rng.choices(plain, k=40) + ["moron"] * (n % 4 == 0)), int(n % 4 == 0)) for n in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.drop("toxic"), df.where("doc_id < 300"))
    got = df.where("doc_id >= 300").select("toxic", model.column(F.col("text")).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.3) == bool(r["toxic"]) for r in got]) > 0.95
    assert 0 <= model.score(None) <= 1
    assert 0 <= toxicity.fit_toxicity(df.drop("toxic"), df.limit(0)).score("x") <= 1


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "body " * 50
    pages = [(3, "http://a/", page), (2, "http://b/\r\nX: y", page), (4, None, page), (5, "u", None), (6, "u", "tiny"), (7, "u", "tiny"), (8, "u", "é" * 70000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = stored(warc.write_archives(df, str(tmp_path)), "test-index")
    got = {r["page_id"]: r for r in warc.read_records(index, str(tmp_path)).collect()}
    for page_id, _, html in pages:
        r = got[page_id]
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if page_id in (3, 4) else ("response", None))
        assert r["payload_bytes"] == len((html or "").encode())
        assert r["payload"] is None if page_id in (3, 4) else bytes(r["payload"]) == (html or "").encode()


def test_word_numbers_do_not_depend_on_the_order_of_texts():
    texts = [["a", " b", " b"], [], [" c", "a", " b"]]
    def numbered(rows):
        words, hashes, codes, checksum = bpe_words._distinct(pa.record_batch({"words": pa.array(rows, pa.list_(pa.string()))}))
        return words.to_pylist(), hashes.tolist(), checksum
    assert numbered(texts) == numbered(texts[::-1])
    assert numbered(texts)[0][0] == b" b"
    assert numbered(texts)[2] != numbered([["a", " b", " c"], [], [" c", "a", " b"]])[2]


def test_possible_ids_hold_all_given_and_few_others(spark):
    ids = [-(2**63), -5, 0, 7, 2**40 + 3, 2**63 - 1]
    test = jaccard_orders.possibly_in(spark.createDataFrame([(i,) for i in ids], "doc_id long"))
    passed = {r[0] for r in spark.createDataFrame([(i,) for i in [*ids, *range(100, 2100)]], "n long").where(test(F.col("n"))).collect()}
    assert passed == set(ids)
