"""Licence notices found through a positional index of their rarest words.

Notices are kept as word sequences.  The index lists, for the few words of
each that are rarest in the corpus, where they stand in it.  A text's licence
words are looked up there; words that agree on where a notice would start
make a candidate, and its mandatory phrases must then stand in place.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.sums import sum_over_tasks

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Indexed words per notice.
RARE_WORDS = 4
#: Words that a notice may have gained or lost before a rare word.
SLACK = 3


@dataclass(frozen=True)
class Notice:
    """A licence text, the phrases without which it doesn't count, and its label.

    An ``exact`` one must stand word for word; others may differ in places.
    """

    label: str
    text: str
    phrases: tuple[str, ...] = ()
    exact: bool = False


PHRASES = (
    Notice("cc-by", "cc by", exact=True),
    Notice("gpl", "general public license", exact=True),
    Notice("reserved", "all rights reserved", exact=True),
)
_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, either version {} of the License"
_CREATIVE_COMMONS = "This work is licensed under a Creative Commons {} 4.0 International License"
#: Short notices and the standard ones that authors put into their files.
NOTICES = (
    Notice("agpl-3", _GNU.format("Affero General Public", "3"), ("affero general public license", "version 3")),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license", "2 0")),
    Notice("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", ("except in compliance with the license", "apache org licenses license 2 0")),
    Notice("boost-1.0", "Distributed under the Boost Software License, Version 1.0", ("boost software license",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ("source and binary forms",)),
    Notice("bsd-3", "may be used to endorse or promote products derived from this software without specific prior written permission", ("endorse or promote products", "prior written permission")),
    Notice("cc-by-4.0", _CREATIVE_COMMONS.format("Attribution"), ("commons attribution 4 0",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-nc", _CREATIVE_COMMONS.format("Attribution-NonCommercial"), ("attribution noncommercial 4 0",)),
    Notice("cc-by-nc-nd", _CREATIVE_COMMONS.format("Attribution-NonCommercial-NoDerivatives"), ("attribution noncommercial noderivatives",)),
    Notice("cc-by-nc-sa", _CREATIVE_COMMONS.format("Attribution-NonCommercial-ShareAlike"), ("attribution noncommercial sharealike",)),
    Notice("cc-by-nd", _CREATIVE_COMMONS.format("Attribution-NoDerivatives"), ("attribution noderivatives",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc-by-sa", _CREATIVE_COMMONS.format("Attribution-ShareAlike"), ("attribution sharealike",)),
    Notice("cc0", "has waived all copyright and related or neighboring rights to this work", ("waived all copyright", "neighboring rights")),
    Notice("epl-2.0", "made available under the terms of the Eclipse Public License 2.0", ("eclipse public license", "2 0")),
    Notice("gpl-2", _GNU.format("General Public", "2"), ("gnu general public license", "version 2 of")),
    Notice("gpl-3", "licensed under the GNU General Public License, version 3", ("general public license", "version 3")),
    Notice("gpl-3", _GNU.format("General Public", "3"), ("gnu general public license", "version 3")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ("for any purpose with or without fee",)),
    Notice("lgpl-2.1", _GNU.format("Lesser General Public", "2.1"), ("lesser general public license", "version 2 1")),
    Notice("lgpl-3", _GNU.format("Lesser General Public", "3"), ("lesser general public license", "version 3")),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ("permission is hereby granted", "free of charge")),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered software", "public domain")),
    Notice("zlib", "In no event will the authors be held liable for any damages arising from the use of this software", ("authors be held liable", "use of this software")),
)


def _split(text: str | bytes | None) -> list[bytes]:
    """Words of a text: letters a to z after lowering A to Z, digits, and all beyond ASCII."""
    return _WORD.findall((text.encode() if isinstance(text, str) else text or b"").lower())


def _stands(words: list[bytes], phrase: list[bytes], start: int, stop: int) -> bool:
    return any(words[k : k + len(phrase)] == phrase for k in range(max(0, start), min(stop, len(words)) - len(phrase) + 1))


class NoticeIndex:
    """Postings of the rarest words of every notice."""

    def __init__(self, notices: Sequence[Notice], idf: dict[bytes, float]) -> None:
        self.notices = notices
        self.words = [_split(n.text) for n in notices]
        self.phrases = [[_split(p) for p in n.phrases] for n in notices]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for n, words in enumerate(self.words):
            rare = sorted(set(words), key=lambda w: (-idf.get(w, 0.0), w))[:RARE_WORDS]
            self.needed.append(len(rare) if notices[n].exact else (len(rare) + 1) // 2)
            for place, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((n, place))

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """Notices in a text: number, first word, and the share of the notice's words that are there."""
        starts = defaultdict(lambda: defaultdict(set))
        for at, word in enumerate(words):
            if word in self.postings:
                for n, place in self.postings[word]:
                    starts[n][at - place].add(word)
        found = []
        for n, agreed in starts.items():
            size, exact = len(self.words[n]), self.notices[n].exact
            last = None
            for start in sorted(agreed):
                if exact:
                    if len(agreed[start]) >= self.needed[n] and start >= 0 and words[start : start + size] == self.words[n]:
                        found.append((n, start, 1.0))
                    continue
                if last is not None and start <= last + size // 2:
                    continue  # the same notice, seen from a later word
                near = set().union(*(agreed.get(start + k, ()) for k in range(SLACK + 1)))
                stop = start + size + 2 * SLACK
                if len(near) >= self.needed[n] and all(_stands(words, p, start - SLACK, stop) for p in self.phrases[n]):
                    there = set(words[max(0, start - SLACK) : stop])
                    found.append((n, max(0, start), sum(w in there for w in self.words[n]) / size))
                    last = start
        return sorted(found, key=lambda f: (f[1], f[0]))


def scan_licenses(documents: DataFrame, notices: Sequence[Notice] = PHRASES + NOTICES) -> DataFrame:
    """Find licence notices in whole texts.

    Needs ``doc_id`` and ``text``; returns one row per input row: doc_id,
    n_words, and ``notices``, an array of label, start (first word, from 0),
    words, score (share of the notice's words that stand there) and exact, in
    order of start.  A null text counts as empty, repeated rows are each
    scanned, and an empty table gives none.  How rare a word is follows from
    all texts.
    """
    vocabulary = sorted({w for n in notices for w in _split(n.text)})
    number = {w: k for k, w in enumerate(vocabulary)}
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total[[number[w] for w in number.keys() & set(_split(text))]] += 1
            total[-1] += len(batch)
        return total

    counts = sum_over_tasks(texts.select("text"), frequencies, len(vocabulary) + 1)
    index = NoticeIndex(notices, {w: float(np.log((1 + counts[-1]) / (1 + counts[k]))) for w, k in number.items()})
    kind = "array<struct<label: string, start: long, words: int, score: double, exact: boolean>>"
    match = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int32()), ("score", pa.float64()), ("exact", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                words = _split(text)
                sizes.append(len(words))
                found.append([(notices[n].label, start, len(index.words[n]), score, notices[n].exact) for n, start, score in index.find(words)])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": pa.array(sizes, pa.int64()), "notices": pa.array(found, match)})

    return texts.mapInArrow(scan, f"doc_id long, n_words long, notices {kind}")
