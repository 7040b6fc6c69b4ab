"""Removal of passages that an earlier document already holds.

A window is a run of consecutive words.  Most windows of a corpus occur once,
and shuffling them all would move several times the text.  A first pass
therefore counts windows in a count-min sketch per task; the merged sketch
may overestimate a count but never underestimates it.  Only windows that it
takes for repeated are shuffled in a second pass, which groups them exactly.

The sketch has a fixed largest size.  In a corpus with many more windows than
cells it takes ever more windows for repeated, which costs shuffled bytes in
proportion to the text, but no result changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.hashing import EXACT, mix, run_hashes

_U = np.uint64
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Cells in each of the sketch's two rows, at most; a cell takes two bits.
SKETCH_CELLS = 1 << 28
#: Slices of the sketch that are merged apart, and sketches merged at once.
_SLICES = 16
_MERGED = 64
#: Bytes of text whose windows meet in one group, about.
RANGE_BYTES = 1 << 24
#: Windows taken for repeated that a task compares with each other before they are shuffled.
BLOCK_WINDOWS = 1 << 20
#: Bytes of text that are hashed at once, unless a single text is longer, and words hashed at once.
_PIECE_BYTES = 1 << 20
_PIECE_WORDS = 1 << 17


class Windows:
    """The windows of some texts: ``keys`` and the text and word where each starts."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, size: int) -> None:
        word = ~_SPACE[data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        bounds = ends[(ends > 0) & (ends < len(data))]  # a word ends with its text
        first[bounds], last[bounds - 1] = word[bounds], word[bounds - 1]
        begins = np.flatnonzero(first)
        lengths = np.flatnonzero(last) + 1 - begins
        self._words = np.concatenate([np.empty(0, _U), *(
            run_hashes(data, begins[k : k + _PIECE_WORDS], lengths[k : k + _PIECE_WORDS], EXACT) for k in range(0, len(begins), _PIECE_WORDS))])
        text = np.searchsorted(ends, begins, "right")
        self._size = size
        self.at = np.flatnonzero(text[: max(0, len(text) - size + 1)] == text[size - 1 :])
        self.text = text[self.at]
        self.start = self.at - np.searchsorted(text, self.text)
        self.keys = self._hash(self.at, _U(0x9E3779B97F4A7C15))

    def _hash(self, at: np.ndarray, factor: np.uint64) -> np.ndarray:
        total = np.zeros(len(at), _U)
        for k in range(self._size):
            total = total * factor + self._words[at + k]
        return mix(total)

    def checks(self, chosen: np.ndarray) -> np.ndarray:
        """Sixteen more bits for some of the windows, independent of their keys."""
        return (self._hash(self.at[chosen], _U(0xC2B2AE3D27D4EB4F)) >> _U(48)).astype(np.uint16)


def _pieces(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, Windows]]:
    """The windows of a batch's texts, a bounded number of bytes at a time, and the row of each piece's first text."""
    texts = batch.column("text").fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, row = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _PIECE_BYTES, "right")) - 1)
        yield row, Windows(data[offsets[row] : offsets[stop]], offsets[row + 1 : stop + 1] - offsets[row], size)
        row = stop


def _cells(keys: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """The cell of every key in each row of the sketch; the second row's cells follow the first's."""
    shift = _U(65 - cells.bit_length())
    yield keys >> shift
    yield (keys * _U(0xD6E8FEB86659FD93) >> shift) + _U(cells)


def _bits(plane: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return plane[cells >> _U(3)] >> (cells & _U(7)).astype(np.uint8) & 1 == 1


class Sketch:
    """Counts of window keys in two rows of cells, each counting none, one or more.

    ``once`` has a bit for every cell that is hit, ``again`` for those hit twice or more.
    """

    def __init__(self, cells: int) -> None:
        self._cells = cells
        self.once, self.again = np.zeros(cells // 4, np.uint8), np.zeros(cells // 4, np.uint8)

    @staticmethod
    def _set(plane: np.ndarray, cells: np.ndarray) -> None:
        if len(cells):
            places, masks = (cells >> _U(3)).astype(np.int64), _U(1) << (cells & _U(7))
            firsts = np.flatnonzero(np.diff(places, prepend=-1))
            plane[places[firsts]] |= np.bitwise_or.reduceat(masks, firsts).astype(np.uint8)

    def add(self, keys: np.ndarray) -> None:
        for cells in _cells(keys, self._cells):
            cells = np.sort(cells)
            self._set(self.again, cells[(np.diff(cells, prepend=~_U(0)) == 0) | _bits(self.once, cells)])
            self._set(self.once, cells)


def _repeated(keys: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Numbers of the keys that the sketch has counted twice or more in both rows."""
    return np.flatnonzero(np.logical_and(*(_bits(again, cells) for cells in _cells(keys, len(again) * 4))))


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, their bytes sorted by weight."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(parts: list[bytes], dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = (np.frombuffer(pa.decompress(p[8:], int.from_bytes(p[:8], "little"), "zstd", asbytes=True), np.uint8) for p in parts)
    return np.concatenate([np.empty(0, dtype), *(np.ascontiguousarray(p.reshape(width, -1).T).view(dtype).ravel() for p in planes)])


def _pack_plane(plane: np.ndarray) -> list[bytes]:
    """A plane with few bits: the distances between its bytes that hold any, and those bytes."""
    filled = np.flatnonzero(plane)
    return [_pack(np.diff(filled, prepend=0).astype(np.uint32)), _pack(plane[filled])]


def _unpack_plane(packed: list[bytes], size: int) -> np.ndarray:
    plane = np.zeros(size, np.uint8)
    plane[np.cumsum(_unpack(packed[:1], np.uint32), dtype=np.int64)] = _unpack(packed[1:], np.uint8)
    return plane


def _repeated_cells(texts: DataFrame, window_words: int, cells: int, tasks: int) -> dict[int, list[bytes]]:
    """The packed slices of ``again``, merged over the sketches of all tasks.

    The sketches of 64 tasks meet at a time, so that a merging task holds a
    bounded number of slices.
    """
    size, schema = cells // 4 // _SLICES, "slice int, task long, once array<binary>, again array<binary>"

    def row(part: int, task: int, once: np.ndarray, again: np.ndarray) -> dict[str, list]:
        return {"slice": pa.array([part], pa.int32()), "task": [task], "once": [_pack_plane(once)], "again": [_pack_plane(again)]}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketch(cells)
        for batch in batches:
            for _, windows in _pieces(batch, window_words):
                sketch.add(windows.keys)
        for part in range(_SLICES):
            own = slice(part * size, (part + 1) * size)
            yield pa.RecordBatch.from_pydict(row(part, TaskContext.get().partitionId(), sketch.once[own], sketch.again[own]))

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        once, again = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for more_once, more_again in zip(table.column("once"), table.column("again")):
            more = _unpack_plane(more_once.as_py(), size)
            again |= _unpack_plane(more_again.as_py(), size) | once & more
            once |= more
        return pa.table(row(key[0].as_py(), key[1].as_py(), once, again))

    rows = texts.select("text").mapInArrow(count, schema)
    while tasks > _MERGED:
        rows, tasks = rows.withColumn("task", F.expr(f"task div {_MERGED}")).groupBy("slice", "task").applyInArrow(merge, schema), tasks // _MERGED + 1
    merged = rows.withColumn("task", F.lit(0).cast("long")).groupBy("slice", "task").applyInArrow(merge, schema)
    return {r["slice"]: list(map(bytes, r["again"])) for r in merged.select("slice", "again").collect()}


#: What travels of each window, packed per block of texts and range of keys.
_FIELDS = {"keys": np.uint64, "checks": np.uint16, "ids": np.int64, "texts": np.uint32, "starts": np.int32}
_HASHES = ("keys", "checks")
_PACKED = "part long, settled boolean, " + ", ".join(f"{name} binary" for name in _FIELDS)


def _deal(found: dict[str, np.ndarray], own: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """One row for the windows of each part.  Parts from ``parts`` on are settled: their hashes are left out."""
    order = np.argsort(own, kind="stable")
    cuts = np.searchsorted(own[order], np.arange(2 * parts + 1))
    for part in np.flatnonzero(np.diff(cuts)):
        places, settled = order[cuts[part] : cuts[part + 1]], bool(part >= parts)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part % parts], pa.int64()), "settled": pa.array([settled]),
            **{name: pa.array([None if settled and name in _HASHES else _pack(found[name][places])], pa.binary()) for name in _FIELDS}})


def _windows(rows: pa.Table) -> dict[str, np.ndarray]:
    return {name: _unpack(rows.column(name).drop_null().to_pylist(), kind) for name, kind in _FIELDS.items()}


def _first_holders(windows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order of the windows by hashes, and the smallest doc_id that holds each in this order."""
    keys, checks, ids = windows["keys"], windows["checks"], windows["ids"]
    order = np.lexsort((ids, checks, keys))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(checks[order]) != 0)
    return order, ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]


def covered_starts(documents: DataFrame, window_words: int) -> DataFrame:
    """Where the windows start that a document with a smaller doc_id holds too.

    Returns doc_id, text_crc (the checksum of the text) and starts, a row per
    document that has any.
    """
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.crc32("text").alias("text_crc"))
    sizes = texts.select(F.octet_length("text").alias("size"), F.spark_partition_id().alias("task"))
    size, tasks = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("task") + 1, F.lit(1))).first()
    cells = min(SKETCH_CELLS, 1 << max(12, (size // 3).bit_length()))
    ranges = size // RANGE_BYTES + 1
    slices = _repeated_cells(texts, window_words, cells, tasks)

    def settle_own(found: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        # Of a window that several of these texts hold, only the first holder is still open.
        windows = dict(zip(_FIELDS, map(np.concatenate, zip(*found))))
        order, first = _first_holders(windows)
        settled = np.empty(len(order), bool)
        settled[order] = windows["ids"][order] > first
        yield from _deal(windows, np.where(settled, ranges + windows["texts"] % ranges, windows["keys"] % _U(ranges)).astype(np.int64), ranges)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = np.concatenate([_unpack_plane(slices[part], cells // 4 // _SLICES) for part in range(_SLICES)]) if slices else np.zeros(cells // 4, np.uint8)
        found, held = [], 0
        for batch in batches:
            ids, crcs = batch.column("doc_id").to_numpy(), batch.column("text_crc").fill_null(0).to_numpy()
            for row, windows in _pieces(batch, window_words):
                chosen = _repeated(windows.keys, again)
                rows = row + windows.text[chosen]
                values = (windows.keys[chosen], windows.checks(chosen), ids[rows], crcs[rows], windows.start[chosen])
                found.append([v.astype(kind) for v, kind in zip(values, _FIELDS.values())])
                held += len(chosen)
                if held >= BLOCK_WINDOWS:
                    yield from settle_own(found)
                    found, held = [], 0
        if held:
            yield from settle_own(found)

    def settle(table: pa.Table) -> pa.Table:
        settled = table.column("settled")
        windows = _windows(table.filter(pc.invert(settled)))
        order, first = _first_holders(windows)
        later = order[windows["ids"][order] > first]
        windows = {name: values[later] for name, values in windows.items()}
        rows = _deal(windows, (ranges + windows["texts"] % ranges).astype(np.int64), ranges)
        return pa.concat_tables([table.filter(settled), pa.Table.from_batches(rows, table.schema)])

    def gather(table: pa.Table) -> pa.Table:
        windows = _windows(table)
        order = np.lexsort((windows["starts"], windows["texts"], windows["ids"]))
        ids, texts, starts = (windows[name][order] for name in ("ids", "texts", "starts"))
        new = np.flatnonzero(np.r_[True, (np.diff(ids) != 0) | (np.diff(texts) != 0)][: len(ids)])
        return pa.table({
            "doc_id": pa.array(ids[new]), "text_crc": pa.array(texts[new].astype(np.int64)),
            "starts": pa.ListArray.from_arrays(pa.array(np.r_[new, len(ids)].astype(np.int32)), pa.array(starts))})

    settled = texts.mapInArrow(candidates, _PACKED).groupBy("part").applyInArrow(settle, _PACKED)
    return settled.groupBy("part").applyInArrow(gather, "doc_id long, text_crc long, starts array<int>")


def remove_repeats(documents: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove every word that a window shared with an earlier document covers.

    Needs ``doc_id`` and ``text`` and returns a row per document: doc_id,
    n_words, n_removed and kept, the remaining words joined by single spaces.
    Earlier means a smaller doc_id.  Windows are judged on the texts as they
    came, so the first document that holds a passage keeps it even where
    other parts of it go.  Words are split at spaces, tabs and line ends, and
    their case counts.

    A null text has no words.  Texts shorter than a window stay, and so does
    what a document repeats only within itself.  Rows with the same doc_id
    don't count as earlier than each other.  Rows without doc_id are kept
    whole and hide nothing in others.  Different windows are told apart by 80
    bits of hashes.
    """
    places = covered_starts(documents, window_words)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or "").encode().split()
                n_words = len(words)
                if starts.is_valid:
                    edges, starts = np.zeros(n_words + 1, np.int64), starts.values.to_numpy()
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window_words, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((n_words, n_words - len(words), b" ".join(words).decode()))
            n_words, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    return texts.join(places, ["doc_id", "text_crc"], "left").select("doc_id", "text", "starts").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")
