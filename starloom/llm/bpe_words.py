"""Byte-level BPE over the distinct words of a corpus.

Texts are split into pre-tokens.  A word that occurs a million times is still
encoded once: the distinct words of all texts meet in a shuffle, and their
ids go back to the places they came from.  One row per occurrence would
shuffle several times the text, so the places of a block of texts travel
together, as one packed list of word numbers in order of position.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.hashing import EXACT, run_hashes

#: White space as Unicode defines it, which Java's \s does not cover.
_SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: Splits a text into contractions, words, numbers, other marks and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Pre-tokens whose places travel together; a longer text has a block of its own.
BLOCK_WORDS = 1 << 21
#: Bytes of text per range of words, each range being encoded in one task.
RANGE_BYTES = 1 << 24
_KEPT_WORDS = 1 << 19
#: Runs that are copied at once.
_STEP = 1 << 17


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Encodes whatever it gets as a single piece."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


def _pack(values: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, their bytes sorted by weight."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], count * 4, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, count).T).view("<u4").ravel()


def _pack_codes(codes: np.ndarray) -> bytes:
    """Packed numbers that are mostly small: one byte for each, and the rest of those that need more."""
    heads = np.minimum(codes, 255)
    return b"".join((len(part := _pack(heads)).to_bytes(8, "little"), part, _pack(codes[heads == 255] - 255)))


def _unpack_codes(data: bytes) -> np.ndarray:
    middle = 8 + int.from_bytes(data[:8], "little")
    codes = _unpack(data[8:middle]).astype(np.int64)
    codes[codes == 255] += _unpack(data[middle:])
    return codes


def _slices(batch: pa.RecordBatch, lists: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into rows whose lists have ``most`` values together; a longer list has a slice of its own."""
    ends, start = np.r_[0, np.cumsum(batch.column(lists).value_lengths().fill_null(0).to_numpy())], 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut a task's texts into numbered blocks of bounded size."""
    blocks = (block for batch in batches for block in _slices(batch, "words", BLOCK_WORDS))
    return enumerate(blocks, TaskContext.get().partitionId() << 32)


def _distinct(block: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray, int]:
    """The block's distinct words and their hashes, the number of the word at every position, and a checksum.

    The most frequent words have the lowest numbers, which pack best, and
    equally frequent ones are ordered by hash: the numbers don't depend on
    the order of the texts.  The checksum tells the block's words and their
    counts from those of another block.
    """
    coded = block.column("words").flatten().cast(pa.large_binary()).dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy()
    if not len(words):
        return words, np.empty(0, np.uint64), np.empty(0, np.int64), 0
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    hashes = run_hashes(np.frombuffer(words.buffers()[2], np.uint8), offsets[:-1], np.diff(offsets), EXACT)
    counts = np.bincount(codes)
    order = np.lexsort((hashes, -counts))
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return words.take(pa.array(order)), hashes[order], number[codes], int((hashes * counts.astype(np.uint64)).sum().view(np.int64))


_PARTS = "block long, part int, checksum long, doc_ids array<long>, numbers binary, sizes binary, data binary"


def _part(block: int, part: int, checksum: int, data: bytes, doc_ids: list | None = None, numbers: bytes | None = None, sizes: bytes | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "block": pa.array([block], pa.int64()), "part": pa.array([part], pa.int32()), "checksum": pa.array([checksum], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "numbers": pa.array([numbers], pa.binary()),
        "sizes": pa.array([sizes], pa.binary()), "data": pa.array([data], pa.binary()),
    })


def _runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """The runs of ``values`` with these starts and lengths, one after another, some at a time."""
    for k in range(0, len(starts), _STEP):
        some = lengths[k : k + _STEP]
        shift = starts[k : k + _STEP] - np.cumsum(some) + some
        yield values[np.arange(int(some.sum())) + np.repeat(shift, some)]


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every text: doc_id and ids, an array of int.

    Needs ``doc_id`` and ``text``, best read from stored files: if a repeated
    task sees other texts than before in a block, the job fails.  A text that
    is null or empty has no ids; null and repeated doc_ids keep a row each.
    An empty table gives an empty one.  Special tokens are ordinary text.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _words(F.col("text")).alias("words"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in _blocks(batches):
            words, hashes, codes, checksum = _distinct(block)
            sizes = np.diff(block.column("words").offsets.to_numpy())
            yield _part(block_id, -1, checksum, _pack_codes(codes), doc_ids=block.column("doc_id").to_pylist(), sizes=_pack(sizes))
            own = (hashes % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(own, kind="stable")
            cuts = np.searchsorted(own[order], np.arange(ranges + 1))
            for part in np.flatnonzero(np.diff(cuts)):
                numbers = order[cuts[part] : cuts[part + 1]]
                # No UTF-8 text holds the byte 255.
                data = b"\xff".join(words.take(pa.array(numbers)).to_pylist())
                packed = pa.compress(data, "zstd", asbytes=True) + len(data).to_bytes(8, "little")
                yield _part(block_id, int(part), checksum, packed, numbers=_pack(np.diff(numbers, prepend=0)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known, current = _encoder(ranks), {}, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] == -1:  # places need no encoding and pass through
                    yield _part(**row)
                    continue
                if row["part"] != current:
                    known, current = {}, row["part"]
                data = pa.decompress(row["data"][:-8], int.from_bytes(row["data"][-8:], "little"), "zstd", asbytes=True)
                ids = []
                for word in data.split(b"\xff"):
                    if word not in known:
                        known[word] = encoder.encode_ordinary(word.decode())
                    ids.append(known[word])
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                flat = np.fromiter((i for word in ids for i in word), np.int64, int(sizes.sum()))
                yield _part(**row | {"sizes": _pack(sizes), "data": _pack(flat)})

    def assemble(table: pa.Table) -> pa.Table:
        place, *words = sorted(table.to_pylist(), key=lambda r: r["part"])
        codes, flat = _unpack_codes(place["data"]), [np.empty(0, np.int32)]
        starts, lengths, n, found = *np.zeros((2, int(codes.max(initial=-1)) + 1), np.int64), 0, 0
        if place["part"] != -1 or len({row["checksum"] for row in [place, *words]}) > 1:
            raise ValueError("a repeated task saw other texts than before; store the table first")
        for row in words:
            numbers, sizes = np.cumsum(_unpack(row["numbers"]), dtype=np.int64), _unpack(row["sizes"]).astype(np.int64)
            starts[numbers], lengths[numbers] = n + np.cumsum(sizes) - sizes, sizes
            flat.append(_unpack(row["data"]).astype(np.int32))
            n, found = n + len(flat[-1]), found + len(numbers)
        if found != len(starts):
            raise ValueError("words of a block are missing")
        lengths = lengths[codes]
        ids = np.concatenate([np.empty(0, np.int32), *_runs(np.concatenate(flat), starts[codes], lengths)])
        cuts = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(_unpack(place["sizes"]), dtype=np.int64)]]
        return pa.table({
            "doc_id": pa.array(place["doc_ids"], pa.int64()),
            "ids": pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids)),
        })

    # Texts are split once: words go to the task of their range, places wait in that of their block.
    task = F.when(F.col("part") == -1, -1 - F.col("block")).otherwise(F.col("part"))
    dealt = texts.mapInArrow(parts, _PARTS).repartition(task).sortWithinPartitions("part")
    return dealt.mapInArrow(encoded, _PARTS).groupBy("block").applyInArrow(assemble, "doc_id long, ids array<int>")


def decode(
    encoded: DataFrame, ranks: dict[bytes, int], then: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None, schema: str | None = None
) -> DataFrame:
    """Add ``decoded``, the bytes behind ``ids``, by a join with the table of token bytes in every task.

    The table has one entry per token of the vocabulary, whatever the data.
    An id without an entry fails the job; null ids give null.  ``then`` may
    turn the decoded rows into others, of another ``schema``, before they
    leave the task.
    """
    lengths = np.full(max(ranks.values(), default=-1) + 1, -1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    starts = np.cumsum(np.maximum(lengths, 0)) - np.maximum(lengths, 0)
    letters = b"".join(sorted(ranks, key=ranks.get))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(letters, np.uint8)
        for batch in batches:
            for rows in _slices(batch, "ids", 4 * _STEP):
                lists = rows.column("ids")
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                if len(ids) and (ids.min() < 0 or ids.max() >= len(lengths) or (lengths[ids] < 0).any()):
                    raise ValueError("an id isn't in the vocabulary")
                data = b"".join(run.tobytes() for run in _runs(table, starts[ids], lengths[ids]))
                ends = np.r_[0, np.cumsum(lengths[ids])][np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]]
                decoded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
                decoded = pc.if_else(lists.is_valid(), decoded, pa.scalar(None, pa.large_binary())).cast(pa.binary())
                rows = pa.RecordBatch.from_arrays([*rows.columns, decoded], [*rows.schema.names, "decoded"])
                yield then(rows) if then else rows

    columns = ", ".join(f"`{n}` {t}" for n, t in encoded.dtypes)
    return encoded.mapInArrow(join, schema or f"{columns}, decoded binary")


def token_counts(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number of tokens of every text, as doc_id and n_tokens; 0 for a null text."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _words(F.col("text")).alias("words"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _encoder(ranks), {}
        for batch in batches:
            lists = batch.column("words")
            coded = lists.flatten().dictionary_encode()
            sizes = np.zeros(len(coded.dictionary), np.int64)
            for n, word in enumerate(coded.dictionary.to_pylist()):
                size = known.get(word)
                if size is None:
                    if len(known) >= _KEPT_WORDS:
                        known.clear()
                    size = known[word] = len(encoder.encode_ordinary(word))
                sizes[n] = size
            ends = np.r_[0, np.cumsum(sizes[coded.indices.to_numpy()])]
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(ends[offsets]), pa.int64())})

    return texts.mapInArrow(count, "doc_id long, n_tokens long")
