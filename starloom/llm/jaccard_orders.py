"""Groups of similar texts: a Jaccard join filtered by several token orders.

Two shingle sets of similarity ``t`` or more always share a token among the
first ``n - ceil(t * n) + 1`` tokens of each, whatever the order of all
tokens.  Different orders therefore give independent filters, and only pairs
that pass every one of them are compared in full.  The orders here put
shingles of rare words first, judged from word counts of the whole corpus in
a table of fixed size, so that passages which many texts share come last and
link nobody by themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components, join_spread
from starloom.llm.hashing import mix, shingle_hashes, word_hashes
from starloom.llm.storage import stored
from starloom.llm.sums import sum_over_tasks

#: Counters for words.  Words that share one blur the order of tokens, which costs comparisons but no links;
#: there should be a few for each word that is not very rare.
WORD_CELLS = 1 << 21
#: Texts whose shingles travel together (a power of two), and shingles per range of hashes, about.
_BLOCK_TEXTS = 1 << 12
_RANGE_SHINGLES = 1 << 21
#: Bits of a shingle's hash beyond those that number all shingles: at most one in 32 meets another by chance.
_SPARE_BITS = 5
#: Shingles that one comparing task holds at once from each side.
CHUNK_SHINGLES = 1_000_000
#: Bits of the filter that keeps texts without candidates from being shuffled.
_FILTER_BITS = 1 << 25
_BITMAP = 1 << 15


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bit per remainder of ``doc_id``, set for those that occur; packed, of the same size for any input."""
    cell = F.pmod("doc_id", F.lit(_FILTER_BITS)) + 1
    rows = ids.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    out = np.zeros((_FILTER_BITS // _BITMAP, _BITMAP // 8), np.uint8)
    for row in rows.collect():
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def possibly_in(ids: DataFrame) -> Callable[[Column], Column]:
    """A test of numbers that all of ``ids`` (its column ``doc_id``) pass and few others, so that most rows need no join."""
    known = _id_filter(ids)

    @F.pandas_udf("boolean")
    def passes(values: pd.Series) -> pd.Series:
        cells = values.to_numpy() % _FILTER_BITS
        return pd.Series((known[cells >> 3] >> (cells & 7)) & 1 == 1)

    return passes


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _cells(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(WORD_CELLS - 1)).astype(np.int64)


def word_levels(texts: DataFrame) -> np.ndarray:
    """How often words occur in all texts, on a logarithmic scale of bytes, in ``WORD_CELLS`` hashed counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(WORD_CELLS, dtype=np.uint32)
        for batch in batches:
            for text in _texts(batch):
                if text:
                    np.add.at(total, _cells(word_hashes(text)), np.uint32(1))
        return total

    def level(counts: np.ndarray) -> np.ndarray:
        return np.round(np.log2(1 + counts.astype(np.float32)) * 7.9).astype(np.uint8)

    return sum_over_tasks(texts.select("text"), count, WORD_CELLS, np.uint32, level)


class TokenOrders:
    """Global orders of shingles: by their rarest word, and by how rare their words are together."""

    def __init__(self, levels: np.ndarray, shingle_words: int, percent: int) -> None:
        self.levels = levels
        self.shingle_words, self.percent = shingle_words, percent

    def tokens(self, text: bytes) -> tuple[np.ndarray, list[np.ndarray]]:
        """Distinct shingles of a text, and which of them are its first under each order."""
        words = word_hashes(text)
        found = shingle_hashes(words, self.shingle_words)
        tokens, at = np.unique(found, return_index=True)
        if not len(tokens):
            return tokens, [np.empty(0, bool)] * 2
        levels = self.levels[_cells(words)].astype(np.int32)
        rarest = total = levels[: len(found)]
        for k in range(1, len(words) - len(found) + 1):
            rarest = np.minimum(rarest, levels[k : k + len(found)])
            total = total + levels[k : k + len(found)]
        first = len(tokens) - -(-self.percent * len(tokens) // 100) + 1
        keys = [(tokens, rarest[at]), (mix(tokens), total[at])]
        out = []
        for ties, key in keys:
            mask = np.zeros(len(tokens), dtype=bool)
            mask[np.lexsort((ties, key))[:first]] = True
            out.append(mask)
        return tokens, out


def similar_pairs(
    sets: list[np.ndarray], firsts: list[list[np.ndarray]], left: np.ndarray, right: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs (left x right) of the given similarity would.

    A pair is compared unless its two sets are connected already, so that a
    group of near copies costs about one comparison per member.
    """
    sizes = np.array([len(s) for s in sets])
    offsets = np.r_[0, np.cumsum(sizes)]
    distinct, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    label, links = np.arange(len(sets)), []
    postings = []
    for k in range(len(firsts[0])):
        chosen = np.concatenate([f[k] for f in firsts]) & right[owner]
        order = np.argsort(tokens[chosen], kind="stable")
        heads = np.searchsorted(tokens[chosen][order], np.arange(len(distinct) + 1))
        postings.append((owner[chosen][order], heads))
    member = np.zeros(len(distinct), dtype=bool)
    for i in np.flatnonzero(left):
        own = tokens[offsets[i] : offsets[i + 1]]
        candidates = label != label[i]
        for k, (docs, heads) in enumerate(postings):
            if not candidates.any():
                break
            passed = np.zeros(len(sets), dtype=bool)
            for t in own[firsts[i][k]]:
                passed[docs[heads[t] : heads[t + 1]]] = True
            candidates &= passed
        candidates &= (100 * sizes >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes)
        if not candidates.any():
            continue
        member[own] = True
        for j in np.flatnonzero(candidates):
            if label[j] == label[i]:
                continue
            both = int(np.count_nonzero(member[tokens[offsets[j] : offsets[j + 1]]]))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                links.append((int(i), int(j)))
                label[label == label[j]] = label[i]
        member[own] = False
    return links


def _fingerprint(text: bytes) -> int:
    """64 bits that tell the word sequence of a text from others."""
    return int.from_bytes(hashlib.blake2b(b" ".join(text.lower().split()), digest_size=8).digest(), "little", signed=True)


def _pack(values: np.ndarray) -> bytes:
    """Compressed rising 64-bit numbers: their differences, bytes sorted by weight."""
    planes = np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], count * 8, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, count).T).view(np.uint64).ravel(), dtype=np.uint64)


def _mostly_shared(documents: DataFrame, prints: DataFrame, orders: TokenOrders) -> DataFrame:
    """The ``prints`` of texts that share at least ``percent`` of their shingles with others; no other text can link.

    The shingles of a block of texts travel in one packed list per range of
    hashes.  The task of a range sees which occur twice and counts them per text.
    Hashes are as short as the number of shingles allows: the few that meet by
    chance let more texts through and hold none back.
    """
    total = prints.agg(F.sum("n_shingles")).first()[0] or 0
    bits = (total // _RANGE_SHINGLES).bit_length()
    number_bits = _BLOCK_TEXTS.bit_length() - 1
    hash_bits = min(total.bit_length() + _SPARE_BITS, 64 - number_bits)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_TEXTS):
                texts = [t for t in _texts(batch.slice(start, _BLOCK_TEXTS)) if t and t.split()]
                found = [np.unique(shingle_hashes(word_hashes(t), orders.shingle_words)) for t in texts]
                # The high bits of a hash, then the text's number in the block.
                values = [(f >> np.uint64(64 - hash_bits) << np.uint64(number_bits)) | np.uint64(n) for n, f in enumerate(found)]
                values = np.sort(np.concatenate([np.empty(0, np.uint64), *values]))
                parts = (values >> np.uint64(number_bits) >> np.uint64(hash_bits - bits)).astype(np.int64)
                keys = np.array([_fingerprint(t) for t in texts], np.int64).tobytes()
                cuts = np.searchsorted(parts, np.arange((1 << bits) + 1))
                used = np.flatnonzero(np.diff(cuts))
                block += 1
                # The texts' keys go along with one of the lists.
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(used, pa.int32()), "block": pa.array([block] * len(used), pa.int64()),
                    "keys": pa.array([keys, *[None] * (len(used) - 1)][: len(used)], pa.binary()),
                    "data": pa.array([_pack(values[cuts[p] : cuts[p + 1]]) for p in used], pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        lists = [_unpack(d) for d in table.column("data").to_pylist()]
        tokens = np.concatenate(lists) >> np.uint64(number_bits)
        ordered = np.sort(tokens)
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        counts = []
        for values in lists:
            own = values >> np.uint64(number_bits)
            at = np.minimum(np.searchsorted(repeated, own), max(0, len(repeated) - 1))
            shared = repeated[at] == own if len(repeated) else np.zeros(len(own), bool)
            number = np.bincount((values[shared] & np.uint64(_BLOCK_TEXTS - 1)).astype(np.int64), minlength=_BLOCK_TEXTS)
            counts.append(pa.compress(number.astype(np.uint32).tobytes(), "zstd", asbytes=True))
        return pa.table({"block": table.column("block"), "keys": table.column("keys"), "counts": pa.array(counts, pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(_BLOCK_TEXTS, np.int64)
        for data in table.column("counts").to_pylist():
            total += np.frombuffer(pa.decompress(data, 4 * _BLOCK_TEXTS, "zstd", asbytes=True), np.uint32)
        keys = np.frombuffer(next(k for k in table.column("keys").to_pylist() if k is not None), np.int64)
        return pa.table({"key": pa.array(keys), "shared": pa.array(total[: len(keys)])})

    lists = documents.where("doc_id is not null").select("text").mapInArrow(split, "part int, block long, keys binary, data binary")
    counts = lists.groupBy("part").applyInArrow(count, "block long, keys binary, counts binary")
    shared = counts.groupBy("block").applyInArrow(add, "key long, shared long").groupBy("key").agg(F.sum("shared").alias("shared"))
    # Only the rows of these texts are shuffled with their first shingles.
    sizes = prints.select("text_key", "n_shingles").distinct()
    enough = stored(sizes.join(shared, F.col("text_key") == F.col("key")).where(
        100 * F.col("shared") >= orders.percent * F.col("n_shingles")).select("text_key"), "shared_keys")
    likely = possibly_in(enough.withColumnRenamed("text_key", "doc_id"))
    return prints.where(likely(F.coalesce("text_key", F.lit(0)))).join(enough, "text_key", "left_semi").select(*prints.columns)


def _candidates(prints: DataFrame) -> DataFrame:
    """Texts that may link, by groups closed under sharing a first token: node, component."""
    tokens = prints.select(F.col("text_key").alias("node"), F.explode("first").alias("token"))
    least = tokens.groupBy("token").agg(F.min("node").alias("least"))
    return connected_components(tokens.join(least, "token").where("node > least").select("node", "least"), "node", "least")


def _links(documents: DataFrame, groups: DataFrame, orders: TokenOrders) -> DataFrame:
    """Compare the texts of each group (component, part): links a, b between text keys.

    ``groups`` names texts by ``doc_id`` and ``text_key``, on the ``left`` or
    ``right`` side of the comparison or on both.
    """

    def compare(table: pa.Table) -> pa.Table:
        rows, sides = {}, {}
        for packed, size, key, left, right in zip(*(table.column(c).to_pylist() for c in ("packed", "size", "text_key", "left", "right")), strict=True):
            if key not in rows:
                rows[key] = pa.decompress(packed, size, "zstd", asbytes=True)
            old = sides.get(key, (False, False))
            sides[key] = (old[0] or left, old[1] or right)
        keys = list(rows)
        links = []
        if len(keys) > 1:
            sets, firsts = zip(*(orders.tokens(rows[k]) for k in keys), strict=True)
            left, right = np.array([sides[k] for k in keys]).T
            links = similar_pairs(sets, firsts, left, right, orders.percent)
        return pa.table({c: pa.array([keys[link[n]] for link in links], pa.int64()) for n, c in enumerate("ab")})

    wanted = _id_filter(groups)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            cells = batch.column("doc_id").to_numpy() % _FILTER_BITS
            batch = batch.filter(pa.array((wanted[cells >> 3] >> (cells & 7)) & 1 == 1))
            rows = {}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _texts(batch), strict=True):
                name = doc_id, _fingerprint(text or b"")
                if name not in sent:
                    sent.add(name)
                    rows[name] = text or b""
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([n[0] for n in rows], pa.int64()), "text_key": pa.array([n[1] for n in rows], pa.int64()),
                "size": pa.array(map(len, rows.values()), pa.int64()),
                "packed": pa.array([pa.compress(text, "zstd", asbytes=True) for text in rows.values()], pa.binary())})

    # Texts cross the network twice, so they travel packed.  A repeated doc_id may stand for several texts.
    texts = documents.where("doc_id is not null").mapInArrow(pack, "doc_id long, text_key long, size long, packed binary")
    rows = texts.join(groups, ["doc_id", "text_key"]).select("component", "part", "packed", "size", "text_key", "left", "right")
    return rows.groupBy("component", "part").applyInArrow(compare, "a long, b long")


def _verified(documents: DataFrame, prints: DataFrame, orders: TokenOrders, chunk_shingles: int) -> DataFrame:
    """Links between different texts, enough to connect all that similar pairs connect.

    A group of candidates is split into chunks of bounded size.  Each chunk
    is compared with itself and with the first one.  Where a group had
    several chunks, the texts outside its largest component so far are then
    compared with all chunks; pairs inside that component need no comparison.
    """
    prints = stored(_mostly_shared(documents, prints, orders), "shared")
    found = prints.join(_candidates(prints), F.col("text_key") == F.col("node")).groupBy("component", "text_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")
    )
    found = stored(found, "candidates")
    sizes = found.groupBy("component").agg(F.ceil(F.sum("n") / chunk_shingles).cast("int").alias("chunks"))
    found = found.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("text_key"), "chunks").cast("int"))
    yes, no = F.lit(True), F.lit(False)
    names = ["component", "part", "doc_id", "text_key"]
    first = found.where("part = 0 and chunks > 1").withColumn("part", F.explode(F.expr("sequence(1, chunks - 1)")))
    links = stored(_links(documents, found.select(*names, yes.alias("left"), yes.alias("right")).union(
        first.select(*names, yes, no)), orders), "links")
    large = found.where("chunks > 1")
    if large.isEmpty():
        return links
    labels = connected_components(links).withColumnRenamed("component", "label")
    large = large.join(labels, F.col("text_key") == F.col("node"), "left").withColumn("label", F.coalesce("label", "text_key"))
    top = large.groupBy("component", "label").count().groupBy("component").agg(F.max_by("label", F.struct("count", "label")).alias("top"))
    rest = large.join(top, "component").where("label != top")
    # One part per chunk of the rest and chunk of the whole group.
    pairs = rest.withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)"))).select(
        "component", (F.col("part") * F.col("chunks") + F.col("other")).alias("part"), "doc_id", "text_key", yes.alias("left"), no.alias("right"))
    used = pairs.select("component", "part").distinct()
    others = large.withColumn("own", F.explode(F.expr("sequence(0, chunks - 1)"))).select(
        "component", (F.col("own") * F.col("chunks") + F.col("part")).alias("part"), "doc_id", "text_key", no.alias("left"), yes.alias("right"))
    more = _links(documents, pairs.union(others.join(used, ["component", "part"], "left_semi")), orders)
    return links.union(stored(more, "links"))


def similar_groups(
    documents: DataFrame, shingle_words: int = 4, percent: int = 85, chunk_shingles: int = CHUNK_SHINGLES
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Needs ``doc_id`` and ``text``; returns doc_id, n_shingles (distinct runs
    of ``shingle_words`` words, a shorter text being one run) and
    component_id, the smallest doc_id reachable over links.  One row comes
    back per input row.  A text that is null or has no words has 0 shingles
    and is its own component.  A row without a doc_id links with nothing and
    has no component; rows that repeat a doc_id keep their own texts.
    Shingles and texts are told apart by 64-bit hashes.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    orders = TokenOrders(word_levels(documents), shingle_words, percent)

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, firsts = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _texts(batch), strict=True):
                tokens, first = orders.tokens(text or b"")
                linked = len(tokens) and doc_id is not None
                keys.append(_fingerprint(text) if linked else None)
                sizes.append(len(tokens))
                firsts.append(tokens[first[0]].view(np.int64) if linked else np.empty(0, np.int64))
            offsets = np.r_[0, np.cumsum([len(f) for f in firsts])].astype(np.int32)
            first = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *firsts])))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text_key": pa.array(keys, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()), "first": first})

    prints = stored(documents.mapInArrow(fingerprints, "doc_id long, text_key long, n_shingles long, first array<long>"), "fingerprints")
    labels = connected_components(_verified(documents, prints, orders, chunk_shingles))
    rows = join_spread(prints.select("doc_id", "n_shingles", "text_key"), labels.withColumnRenamed("node", "text_key"), "text_key").select(
        "doc_id", "n_shingles", F.coalesce("component", "text_key").alias("label"))
    rows = stored(rows, "labelled")
    least = rows.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
    return join_spread(rows, least, "label").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
