"""Near-duplicate embeddings by an exact, tiled comparison along principal axes.

Unit vectors are turned so that the directions of largest variance come
first.  Cuts along the leading axes form cells, and a vector is compared only
with cells that a similar one can lie in.  There the leading dimensions are
multiplied first; what the rest can add is at most the product of the
remaining norms, so nearly all pairs end there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.storage import stored
from starloom.llm.sums import sum_over_tasks

#: Bytes of the vectors in a tile, about.  Larger tiles are sent to fewer others but take more memory.
TILE_BYTES = 1 << 23
#: Vectors that place the cuts, at most, and how many each cell has of them at least.
CUT_SAMPLE, CUT_LEAST = 100_000, 16
#: Dimensions that each step of a comparison adds.
STEP = 16
_ROWS_AT_ONCE = 256
#: Rounding in a turned product; pairs closer to the threshold are computed from the given vectors.
_DOUBT = 1e-9
_LINKS = "key long, other long, links long"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(-1, width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def linked(left: np.ndarray, right: np.ndarray, threshold: float, turn: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``left`` with any: the rows of ``right`` whose cosine is ``threshold`` or more."""
    left, right = _unit(left), _unit(right)
    a, b = left @ turn, right @ turn
    width = a.shape[1]

    def with_rest(x: np.ndarray, upto: int) -> np.ndarray:
        return np.c_[x[:, :upto], np.sqrt(np.maximum(0, 1 - (x[:, :upto] ** 2).sum(axis=1)))]

    first = min(STEP, width)
    bound_b = with_rest(b, first).T
    for start in range(0, len(a), _ROWS_AT_ONCE):
        rows = a[start : start + _ROWS_AT_ONCE]
        i, j = np.nonzero(with_rest(rows, first) @ bound_b >= threshold - _DOUBT)
        if len(i) > 0.02 * len(rows) * len(b):
            cosines = (rows @ b.T)[i, j]
        else:
            cosines, done = np.einsum("nd,nd->n", rows[i, :first], b[j, :first]), first
            while done < width:
                upto = min(done + STEP, width)
                cosines = cosines + np.einsum("nd,nd->n", rows[i, done:upto], b[j, done:upto])
                rest = np.linalg.norm(rows[:, upto:], axis=1)[i] * np.linalg.norm(b[:, upto:], axis=1)[j]
                keep = cosines + rest >= threshold - _DOUBT
                i, j, cosines, done = i[keep], j[keep], cosines[keep], upto
        near = np.flatnonzero(np.abs(cosines - threshold) <= _DOUBT)
        cosines[near] = np.einsum("nd,nd->n", left[start + i[near]], right[j[near]])
        i, j = i[cosines >= threshold], j[cosines >= threshold]
        cuts = np.searchsorted(i, np.arange(len(rows) + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            yield start + int(k), j[cuts[k] : cuts[k + 1]]


def _leading(turned: np.ndarray) -> np.ndarray:
    """The first turned dimensions and the norm of the rest; no further apart than the whole vectors."""
    return np.c_[turned[:, :STEP], np.linalg.norm(turned[:, STEP:], axis=1)]


class Cells:
    """Space cut in two again and again, at the median of the axis that varies most."""

    def __init__(self, sample: np.ndarray, cells: int) -> None:
        self.cuts: list[tuple[int, int, float]] = []
        held = [sample]
        while len(held) < cells:
            cell = max(range(len(held)), key=lambda k: len(held[k]))
            points = held[cell]
            if len(points) < 2 * CUT_LEAST:
                break
            axis = int(np.argmax(points.var(axis=0)))
            cut = float(np.median(points[:, axis]))
            above = points[:, axis] > cut
            if not above.any():
                break
            self.cuts.append((cell, axis, cut))
            held[cell] = points[~above]
            held.append(points[above])

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of every point."""
        own = np.zeros(len(points), np.int32)
        for new, (cell, axis, cut) in enumerate(self.cuts, 1):
            own[(own == cell) & (points[:, axis] > cut)] = new
        return own


def reached(points: np.ndarray, own: int, low: np.ndarray, high: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point of cell ``own`` and a cell that holds something within ``reach`` of it, perhaps.

    ``low`` and ``high`` are the least and largest coordinates in every cell.
    """
    apart = np.maximum(0, np.maximum(low - high[own], low[own] - high))
    near = np.flatnonzero((apart**2).sum(axis=1) <= reach**2)
    away = np.zeros((len(points), len(near)))
    for k, x in enumerate(points.T):
        away += np.maximum(0, np.maximum(low[near, k] - x[:, None], x[:, None] - high[near, k])) ** 2
    i, j = np.nonzero(away <= reach**2)
    return i, near[j]


def _links(distinct: DataFrame, width: int, threshold: float, tile_bytes: int) -> DataFrame:
    """Links among distinct vectors of one length: key, other (an edge that connects groups) or the number of links."""

    def spread(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((width, width))
        for batch in batches:
            unit = _unit(_matrix(batch.column("data"), width))
            total += unit.T @ unit
        return total.ravel()

    products = sum_over_tasks(distinct.select("data"), spread, width * width, np.float64)
    turn = np.linalg.eigh(products.reshape(width, width))[1][:, ::-1]
    axes = min(STEP, width) + 1

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _leading(_unit(_matrix(batch.column("data"), width)) @ turn)
            yield pa.RecordBatch.from_pydict({"lead": pa.array(list(points), pa.list_(pa.float64()))})

    count, tile_rows = distinct.count(), max(1, tile_bytes // (8 * width))
    sample = np.empty((0, axes))
    if count > tile_rows:
        # Keys are hashes, so the lowest ones are a sample that every run repeats.
        lowest = distinct.where(F.col("key") <= int(-(2**63) + min(1.0, CUT_SAMPLE / count) * (2**64 - 2**12)))
        sample = np.array(lowest.select("data").mapInArrow(lead, "lead array<double>").toArrow().column("lead").to_pylist()).reshape(-1, axes)
    cells = Cells(sample, -(-count // tile_rows))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _leading(_unit(_matrix(batch.column("data"), width)) @ turn)
            columns = [*(batch.column(c) for c in ("key", "data", "copies")), pa.array(cells.of(points)), *(pa.array(x) for x in points.T)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "data", "copies", "cell", *(f"x{k}" for k in range(axes))])

    points = [f"x{k}" for k in range(axes)]
    placed = stored(distinct.mapInArrow(place, "key long, data binary, copies long, cell int, " + ", ".join(f"{x} double" for x in points)), "placed")
    boxes = placed.groupBy("cell").agg(F.count("*"), *(F.min(x) for x in points), *(F.max(x).alias(f"to_{x}") for x in points)).orderBy("cell").collect()
    numbers, sizes = np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes])
    low, high = np.array([b[2 : 2 + axes] for b in boxes]), np.array([b[2 + axes :] for b in boxes])
    # A cell too full for one tile is dealt to several by key.
    parts = -(-sizes // tile_rows)
    first = np.cumsum(parts) - parts
    reach = np.sqrt(2 - 2 * threshold) + _DOUBT

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.searchsorted(numbers, batch.column("cell").to_numpy())
            coordinates = np.column_stack([batch.column(x).to_numpy() for x in points])
            tile = first[own] + batch.column("key").to_numpy() % parts[own]
            for cell in np.unique(own):
                rows = np.flatnonzero(own == cell)
                for some in np.array_split(rows, len(rows) // 1024 + 1):
                    i, other = reached(coordinates[some], cell, low, high, reach)
                    times = parts[other]
                    take = np.repeat(some[i], times)
                    theirs = np.arange(len(take)) - np.repeat(np.cumsum(times) - times - first[other], times)
                    for start in range(0, len(take), 1 << 14):
                        now = slice(start, start + (1 << 14))
                        a, b, sent = tile[take[now]], theirs[now], batch.take(pa.array(take[now]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(a, b), pa.int32()), pa.array(np.maximum(a, b), pa.int32()), pa.array(a <= b), *(sent.column(c) for c in ("key", "data", "copies"))],
                            ["a", "b", "left", "key", "data", "copies"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        same = key[0].as_py() == key[1].as_py()
        side = table.column("left").to_numpy()
        data, keys, copies = _matrix(table.column("data"), width), table.column("key").to_numpy(), table.column("copies").to_numpy()
        left = np.flatnonzero(side)
        right = left if same else np.flatnonzero(~side)
        links, label, edges = np.zeros(len(keys), np.int64), np.arange(len(keys)), []
        if len(left) and len(right):
            for i, found in linked(data[left], data[right], threshold, turn):
                i, found = left[i], right[found]
                found = found[found != i]
                links[i] += copies[found].sum()
                if not same:
                    links[found] += copies[i]
                # An edge to one member of each part that this row joins keeps the graph connected.
                parts, at = np.unique(label[found], return_index=True)
                new = parts != label[i]
                edges += [(keys[i], keys[k], 0) for k in found[at[new]]]
                if new.any():
                    label[np.isin(label, parts)] = label[i]
        rows = edges + [(keys[i], None, links[i]) for i in np.flatnonzero(links)]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("key", "other", "links"), columns, strict=True)})

    return placed.mapInArrow(deal, "a int, b int, `left` boolean, key long, data binary, copies long").groupBy("a", "b").applyInArrow(compare, _LINKS)


def near_duplicates(embeddings: DataFrame, threshold: float = 0.95, tile_bytes: int = TILE_BYTES) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is ``threshold`` or more.

    Needs ``vec_id`` and ``embedding``.  Returns one row per input row:
    vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id reachable over links, itself included) and kept (whether that is
    the row's own).  Vectors that are null or zero, or hold null, NaN or
    infinite components link with nothing; others only with vectors of their
    own length.  Each length is compared by itself, so a table should hold
    few.  Equal vectors are compared once.  An empty table gives none.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, values).alias("v"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [None if v is None else np.array(v, np.float64).tobytes() for v in batch.column("v").to_pylist()]
            keys = [None if d is None else int.from_bytes(hashlib.blake2b(d, digest_size=8).digest(), "little", signed=True) for d in data]
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "key": pa.array(keys, pa.int64()), "data": pa.array(data, pa.binary())})

    rows = stored(rows.mapInArrow(pack, "vec_id long, key long, data binary"), "vectors")
    distinct = stored(rows.where("key is not null").groupBy("key").agg(F.first("data").alias("data"), F.count("*").alias("copies")), "distinct")
    size = F.octet_length("data")
    found = distinct.where(F.lit(False)).select("key", F.col("key").alias("other"), F.col("copies").alias("links"))
    for length in distinct.groupBy(size.alias("bytes")).count().where("count > 1").orderBy("bytes").collect():
        found = found.unionByName(_links(distinct.where(size == length["bytes"]), length["bytes"] // 8, threshold, tile_bytes))
    found = stored(found, "links")
    labels = connected_components(found.where("other is not null"), "key", "other").withColumnRenamed("node", "key")
    totals = found.groupBy("key").agg(F.sum("links").alias("links"))
    classes = distinct.select("key", "copies").join(totals, "key", "left").join(labels, "key", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("label"))
    members = rows.select("vec_id", "key").join(classes, "key", "left")
    least = members.where("label is not null").groupBy("label").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return members.join(least, "label", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
