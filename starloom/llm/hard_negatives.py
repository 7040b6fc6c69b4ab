"""Hard negatives: rows of another label that score nearly as well as an anchor's positives.

Every anchor is scored against all rows, in blocks of anchors and rows.  A
block keeps its rows by column.  An anchor reads the columns in descending
order of its own components, so that the first ones decide most of a score.
The least and greatest values of the columns still to come bound what each
row can reach, and rows that can't get into any result leave the scan before
their scores are complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import stored

#: Rows and anchors in a block.
BLOCK_ROWS = 1 << 13
BLOCK_ANCHORS = 1 << 10
#: Columns read between two prunings.
_STEP = 8
#: Scaled components must be smaller, so that no score overflows.
_LARGEST = 1 << 26


class Block:
    """Rows of one vector length, held by column."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels = ids, labels
        self._columns = np.ascontiguousarray(vectors.T).astype(np.int64)
        self._least, self._greatest = self._columns.min(axis=1), self._columns.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, possible: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the candidates that stay possible.

        ``candidates`` is a bitmap of the rows.  ``possible`` gets the lowest
        and the highest score that each row can still reach and says which of
        them to keep.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self._least, anchor * self._greatest], axis=0)[:, order]
        lowest, highest = ends.sum(axis=1, keepdims=True) - np.cumsum(ends, axis=1)
        rows = np.flatnonzero(candidates)
        scores = np.zeros(len(rows), np.int64)
        for start in range(0, len(order), _STEP):
            dims = order[start : start + _STEP]
            scores += anchor[dims] @ self._columns[np.ix_(dims, rows)]
            last = start + len(dims) - 1
            keep = possible(scores + lowest[last], scores + highest[last])
            rows, scores = rows[keep], scores[keep]
        return rows, scores

    def best(self, rows: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Places of the ``count`` highest scores, equal ones by id."""
        return np.lexsort((self.ids[rows], -scores))[:count]


def _reach(scores: np.ndarray, count: int) -> int | None:
    """The ``count``-th highest score, if there are as many."""
    return int(np.partition(scores, len(scores) - count)[len(scores) - count]) if len(scores) >= count else None


def _best_possible(count: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    def possible(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        reach = _reach(lowest, count)
        return np.ones(len(lowest), bool) if reach is None else highest >= reach

    return possible


def _within_windows(windows: set[tuple[int, int]], count: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Rows that may be among the ``count`` best within some of the score windows."""

    def possible(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(lowest), bool)
        for low, high in windows:
            reach = _reach(lowest[(lowest >= low) & (highest <= high)], count)
            keep |= (highest >= (low if reach is None else reach)) & (lowest <= high)
        return keep

    return possible


def _blocks(table: pa.Table) -> dict[int, Block]:
    """The rows by vector length."""
    vectors = table.column("vector").combine_chunks()
    lengths, ids, labels = np.diff(vectors.offsets.to_numpy()), table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    values = vectors.flatten().to_numpy()
    out = {}
    for length in np.unique(lengths):
        own = lengths == length
        out[int(length)] = Block(ids[own], labels[own], values[np.repeat(own, lengths)].reshape(-1, length))
    return out


def _against_all(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], judge: Callable, schema: str) -> DataFrame:
    """``judge`` every anchor against every block of rows.

    Anchors are copied once per block of rows and rows once per block of
    anchors; the number of copies of the rows stays small, as anchors are few.
    """
    n_anchors, n_rows = (-(-size // block) or 1 for size, block in zip(sizes, (BLOCK_ANCHORS, BLOCK_ROWS)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("anchor_block", "row_block")

    def block(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        blocks = _blocks(rows) if len(rows) else {}
        found = []
        for anchor in anchors.to_pylist():
            if len(anchor["vector"]) in blocks:
                found += judge(anchor, np.array(anchor["vector"], np.int64), blocks[len(anchor["vector"])])
        names = [column.split()[0] for column in schema.split(", ")]
        return pa.table([pa.array(column, pa.int64()) for column in (zip(*found) if found else [()] * len(names))], names)

    return dealt(anchors, "anchor_block", n_anchors, "row_block", n_rows).cogroup(
        dealt(rows, "row_block", n_rows, "anchor_block", n_anchors)).applyInArrow(block, schema)


def _first(df: DataFrame, keys: list[str], order: list[Column], count: int, name: str) -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col(name) <= count)


def mine(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95, scale: int = 256
) -> DataFrame:
    """The first negatives below each positive of every anchor.

    Needs ``vec_id``, ``embedding`` (numbers) and ``label`` (a whole number);
    ``anchor`` is a condition on these columns.  Components are multiplied by
    ``scale`` and rounded down, and a score is the inner product of two such
    vectors.  An anchor's positives are the rows of its label with the
    highest scores.  Negatives have another label and a score of
    ``least_percent`` to ``most_percent`` of the positive's.  Equal scores
    are ordered by vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Rows with a null in a needed column,
    or with a null, non-finite or huge component (2**26 or more once scaled)
    take no part; nor do empty vectors.  Vectors of different lengths are
    never compared.  Of rows that repeat a vec_id the smallest counts.
    Anchors without positives and positives without negatives have no row.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < _LARGEST))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), scaled.cast("array<int>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    sizes = tuple(rows.agg(F.count_if("is_anchor"), F.count("*")).first())
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def find_positives(anchor: dict, vector: np.ndarray, block: Block) -> Iterator[tuple]:
        found, scores = block.scan(vector, (block.labels == anchor["label"]) & (block.ids != anchor["vec_id"]), _best_possible(positives))
        for k in block.best(found, scores, positives):
            yield anchor["vec_id"], int(block.ids[found[k]]), int(scores[k])

    def find_negatives(anchor: dict, vector: np.ndarray, block: Block) -> Iterator[tuple]:
        windows = {p["positive_id"]: (-(-least_percent * p["positive_score"] // 100), most_percent * p["positive_score"] // 100) for p in anchor["positives"]}
        found, scores = block.scan(vector, block.labels != anchor["label"], _within_windows(set(windows.values()), negatives))
        for p in anchor["positives"]:
            low, high = windows[p["positive_id"]]
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            for k in inside[block.best(found[inside], scores[inside], negatives)]:
                yield anchor["vec_id"], p["positive_id"], int(block.ids[found[k]]), p["positive_score"], int(scores[k])

    near = _against_all(anchors, rows, sizes, find_positives, "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], [F.col("positive_score").desc(), F.col("positive_id")], positives, "place")
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = _against_all(
        stored(anchors.join(lists, "vec_id"), "positives"), rows, sizes, find_negatives,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(hard, ["anchor_id", "positive_id"], [F.col("negative_score").desc(), F.col("negative_id")], negatives, "rank").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
