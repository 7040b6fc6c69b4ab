"""Sums of large numeric arrays over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLICES = 16
_SCHEMA = "slice int, task long, total binary"


def sum_over_tasks(
    df: DataFrame, task_total: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int, dtype: type = np.int64,
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Add up one array of ``length`` numbers per task.

    ``task_total`` turns a task's batches into its array.  The arrays meet in
    a tree, 64 at a time, so that only the final sum reaches the driver,
    where ``finish`` may turn its numbers into smaller ones.
    """
    size = -(-length // _SLICES)

    def row(part: int, task: int, total: np.ndarray) -> dict[str, pa.Array]:
        data = pa.compress(total.astype(dtype).tobytes(), "zstd", asbytes=True)
        return {"slice": pa.array([part], pa.int32()), "task": pa.array([task], pa.int64()), "total": pa.array([data], pa.binary())}

    def unpack(data: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(data, size * np.dtype(dtype).itemsize, "zstd", asbytes=True), dtype=dtype)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * _SLICES, dtype=dtype)
        total[:length] = task_total(batches)
        for part in range(_SLICES):
            yield pa.RecordBatch.from_pydict(row(part, TaskContext.get().partitionId(), total[part * size : (part + 1) * size]))

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(size, dtype=dtype)
        for data in table.column("total").to_pylist():
            total += unpack(data)
        return pa.table(row(key[0].as_py(), key[1].as_py(), total))

    rows = df.mapInArrow(totals, _SCHEMA)
    for _ in range(3):
        rows = rows.withColumn("task", F.expr("task div 64")).groupBy("slice", "task").applyInArrow(add, _SCHEMA)
    slices = {r["slice"]: finish(unpack(r["total"])) for r in rows.collect()}
    none = finish(np.zeros(size, dtype=dtype))
    return np.concatenate([slices.get(part, none) for part in range(_SLICES)])[:length]
