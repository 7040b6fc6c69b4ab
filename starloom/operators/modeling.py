"""Dimensional-modelling operators: newest row per key, validity ranges,
gap-free surrogate keys and skew-aware lookups.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import checkpoint_dir

# Windows partitioned by a key run one key per task; they are used only when
# the largest key group is measured to hold at most this many rows.
WINDOW_GROUP_ROWS = 2_000_000

# Rows that :func:`spread` gives a task, on average.
TASK_ROWS = 500_000

# Folders written inside the innermost ``temporary_tables`` block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def _sortable(df: DataFrame, name: str) -> Column:
    """A number that orders like the column (dates, timestamps, numbers)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.NumericType):
        return c
    raise TypeError(f"cannot order newest-first on column {name} of type {dtype}")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest: str,
    tiebreak: Sequence[str] = (),
    drop_null_keys: bool = True,
) -> DataFrame:
    """Keep the whole newest row per key.

    Rows are ordered by ``newest`` descending with NULLs last, then by the
    ``tiebreak`` columns ascending with NULLs last; the first row of each key
    is kept unchanged.  Rows with a NULL key are dropped when
    ``drop_null_keys``.

    This is an aggregation (``min_by`` over the row), not a window: the
    partial aggregate reduces every key to one row per task before the
    shuffle, so a key holding a large share of the rows never lands whole on
    one task.
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    parts: list[Column] = [F.col(newest).isNull(), -_sortable(df, newest)]
    for c in tiebreak:
        parts += [F.col(c).isNull(), F.col(c)]
    order = F.struct(*[p.alias(f"o{i}") for i, p in enumerate(parts)])
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*keys).agg(F.min_by(row, order).alias("_row")).select("_row.*")


def end_before(next_start: Column) -> Column:
    """End date of a version: one day before the next version's start date.

    A NULL next start (the last version) leaves the version open (NULL).
    """
    return F.date_sub(next_start.cast("date"), 1)


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Keep the open versions (NULL end)."""
    return df.where(F.col(end).isNull())


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows 1..N without gaps in the global ``order``.

    A global ``row_number()`` window would run on a single task.  Instead the
    rows are range-partitioned and sorted on ``order``, each row is tagged with
    its partition and its position in it, and the result is written once as
    Parquet under the session's checkpoint folder (shared storage) and read
    back, which pins the sampled range bounds and cuts the lineage.  The
    per-partition counts (one number per partition, so bounded by the
    partition count) then give every partition its offset, a constant of the
    plan.
    ``order`` should be total (end with a unique column) for a stable result;
    fully identical rows may swap numbers, which changes no content.
    """
    cols = df.columns
    tagged = df.orderBy(*order).select(
        *cols,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    pinned = materialize(tagged)
    # One count per partition: bounded by the partition count, not the data.
    counts = sorted(
        (r[0], r[1]) for r in pinned.groupBy("_part").agg(F.count(F.lit(1))).collect()
    )
    offsets, running = [0] * (counts[-1][0] + 1 if counts else 1), 0
    for part, n in counts:
        offsets[part] = running
        running += n
    offset = F.get(F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>"), F.col("_part"))
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return pinned.select((offset + position + F.lit(1)).cast("long").alias(name), *cols)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing, and sampled or random values stay fixed) with a single
    compressed write.  Spark also knows the size of the stored table, so joins
    broadcast it only while it is small.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "starloom", uuid.uuid4().hex)
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`materialize` writes inside the block when the block ends."""
    written: list[str] = []
    outer = _written.set(written)
    try:
        yield
    finally:
        _written.reset(outer)
        for path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def spread(df: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """Bring the rows of each key together, in parts of about ``TASK_ROWS`` rows.

    A grouping by these keys, or by more columns, then runs where the rows
    are.  It suits keys that are nearly as many as the rows: summing them
    before the shuffle saves nothing and takes memory for every row of a file
    split.  The number of parts follows the table, so what a task holds stays
    the same however large the table and however few shuffle partitions the
    session has.  ``df`` is counted first, which costs little for a stored table,
    unless ``rows`` says how many rows it has at most.
    """
    return df.repartition(max(1, -(-(df.count() if rows is None else rows) // TASK_ROWS)), *keys)


def largest_group(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows of the largest key group (a partially aggregated count)."""
    top = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return int(top or 0)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    max_group_rows: int = WINDOW_GROUP_ROWS,
) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same key in ``order``.

    The last row of each key gets NULL; NULL keys form one group and the
    order is ascending with NULLs last.  When every key group is measured to
    hold at most ``max_group_rows`` rows this is a ``lead`` window.  Otherwise
    the rows are numbered in (keys, order) with :func:`number_rows` and each
    row meets its successor through an equi-join on the unique row number, so
    a key holding a large share of the rows is spread over all tasks.
    """
    if largest_group(df, keys) <= max_group_rows:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
        return df.withColumn(name, F.lead(F.col(value)).over(w))
    cols = df.columns
    numbered = number_rows(df, [F.col(c).asc_nulls_last() for c in [*keys, *order]], "_rn")
    successor = numbered.select(
        (F.col("_rn") - 1).alias("_rn"),
        *[F.col(k).alias(f"_next_{k}") for k in keys],
        F.col(value).alias("_next_value"),
    )
    joined = numbered.join(successor, "_rn", "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_next_{k}"))
    return joined.select(*cols, F.when(same, F.col("_next_value")).alias(name))


def lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    extra: Column | None = None,
) -> DataFrame:
    """Left outer equi-join of ``left`` to ``right`` on computed keys.

    The two sides must have disjoint column names; the result holds all left
    columns, then all right columns.  Unmatched left rows survive with NULLs,
    NULL keys never match and several matching right rows multiply the left
    row.  ``extra`` is an additional join condition over the columns of both
    sides (for example a date range); a left row with no right row meeting
    both conditions still appears once, with NULLs.

    Neither side is run beforehand to be counted or sampled.  Spark broadcasts
    a right side that its files, or its measured shuffle, show to be below the
    session's threshold.  A larger one is joined by shuffle, where adaptive
    execution splits the partition of a hot key over several tasks.
    """
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"lookup sides share column names: {sorted(clash)}")
    match = F.col("_lk") == F.col("_rk")
    if extra is not None:
        match = match & extra
    joined = left.withColumn("_lk", left_key).join(right.withColumn("_rk", right_key), match, "left")
    return joined.select(*left.columns, *right.columns)


def keep_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in the one-column ``keys``.

    A left-semi join, planned as in :func:`lookup`.
    """
    return df.join(keys.select(F.col(keys.columns[0]).alias(on)), on, "left_semi")
