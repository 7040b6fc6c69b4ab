"""Data-quality checks.

Each check returns a DataFrame of the offending or profiled rows; none raises
or blocks a load.  Counting checks are plain aggregations with partial
(map-side) aggregation, so a key holding a large share of the rows never
reaches a single task whole.  Only :func:`repeated_rows`, whose keys are whole
rows, brings equal rows together first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleanse import fold
from starloom.operators.modeling import keep_keys, spread


def key_counts(df: DataFrame, keys: Sequence[Column | str], name: str = "n") -> DataFrame:
    """Rows per key; NULL keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_or_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, plus the NULL key whenever it occurs."""
    counts = key_counts(df, [key])
    return counts.where((F.col("n") > 1) | F.col(key).isNull())


def rows_for_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Every row whose (non-NULL) key occurs more than once, repeats kept."""
    suspects = key_counts(df.where(F.col(key).isNotNull()), [key]).where(F.col("n") > 1).select(key)
    return keep_keys(df, suspects, key)


def leading_spaces(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text starts with a space (trailing spaces alone do not count)."""
    return df.where(F.startswith(F.col(col), F.lit(" ")) & (F.rtrim(F.col(col)) != F.trim(F.col(col))))


def null_or_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is NULL or below zero."""
    return df.where(F.col(col).isNull() | (F.col(col) < 0))


def value_domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values compared through :func:`fold`, each with its row count.

    The smallest raw value of each group stands for it; NULLs form one group.
    """
    return (
        df.groupBy(fold(col).alias("_k"))
        .agg(F.min(col).alias(col), F.count(F.lit(1)).alias("n"))
        .select(col, "n")
    )


def inverted_ranges(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose end precedes their start."""
    return df.where(F.col(end) < F.col(start))


def invalid_int_dates(df: DataFrame, col: str) -> DataFrame:
    """yyyymmdd integers that are <= 0 or not 8 characters long, 0 shown as NULL."""
    c = F.col(col)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8)
    return df.where(c.isNotNull() & bad).select(F.nullif(c, F.lit(0)).alias(col))


def out_of_order(df: DataFrame, first: str, *later: str) -> DataFrame:
    """Rows where ``first`` comes after any of the ``later`` dates."""
    cond = None
    for c in later:
        cur = F.col(first) > F.col(c)
        cond = cur if cond is None else (cond | cur)
    return df.where(cond)


def inconsistent_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples that are NULL, <= 0 or do not multiply out.

    Sorted ascending by the three columns, NULLs first.
    """
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    bad = (
        a.isNull() | q.isNull() | p.isNull()
        | (a <= 0) | (q <= 0) | (p <= 0)
        | (a != q * p)
    )
    return (
        df.where(bad).select(amount, qty, price).distinct()
        .orderBy(a.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first())
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, with their counts."""
    return key_counts(df, [key]).where(F.col("n") > 1)


def repeated_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct rows stored more than once (NULLs equal), with their copies."""
    return key_counts(spread(df, df.columns), df.columns, name).where(F.col(name) > 1)


def duplicate_folded(df: DataFrame, col: str) -> DataFrame:
    """Values (compared through :func:`fold`) occurring more than once.

    The smallest raw value of each group stands for it.
    """
    return (
        df.groupBy(fold(col).alias("_k"))
        .agg(F.min(col).alias(col), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(col, "n")
    )


def unmatched_keys(df: DataFrame, col: str, reference: DataFrame, ref_col: str) -> DataFrame:
    """Rows of ``df`` whose key (through :func:`fold`) matches no reference key."""
    ref = reference.select(fold(ref_col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    probe = df.withColumn("_probe", fold(col))
    return probe.join(ref, probe["_probe"] == ref["_ref"], "left_anti").drop("_probe")


def stray_spaces(df: DataFrame, table: str) -> DataFrame:
    """Every text value that starts or ends with white space, with its column and rows.

    White space means spaces, tabs, line breaks and no-break spaces.
    """
    space = r"[\x20\x09-\x0D\xA0]"
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts))
    stray = F.filter(values, lambda v: v["value"].rlike(rf"^{space}|{space}\z"))
    return df.select(F.inline(stray)).groupBy(F.lit(table).alias("table_name"), "column_name", "value").agg(F.count(F.lit(1)).alias("rows")).select(
        "*", F.col("value").rlike(f"^{space}").alias("leading"), F.col("value").rlike(rf"{space}\z").alias("trailing")
    )
