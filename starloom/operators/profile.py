"""Column profiles: one aggregation pass per table, one output row per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative standard deviation of the distinct-count sketch.  1% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01


def _stack(table: str, row_aggs: DataFrame, columns: list[str], metrics: list[str]) -> DataFrame:
    """Turn one wide row of ``<metric>__<column>`` values into one row per column."""
    entries = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("rows"),
            *[F.col(f"{m}__{c}").cast("long").alias(m) for m in metrics],
        )
        for c in columns
    ]
    return row_aggs.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs and blank strings (empty or only spaces) of every column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"nulls__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(c) == F.lit("")).alias(f"blanks__{f.name}"))
        else:
            aggs.append(F.lit(0).alias(f"blanks__{f.name}"))
    wide = df.agg(*aggs)
    return _stack(table, wide, df.columns, ["nulls", "blanks"])


def distinct_profile(df: DataFrame, table: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and NULLs, and an approximate distinct count, of every column.

    The columns are stacked into (column, value-as-text) pairs and grouped by
    column, so each task keeps one HyperLogLog++ sketch per column and the
    shuffle carries one partial row per column and task.  Text forms of
    numbers and dates are distinct exactly when the values are.
    """
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns
    ]
    stacked = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    profiled = stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.approx_count_distinct("value", rsd).alias("distinct_estimate"),
    )
    # Every column gets a row, with zeros when the table is empty.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(F.broadcast(profiled), "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name",
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in ("rows", "nulls", "distinct_estimate")],
    )
