"""Profiles of sales files for any period, from a small summary per file.

A summary holds counts and mergeable sketches: of distinct customers and
products, and of the distribution of amounts.  A period is answered by merging
the summaries of its files; the files themselves are read once, when they
arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleanse import fold, month_start

# Distinct counts are off by about 0.8 percent, and quantiles by about 0.2 percent of all ranks.
DISTINCT_SIZE = 14
QUANTILE_SIZE = 2_000

QUANTILES = {"amount_p50": 0.5, "amount_p90": 0.9, "amount_p99": 0.99}


def file_summaries(lines: DataFrame, file_date: Column) -> DataFrame:
    """One summary per file of clean sales lines, with the month of ``file_date``; files without a date are left out."""
    return lines.withColumn("month", month_start(file_date)).where("month IS NOT NULL").groupBy("file_name", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("sls_cust_id", DISTINCT_SIZE).alias("customers"),
        F.hll_sketch_agg(fold("sls_prd_key"), DISTINCT_SIZE).alias("products"),
        F.kll_sketch_agg_bigint(F.col("sls_sales").cast("long"), QUANTILE_SIZE).alias("amounts"))


def _merged(groups) -> DataFrame:
    merged = groups.agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("products_estimate"), F.kll_merge_agg_bigint("amounts", QUANTILE_SIZE).alias("amounts"))
    some = F.kll_sketch_get_n_bigint("amounts") > 0
    quantiles = {name: F.when(some, F.kll_sketch_get_quantile_bigint("amounts", F.lit(q))).cast("int") for name, q in QUANTILES.items()}
    return merged.withColumns(quantiles).drop("amounts")


def profile_period(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row about the files of the months from ``first`` to ``last``; none if there are no files."""
    return _merged(summaries.where(F.col("month").between(first, last)).groupBy()).where("files > 0")


def trailing_profiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For every month with files, a profile of the ``months`` months that end with it."""
    ends = summaries.select(F.col("month").alias("last_month")).distinct()
    reach = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH"))).alias("last_month")
    return _merged(summaries.select("*", reach).join(ends, "last_month", "left_semi").groupBy("last_month"))
