"""Incremental jobs that run on the given tables as they stand."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.star_increments import GrowingStar
from starloom.session import warehouse_root
from starloom.sources import landing as L
from starloom.sources.tables import read_table
from starloom.streaming.incremental import clean_customer_table, upsert_customers


def customer_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge delivered customer lines into the clean customers, newest record winning.

    The existing raw customers are merged first, then the accepted customer
    lines of the landing zone (first delivery of each file).
    """
    state = os.path.join(warehouse_root(spark), "starloom_customer_upsert", uuid.uuid4().hex, "state")
    upsert_customers(spark, state, read_table(spark, tables_dir, "crm_cust_info"))
    lines = read_table(spark, tables_dir, "landing_lines")
    delivered = L.typed_rows(L.classify_lines(lines), "crm_cust")
    upsert_customers(spark, state, delivered)
    return clean_customer_table(spark, state)


def incremental_star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact with keys that stay the same while files keep arriving.

    A first refresh catches up with all months but the newest, a second one
    takes the newest month's files.
    """
    star = GrowingStar(spark, os.path.join(warehouse_root(spark), "starloom_incremental_star", uuid.uuid4().hex))
    lines = read_table(spark, tables_dir, "landing_lines")
    newest = lines.agg(F.date_trunc("month", F.max("received_at")).cast("timestamp_ntz")).first()[0]
    star.refresh(lines.where(F.col("received_at") < F.lit(newest)))
    star.refresh(lines)
    return star.fact()
