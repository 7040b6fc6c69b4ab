"""Buying sessions from streamed order lines.

A session is a customer's longest run of order dates with at most 30 days
between neighbours.  A line counts however late it comes and may join two
sessions, so no session is ever closed.  The state is therefore what sessions
are made of: one row per customer, date and order.  Every micro-batch adds its
sums in a folder of its own, which a repeated batch replaces.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.modeling import spread
from starloom.plans.reports import total
from starloom.plans.silver import clean_sales
from starloom.sources.schemas import BRONZE

# Days without an order that still belong to a session.
GAP_DAYS = 30

SUMS = "customer_id long, order_date date, order_number string, lines long, amount long"


@dataclass
class SessionTables:
    """Storage folders of the session stream."""

    root: str

    @property
    def sums(self) -> str:
        return os.path.join(self.root, "order_sums")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


def order_sums(raw_lines: DataFrame) -> DataFrame:
    """Lines and amount per customer, order date and order; lines without customer or date don't count."""
    lines = clean_sales(raw_lines).where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
    return lines.groupBy(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"), F.col("sls_ord_num").alias("order_number")).agg(
        F.count(F.lit(1)).alias("lines"), total("sls_sales").alias("amount"))


def start_sessions(spark: SparkSession, lines_dir: str, tables: SessionTables, files_per_batch: int | None = None):
    """Take all new files of raw order lines in a folder; returns the StreamingQuery."""
    reader = spark.readStream.schema(BRONZE["crm_sales_details"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def add(batch: DataFrame, batch_id: int) -> None:
        order_sums(batch).write.mode("overwrite").parquet(os.path.join(tables.sums, f"batch={batch_id}"))

    return reader.parquet(lines_dir).writeStream.foreachBatch(add).option("checkpointLocation", tables.checkpoint).trigger(availableNow=True).start()


def sessions(sums: DataFrame, customers: DataFrame) -> DataFrame:
    """The sessions so far, for the customers whose ``cst_id`` is in ``customers``.

    An order counts in a session on its first date there, so the rows of an
    order are brought together first.  Those of a customer meet only as sums
    per date: a customer has few dates, however many orders.
    """
    rows = sums.count()
    by_order = Window.partitionBy("customer_id", "order_number").orderBy("order_date")
    orders = spread(sums, ["customer_id", "order_number"], rows).groupBy("customer_id", "order_number", "order_date").agg(
        F.sum("lines").alias("lines"), F.sum("amount").alias("amount")).withColumn("date_before", F.lag("order_date").over(by_order))
    daily = orders.groupBy("customer_id", "order_date", "date_before").agg(
        F.count("order_number").alias("orders"), F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    starts = F.coalesce(F.datediff("order_date", F.lag("order_date").over(by_date)) > GAP_DAYS, F.lit(True))
    first = F.last(F.when(F.col("starts"), F.col("order_date")), ignorenulls=True).over(by_date)
    new = F.col("date_before").isNull() | (F.col("date_before") < F.col("first_order_date"))
    found = spread(daily, ["customer_id"], rows).withColumn("starts", starts).withColumn("first_order_date", first).groupBy(
        "customer_id", "first_order_date").agg(
        F.max("order_date").alias("last_order_date"), F.sum(F.when(new, F.col("orders")).otherwise(0)).alias("orders"),
        F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    # An inner join with distinct ids: Spark would move a semi-join before the summing.
    return found.join(customers.select(F.col("cst_id").alias("customer_id")).distinct(), "customer_id")


def stored_sessions(spark: SparkSession, tables: SessionTables, customers: DataFrame) -> DataFrame:
    """The sessions of everything streamed so far."""
    return sessions(spark.read.schema(SUMS).parquet(tables.sums), customers)
