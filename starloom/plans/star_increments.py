"""A sales star that grows with the delivered files and never renumbers.

Every refresh takes the files that it hasn't seen, gives the next keys to new
customers and products, and adds the new order lines to the fact.  Lines whose
customer or product isn't known yet wait in a table of their own, and join the
fact with the refresh that brings the missing key.

Each refresh writes its rows into folders of its own number and, last of all,
the names of the files it took.  Readers only look at finished refreshes, so
one that stopped half-way is simply done again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleanse import fold, month_start, product_number
from starloom.operators.modeling import lookup, materialize, number_rows, temporary_tables
from starloom.plans.silver import clean_sales
from starloom.sources import landing as L
from starloom.sources.schemas import BRONZE

FACT = "file_name string, line_no int, sales_order_number string, customer_key long, product_key long, order_date date, sale_amt int"
#: Stored tables and their columns; the raw records carry the key of their dimension row.
SCHEMAS = {
    "files": "file_name string",
    "quarantine": "file_name string, line_no int, feed string, line string, reason string",
    "customer_keys": "customer_key long, cst_id long",
    "product_keys": "product_key long, product_number string",
    "customers": "customer_key long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE["crm_cust_info"]),
    "products": "product_key long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BRONZE["crm_prd_info"]),
    "fact": FACT,
    "waiting": f"{FACT}, customer_id long, product string",
}


@dataclass
class GrowingStar:
    """The star's tables under one folder."""

    spark: SparkSession
    root: str

    def _read(self, table: str, refreshes: Column) -> DataFrame:
        """The rows of a table that the chosen refreshes have written."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, table))
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(f"{SCHEMAS[table]}, refresh int").parquet(path.toString()).where(refreshes).drop("refresh")

    def _write(self, table: str, refresh: int, df: DataFrame) -> None:
        columns = [column.split()[0] for column in SCHEMAS[table].split(", ")]
        df.select(*columns).write.mode("overwrite").parquet(os.path.join(self.root, table, f"refresh={refresh}"))

    def last_refresh(self) -> int:
        """The number of the last finished refresh, 0 before the first."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "files", "refresh=*", "_SUCCESS"))
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found or []), default=0)

    def table(self, name: str) -> DataFrame:
        """A stored table as of the last finished refresh."""
        last = self.last_refresh()
        return self._read(name, F.col("refresh") == last if name == "waiting" else F.col("refresh") <= last)

    def fact(self) -> DataFrame:
        """All order lines; those still waiting have null keys."""
        return self.table("fact").unionByName(self.table("waiting").drop("customer_id", "product"))

    def _number(self, rows: DataFrame, known: DataFrame, key: str, value: str) -> DataFrame:
        """The next keys for values not known before, by the month in which they arrived, then by value."""
        last = known.agg(F.max(key)).first()[0] or 0
        new = rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.min("month").alias("month")).join(known, value, "left_anti")
        return number_rows(new, [F.col("month"), F.col(value)], "n").select((F.col("n") + last).alias(key), value)

    def refresh(self, lines: DataFrame) -> int:
        """Take all files of the landing lines that no earlier refresh took; returns the number of the last refresh.

        Keys follow the calendar month in which a file first arrived, so that
        one refresh over many months gives the same keys as one a month.
        Without new files nothing is written.
        """
        with temporary_tables(self.spark):
            return self._refresh(lines)

    def _refresh(self, lines: DataFrame) -> int:
        done = self.last_refresh()
        number, before = done + 1, F.col("refresh") <= done
        fresh = lines.where(F.col("feed").isin("crm_cust", "crm_prd", "crm_sales")).join(self._read("files", before), "file_name", "left_anti")
        files = materialize(fresh.select("file_name").distinct())
        if files.isEmpty():
            return done
        staged = L.classify_lines(fresh)
        month = month_start(F.col("received_at").cast("date"))

        for feed, name, value, natural in (
            ("crm_cust", "customer", "cst_id", F.col("cst_id")), ("crm_prd", "product", "product_number", fold(product_number("prd_key"))),
        ):
            rows = L.typed_rows(staged, feed, origin=("received_at",)).withColumn("month", month).withColumn(value, natural)
            known = self._read(f"{name}_keys", before)
            new = self._number(rows, known, f"{name}_key", value)
            self._write(f"{name}_keys", number, new)
            keys = self._read(f"{name}_keys", F.col("refresh") <= number)
            self._write(f"{name}s", number, rows.join(keys, value, "left"))

        sales = clean_sales(L.typed_rows(staged, "crm_sales", origin=("file_name", "line_no")), keep=("file_name", "line_no")).select(
            "file_name", "line_no", F.col("sls_ord_num").alias("sales_order_number"), F.col("sls_order_dt").alias("order_date"),
            F.col("sls_sales").alias("sale_amt"), F.col("sls_cust_id").alias("customer_id"), fold("sls_prd_key").alias("product"))
        waiting = self._read("waiting", F.col("refresh") == done).select(*sales.columns)
        customers = self._read("customer_keys", F.col("refresh") <= number)
        products = self._read("product_keys", F.col("refresh") <= number)
        resolved = lookup(sales.unionByName(waiting), customers, F.col("customer_id"), F.col("cst_id"))
        resolved = materialize(lookup(resolved, products, F.col("product"), F.col("product_number")))
        # A line without an id or number has nothing to wait for.
        waits = F.col("customer_id").isNotNull() & F.col("customer_key").isNull() | F.col("product").isNotNull() & F.col("product_key").isNull()
        self._write("fact", number, resolved.where(~waits))
        self._write("waiting", number, resolved.where(waits))
        self._write("quarantine", number, L.rejects(staged))
        self._write("files", number, files)
        return number
