"""Incremental batch loads: appending new sales files and upserting customers.

Both keep their bookkeeping in tables next to the data, so a rerun (or a
retried run after a failure) neither loses nor repeats input:

* the sales append remembers every file name it has taken in a ledger and
  writes each run's rows into that run's own partition;
* the customer upsert keeps the newest raw row per customer id in hash
  buckets and rewrites only the buckets that the new lines touch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.modeling import latest_per_key, materialize
from starloom.plans.silver import CUSTOMER_TIEBREAK, clean_customers, clean_sales
from starloom.sources import landing as L
from starloom.sources.schemas import BRONZE

SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
]

# Customer state is split into this many hash buckets of cst_id; an upsert
# rewrites only the buckets its new rows fall into.
CUSTOMER_BUCKETS = 64


#: Explicit, since a batch without sales files leaves no file to take it from.
LEDGER_SCHEMA = "file_name string, batch_id long"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _write_partitions(df: DataFrame, path: str, column: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


@dataclass
class SalesAppendTables:
    """Storage folders of the incremental clean-sales table."""

    root: str

    @property
    def sales(self) -> str:
        return os.path.join(self.root, "clean_sales")

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "taken_files")


def seed_sales(spark: SparkSession, tables: SalesAppendTables, raw_sales: DataFrame) -> None:
    """Load the already-delivered raw order lines as batch 0 (source 'raw_table')."""
    clean = clean_sales(raw_sales).select(*SALES_COLUMNS).withColumn("source", F.lit("raw_table"))
    _write_partitions(clean.withColumn("batch_id", F.lit(0).cast("long")), tables.sales, "batch_id")


def append_new_sales_files(spark: SparkSession, tables: SalesAppendTables, lines: DataFrame) -> int:
    """Append the clean rows of sales files not taken before; returns the batch id.

    ``lines`` is the landing zone as it stands (it may hold files taken by
    earlier batches and repeated deliveries).  Only the first delivery of
    each file name that the ledger does not hold is parsed, cleaned and
    appended, and the taken names are recorded.  The batch id follows the
    ledger, so a retried batch rewrites the same partition.
    """
    sales_lines = lines.where(F.col("feed") == "crm_sales")
    if _exists(spark, tables.ledger):
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(tables.ledger)
        last = ledger.agg(F.max("batch_id")).first()[0] or 0
        sales_lines = sales_lines.join(ledger.select("file_name"), "file_name", "left_anti")
    else:
        last = 0
    batch_id = int(last) + 1
    classified = L.classify_lines(sales_lines)
    typed = L.typed_rows(classified, "crm_sales")
    clean = clean_sales(typed).select(*SALES_COLUMNS).withColumn("source", F.lit("landing"))
    _write_partitions(clean.withColumn("batch_id", F.lit(batch_id).cast("long")), tables.sales, "batch_id")
    files = L.first_deliveries(sales_lines).select("file_name").distinct()
    _write_partitions(files.withColumn("batch_id", F.lit(batch_id).cast("long")), tables.ledger, "batch_id")
    return batch_id


def sales_by_source(spark: SparkSession, tables: SalesAppendTables) -> DataFrame:
    """Rows and clean amount of the appended table per source."""
    return spark.read.schema("source string, sls_sales int").parquet(tables.sales).groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("amount"),
    )


def upsert_customers(
    spark: SparkSession, state_path: str, new_rows: DataFrame, buckets: int = CUSTOMER_BUCKETS
) -> None:
    """Merge raw customer rows into the newest-row-per-id state.

    The newest ``cst_create_date`` wins, NULL dates lose and ties go to the
    smaller remaining raw columns, exactly as the clean-layer rule; merging
    the same rows again changes nothing.  Only the hash buckets holding a new
    id are read and rewritten; the merged buckets are materialised under the
    checkpoint folder first because they replace the files they were read
    from.
    """
    cols = BRONZE["crm_cust_info"].names
    new = new_rows.select(*cols).where(F.col("cst_id").isNotNull()).withColumn(
        "bucket", F.pmod(F.xxhash64("cst_id"), F.lit(buckets)).cast("int")
    )
    touched = [r[0] for r in new.select("bucket").distinct().collect()]
    if not touched:
        return
    merged_input = new
    if _exists(spark, state_path):
        current = spark.read.parquet(state_path).where(F.col("bucket").isin(touched))
        merged_input = current.select(*cols, "bucket").unionByName(new)
    merged = materialize(latest_per_key(merged_input, ["cst_id"], "cst_create_date", CUSTOMER_TIEBREAK))
    _write_partitions(merged, state_path, "bucket")


def clean_customer_table(spark: SparkSession, state_path: str) -> DataFrame:
    """The clean customer table over the merged state (without load stamp)."""
    state = spark.read.parquet(state_path).select(*BRONZE["crm_cust_info"].names)
    return clean_customers(state).drop("dwh_create_date")
