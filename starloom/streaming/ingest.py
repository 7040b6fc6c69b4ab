"""Continuous ingestion of delivered CSV lines with Structured Streaming.

Delivered lines land as Parquet files (the landing-line schema) in a folder;
each file holds whole deliveries.  A streaming query reads the folder and
hands every micro-batch to :func:`process_batch`, which

1. keeps only the first delivery of each file name, ignoring names already
   loaded by an earlier batch (anti-join against the per-file ledger),
2. parses the lines of every feed in one pass (the landing rules),
3. writes accepted rows to the raw table of their feed, rejected lines to the
   quarantine, one ledger row per file, the cleaned sales lines and the
   batch's partial daily sales totals.

Every output is partitioned by ``batch_id`` and written with dynamic
partition overwrite, so a micro-batch that Spark re-executes after a failure
replaces its own output instead of adding to it; together with the query's
checkpoint this loads each line exactly once across stops and restarts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.modeling import materialize, temporary_tables
from starloom.plans.silver import clean_sales
from starloom.sources import landing as L
from starloom.sources.schemas import BRONZE, FEEDS

LANDING_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# A line is on time when it arrives before midnight at the start of the
# eighth day after its order date.
ON_TIME_DAYS = 8

SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
]

# Schemas of the stream's own tables, which may hold no file yet.
LEDGER_SCHEMA = "file_name string, feed string, first_received_at timestamp_ntz, rows_loaded long, rows_rejected long, batch_id long"
CLEAN_SALES_SCHEMA = (
    "file_name string, line_no int, sls_ord_num string, sls_prd_key string, sls_cust_id long, "
    "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
)
DAILY_SCHEMA = "order_date date, lines long, amount long, late_lines long"


@dataclass
class StreamTables:
    """Storage folders of the streaming loader."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def ledger(self) -> str:
        return self.path("loaded_files")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def clean_sales(self) -> str:
        return self.path("clean_sales")

    @property
    def daily_partials(self) -> str:
        return self.path("daily_sales_partials")

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")

    def raw(self, table: str) -> str:
        return self.path(os.path.join("raw", table))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _ledger_or_none(spark: SparkSession, tables: StreamTables) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(tables.ledger)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return spark.read.schema(LEDGER_SCHEMA).parquet(tables.ledger)


def new_deliveries(lines: DataFrame, ledger: DataFrame | None, batch_id: int) -> DataFrame:
    """Lines of the first delivery of file names not loaded by earlier batches."""
    firsts = L.first_deliveries(lines)
    if ledger is None:
        return firsts
    seen = ledger.where(F.col("batch_id") < batch_id).select("file_name")
    return firsts.join(seen, "file_name", "left_anti")


def daily_partials(sales: DataFrame) -> DataFrame:
    """Per order date: on-time lines and amount, and late lines, of some sales lines."""
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    deadline = F.date_add("sls_order_dt", ON_TIME_DAYS).cast("timestamp_ntz")
    on_time = F.col("received_at") < deadline
    return dated.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count_if(on_time).alias("lines"),
        F.coalesce(F.sum(F.when(on_time, F.col("sls_sales"))), F.lit(0)).cast("long").alias("amount"),
        F.count_if(~on_time).alias("late_lines"),
    )


def process_batch(tables: StreamTables, batch: DataFrame, batch_id: int) -> None:
    """Load one micro-batch of landing lines (idempotent per ``batch_id``)."""
    with temporary_tables(batch.sparkSession):
        _load_batch(tables, batch, batch_id)


def _load_batch(tables: StreamTables, batch: DataFrame, batch_id: int) -> None:
    ledger = _ledger_or_none(batch.sparkSession, tables)
    fresh = new_deliveries(batch, ledger, batch_id)

    # The parse and the batch's file list are stored, so that the outputs
    # below don't parse again and the ledger write never reads the ledger it
    # replaces.
    staged = L.classify_lines(fresh)
    files = materialize(fresh.groupBy("file_name").agg(
        F.min("feed").alias("feed"), F.min("received_at").alias("first_received_at")
    ))

    for feed in FEEDS:
        rows = L.typed_rows(staged, feed, origin=("file_name", "line_no"))
        _write_batch(rows, tables.raw(feed.table), batch_id)
    _write_batch(L.rejects(staged), tables.quarantine, batch_id)

    counts = staged.groupBy(F.col("file_name").alias("_f")).agg(
        F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )
    summary = files.join(counts, files["file_name"] == counts["_f"], "left").select(
        "file_name", "feed", "first_received_at",
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"),
    )
    _write_batch(summary, tables.ledger, batch_id)

    raw_sales = L.typed_rows(staged, "crm_sales", origin=("file_name", "line_no", "received_at"))
    cleaned = clean_sales(raw_sales, keep=("file_name", "line_no", "received_at")).drop("dwh_create_date")
    _write_batch(cleaned.drop("received_at"), tables.clean_sales, batch_id)
    _write_batch(daily_partials(cleaned), tables.daily_partials, batch_id)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    tables: StreamTables,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the streaming ingest of ``landing_dir``; returns the StreamingQuery."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(tables, df, batch_id)
    ).option("checkpointLocation", tables.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def loaded_files(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """One row per loaded file name: feed, first arrival, rows loaded and rejected."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(tables.ledger).select(
        "file_name", "feed", "first_received_at", "rows_loaded", "rows_rejected"
    )


def streamed_clean_sales(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Clean sales lines appended by the stream, with their file and line number."""
    return spark.read.schema(CLEAN_SALES_SCHEMA).parquet(tables.clean_sales).select("file_name", "line_no", *SALES_COLUMNS)


def daily_sales(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Daily on-time totals and late lines over every batch so far."""
    parts = spark.read.schema(DAILY_SCHEMA).parquet(tables.daily_partials)
    return parts.groupBy("order_date").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("amount").cast("long").alias("amount"),
        F.sum("late_lines").cast("long").alias("late_lines"),
    )


def streamed_raw(spark: SparkSession, tables: StreamTables, table: str) -> DataFrame:
    """A raw table as loaded by the stream (without load bookkeeping columns)."""
    return spark.read.schema(BRONZE[table]).parquet(tables.raw(table))
