"""Streaming ingest and incremental loads on made-up deliveries.

Every file name and line below is invented for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from starloom.sources.tables import read_table
from starloom.streaming import incremental as INC
from starloom.streaming import ingest as ING

HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
CUST_HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_material_status,cst_gender,cst_create_date"


def _deliveries(spark, deliveries, first_id=1):
    rows, line_id = [], first_id
    for feed, name, received, lines in deliveries:
        for no, text in enumerate(lines, start=1):
            rows.append((line_id, feed, name, received, no, text))
            line_id += 1
    return spark.createDataFrame(rows, ING.LANDING_SCHEMA)


def test_stream_loads_each_file_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="starloom-stream-")
    landing = os.path.join(root, "landing")
    tables = ING.StreamTables(os.path.join(root, "tables"))
    t1 = dt.datetime(2024, 1, 3, 9, 0)
    t2 = dt.datetime(2024, 1, 20, 9, 0)
    first = [
        ("crm_sales", "crm_sales_20240102_000001.csv", t1, [
            HEADER,
            "SO1,PK-1,11000,20240101,20240103,20240110,20,2,10",
            "SO2,PK-2,11001,20231201,20240103,20240110,-5,1,5",
            "SO3,PK-2,11001,2023120X,20240103,20240110,5,1,5",
        ]),
        ("crm_cust", "crm_cust_20240102_000002.csv", t1, [CUST_HEADER, "11000,CS0000011000,Ana,Lopez,M,F,2024-01-01"]),
    ]
    second = [
        # A repeated delivery of the first sales file: ignored.
        ("crm_sales", "crm_sales_20240102_000001.csv", t2, [HEADER, "SO9,PK-9,1,20240101,20240103,20240110,1,1,1"]),
        ("crm_sales", "crm_sales_20240119_000003.csv", t2, [HEADER, "SO4,PK-1,11000,20240110,20240111,20240112,30,3,10"]),
    ]
    _deliveries(spark, first).coalesce(1).write.mode("append").parquet(landing)
    ING.start_ingest(spark, landing, tables).awaitTermination()
    _deliveries(spark, second, first_id=100).coalesce(1).write.mode("append").parquet(landing)
    ING.start_ingest(spark, landing, tables).awaitTermination()
    # A restart with nothing new changes nothing.
    ING.start_ingest(spark, landing, tables).awaitTermination()

    ledger = {r.file_name: (r.rows_loaded, r.rows_rejected) for r in ING.loaded_files(spark, tables).collect()}
    assert ledger == {
        "crm_sales_20240102_000001.csv": (2, 1),
        "crm_cust_20240102_000002.csv": (1, 0),
        "crm_sales_20240119_000003.csv": (1, 0),
    }
    sales = {r.sls_ord_num: r for r in ING.streamed_clean_sales(spark, tables).collect()}
    assert sorted(sales) == ["SO1", "SO2", "SO4"]
    assert sales["SO2"].sls_sales == 5
    daily = {r.order_date: (r.lines, r.amount, r.late_lines) for r in ING.daily_sales(spark, tables).collect()}
    # SO2 was ordered 2023-12-01 and arrived 2024-01-03: late.
    assert daily == {
        dt.date(2024, 1, 1): (1, 20, 0),
        dt.date(2023, 12, 1): (0, 0, 1),
        dt.date(2024, 1, 10): (0, 0, 1),
    }
    assert ING.streamed_raw(spark, tables, "crm_cust_info").count() == 1


def test_customer_upsert_is_idempotent_and_newest_wins(spark, small_dir):
    state = os.path.join(tempfile.mkdtemp(prefix="starloom-upsert-"), "state")
    raw = read_table(spark, small_dir, "crm_cust_info")
    INC.upsert_customers(spark, state, raw)
    before = sorted(map(tuple, INC.clean_customer_table(spark, state).collect()), key=str)
    INC.upsert_customers(spark, state, raw)
    assert sorted(map(tuple, INC.clean_customer_table(spark, state).collect()), key=str) == before
    one = raw.where(F.col("cst_id").isNotNull()).limit(1).first()
    newer = spark.createDataFrame(
        [(one.cst_id, one.cst_key, "  Newname ", "Last", "s", "f", dt.date(2099, 1, 1))], raw.schema
    )
    INC.upsert_customers(spark, state, newer)
    row = INC.clean_customer_table(spark, state).where(F.col("cst_id") == one.cst_id).first()
    assert (row.cst_firstname, row.cst_marital_status, row.cst_gndr) == ("Newname", "Single", "Female")
    assert INC.clean_customer_table(spark, state).count() == len(before)


def test_incremental_append_takes_each_file_once(spark, small_dir):
    tables = INC.SalesAppendTables(tempfile.mkdtemp(prefix="starloom-append-"))
    INC.seed_sales(spark, tables, read_table(spark, small_dir, "crm_sales_details"))
    lines = read_table(spark, small_dir, "landing_lines")
    INC.append_new_sales_files(spark, tables, lines)
    once = {r.source: (r.rows, r.amount) for r in INC.sales_by_source(spark, tables).collect()}
    INC.append_new_sales_files(spark, tables, lines)
    twice = {r.source: (r.rows, r.amount) for r in INC.sales_by_source(spark, tables).collect()}
    assert once == twice
    assert once["raw_table"][0] == read_table(spark, small_dir, "crm_sales_details").count()
