"""Load jobs: replacement, audit, failure handling and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.plans import loads as LD
from starloom.sources.schemas import RAW_TABLES
from starloom.sources.tables import read_raw, read_table
from starloom.sources.warehouse import Warehouse


def _warehouse(spark, prefix):
    return Warehouse(spark, tempfile.mkdtemp(prefix="starloom-wh-"), prefix=prefix)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_silver_rerun_replaces_and_stamps_one_load_time(spark, small_dir):
    wh = _warehouse(spark, "rerun")
    raw = read_raw(spark, small_dir)
    LD.load_silver(wh, LD.Run(), raw)
    first = {t: _rows(wh.table("silver", t).drop("dwh_create_date")) for t in RAW_TABLES}
    LD.load_silver(wh, LD.Run(), raw)
    for t in RAW_TABLES:
        table = wh.table("silver", t)
        assert _rows(table.drop("dwh_create_date")) == first[t]
        assert table.select("dwh_create_date").distinct().count() == 1
    assert wh.table("silver", "crm_prd_info").count() == read_table(spark, small_dir, "crm_prd_info").count()


def test_failure_is_audited_then_raised(spark, small_dir):
    wh = _warehouse(spark, "failing")
    raw = read_raw(spark, small_dir)
    # A raw sales table with a made-up impossible date makes the sales step fail.
    broken = raw["crm_sales_details"].limit(5).withColumn("sls_order_dt", F.lit(20231340))
    raw = dict(raw, crm_sales_details=broken)
    run = LD.Run()
    with pytest.raises(LD.LoadFailed):
        LD.load_silver(wh, run, raw)
    audit = {r.table_name: r for r in LD.run_audit(wh, run).collect()}
    assert audit["crm_cust_info"].status == "ok"
    assert audit["crm_sales_details"].status == "failed"
    assert audit["crm_sales_details"].error_class
    assert "erp_cust_az12" not in audit


def test_restart_ends_like_an_uninterrupted_refresh(spark, small_dir):
    lines = read_table(spark, small_dir, "landing_lines")
    clean = _warehouse(spark, "straight")
    LD.refresh(clean, lines, LD.Run())
    wh = _warehouse(spark, "restarted")
    run = LD.Run()
    with pytest.raises(LD.LoadFailed):
        LD.refresh(wh, lines, run, interrupt_at=("silver", "crm_sales_details"))
    assert wh.table("silver", "crm_sales_details").count() == 0
    resumed = LD.unfinished_run(wh)
    assert (resumed.run_id, resumed.load_time, resumed.as_of) == (run.run_id, run.load_time, run.as_of)
    LD.refresh(wh, lines, resumed, resume=True)
    assert LD.unfinished_run(wh) is None
    for layer, tables in (("silver", RAW_TABLES), ("gold", ["dim_customers", "dim_product", "fact_sales"])):
        for t in tables:
            a = wh.table(layer, t).drop("dwh_create_date")
            b = clean.table(layer, t).drop("dwh_create_date")
            assert _rows(a) == _rows(b), (layer, t)


def test_published_fact_keys_resolve_to_published_dimensions(spark, small_dir):
    wh = _warehouse(spark, "gold")
    run = LD.Run()
    LD.load_silver(wh, run, read_raw(spark, small_dir))
    LD.publish_gold(wh, run)
    fact = wh.table("gold", "fact_sales")
    prod = wh.table("gold", "dim_product")
    cust = wh.table("gold", "dim_customers")
    dangling_p = fact.where(F.col("product_key").isNotNull()).join(prod, "product_key", "left_anti").count()
    dangling_c = fact.where(F.col("customer_key").isNotNull()).join(cust, "customer_key", "left_anti").count()
    assert dangling_p == 0 and dangling_c == 0
    n = prod.count()
    assert prod.agg(F.min("product_key"), F.max("product_key")).first() == (1, n)
    assert os.path.basename(wh.path("gold", "fact_sales")) == "fact_sales"


def test_a_killed_run_resumes_and_an_old_failure_does_not(spark, small_dir):
    wh = _warehouse(spark, "killed")
    wh.create_layers()
    built = []

    def table(name, error=None):
        def build():
            if error:
                raise error
            built.append(name)
            return read_table(spark, small_dir, name)
        return LD.Step("bronze", name, build)

    first = LD.Run()
    with pytest.raises(KeyboardInterrupt):
        LD.run_steps(wh, first, [table("crm_cust_info"), table("erp_loc_a101", KeyboardInterrupt())])
    found = LD.unfinished_run(wh)
    assert found.run_id == first.run_id
    assert LD.completed_steps(wh, found) == {("bronze", "crm_cust_info")}

    # The whole of a long message is kept.
    with pytest.raises(LD.LoadFailed):
        LD.run_steps(wh, first, [table("erp_loc_a101", ValueError("x" * 5000))])
    assert LD.run_audit(wh, first).where("status = 'failed'").first()["error_message"] == "x" * 5000

    LD.run_steps(wh, LD.Run(), [table("crm_cust_info"), table("erp_loc_a101")])
    assert LD.unfinished_run(wh) is None


def test_preview_stops_at_an_impossible_date(spark, small_dir, tmp_path):
    from starloom.queries import loads

    for name in RAW_TABLES:
        df = read_table(spark, small_dir, name)
        if name == "crm_sales_details":
            df = df.withColumn("sls_order_dt", F.lit(20231340))  # made up for the test
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(Exception, match="20231340|date|DATE"):
        loads.silver_dry_run(spark, str(tmp_path)).collect()
