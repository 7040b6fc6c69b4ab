"""Load jobs as named jobs: each writes into its own warehouse namespace.

The warehouse lives under :func:`starloom.session.warehouse_root` (shared
storage on a cluster) with a namespace prefix per job, so the jobs never
overwrite each other's tables.  Running a job twice replaces its tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.plans import load_diff as DIFF
from starloom.plans import loads as LD
from starloom.plans import silver as S
from starloom.plans.orders import product_history as product_versions
from starloom.session import warehouse_root
from starloom.sources import landing as L
from starloom.sources.schemas import FEEDS, RAW_TABLES
from starloom.sources.tables import read_raw, read_table
from starloom.sources.warehouse import LAYERS, Warehouse

AS_OF = S.DEFAULT_AS_OF


def job_warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, warehouse_root(spark), prefix=f"starloom_{job}")


def _audit_frame(spark: SparkSession, audit: list, layers=("bronze", "silver", "gold")) -> DataFrame:
    rows = [(r.layer, r.table_name, r.rows, r.status) for r in audit if r.layer in layers and r.table_name != "quarantine"]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint, status string")


def bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six raw tables from delivered CSV lines; rows loaded and rejected per table."""
    wh = job_warehouse(spark, "bronze_load")
    audit = LD.load_bronze(wh, read_table(spark, tables_dir, "landing_lines"))
    return LD.bronze_summary(wh, audit)


def silver_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse the six raw tables into the clean layer; rows written per table."""
    wh = job_warehouse(spark, "silver_load")
    audit = LD.load_silver(wh, LD.Run(as_of=AS_OF), read_raw(spark, tables_dir))
    return _audit_frame(spark, audit).select("table_name", "rows")


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit rows of a clean-layer load run."""
    wh = job_warehouse(spark, "load_audit")
    run = LD.Run(as_of=AS_OF)
    LD.load_silver(wh, run, read_raw(spark, tables_dir))
    return LD.run_audit(wh, run).select(
        "layer", "table_name", "rows", "seconds", "status", "error_class", "error_message"
    )


def gold_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the dimensions and the fact as stored tables sharing one numbering."""
    wh = job_warehouse(spark, "gold_publish")
    run = LD.Run(as_of=AS_OF)
    LD.load_silver(wh, run, read_raw(spark, tables_dir))
    audit = LD.publish_gold(wh, run)
    return _audit_frame(spark, audit, ("gold",)).select("table_name", "rows")


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh from delivered CSV lines through raw, clean and star tables."""
    wh = job_warehouse(spark, "warehouse_refresh")
    audit = LD.refresh(wh, read_table(spark, tables_dir, "landing_lines"), LD.Run(as_of=AS_OF))
    return _audit_frame(spark, audit)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the clean-layer load twice on unchanged input; rows after each run."""
    wh = job_warehouse(spark, "full_refresh")
    raw = read_raw(spark, tables_dir)
    first = LD.load_silver(wh, LD.Run(as_of=AS_OF), raw)
    second = LD.load_silver(wh, LD.Run(as_of=AS_OF), raw)
    after_first = {r.table_name: r.rows for r in first}
    counts = LD.table_counts(spark, wh, [("silver", t) for t in RAW_TABLES]).collect()
    rows = [(r["table_name"], after_first[r["table_name"]], r["rows"]) for r in counts]
    del second
    return spark.createDataFrame(rows, "table_name string, rows_after_first bigint, rows_after_second bigint")


def refresh_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a refresh while it replaces a clean table, restart it, and count the tables."""
    wh = job_warehouse(spark, "refresh_restart")
    lines = read_table(spark, tables_dir, "landing_lines")
    try:
        LD.refresh(wh, lines, LD.Run(as_of=AS_OF), interrupt_at=("silver", "crm_sales_details"))
    except LD.LoadFailed:
        pass
    # The restart knows nothing but the warehouse: the run comes from its audit.
    LD.refresh(wh, lines, LD.unfinished_run(wh), resume=True)
    tables = [("silver", t) for t in RAW_TABLES] + [("gold", t) for t in LAYERS["gold"]]
    return LD.table_counts(spark, wh, tables)


def silver_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the clean tables without keeping them; rows per table.

    Every column is computed, so a value that would stop the load stops the preview.
    """
    clean = S.build_silver(read_raw(spark, tables_dir), AS_OF, dt.datetime.now())
    rows = []
    for t in RAW_TABLES:
        seen = Observation()
        clean[t].observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
        rows.append((t, seen.get["rows"]))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def layer_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the raw, clean and star namespaces and their empty typed tables."""
    wh = job_warehouse(spark, "layer_setup")
    created = wh.create_layers(reset=True)
    rows = [
        (layer, wh.database(layer), t, len(wh.schema(layer, t).fields))
        for layer, t in created
    ]
    listing = spark.createDataFrame(rows, "layer string, namespace string, table_name string, columns int")
    counts = LD.table_counts(spark, wh, created)
    return listing.join(counts, ["layer", "table_name"], "left")


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every product version with its validity range as a star-layer table."""
    versions = S.clean_products(read_table(spark, tables_dir, "crm_prd_info"))
    return job_warehouse(spark, "product_history").publish("gold", "product_history", product_versions(versions))


# The columns by which records of the clean tables are compared.
RECORD_KEYS = {
    "crm_cust_info": "cst_id", "crm_prd_info": "prd_id", "crm_sales_details": "sls_ord_num",
    "erp_cust_az12": "cid", "erp_loc_a101": "cid", "erp_px_cat_g1v2": "id",
}


def load_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that a refresh from the delivered files would add to, remove from or change in the clean tables.

    Nothing is replaced: both loads are only hashed.
    """
    classified = L.classify_lines(read_table(spark, tables_dir, "landing_lines"))
    old, new = (S.build_silver(raw, AS_OF) for raw in (read_raw(spark, tables_dir), {f.table: L.typed_rows(classified, f) for f in FEEDS}))
    changes = [
        DIFF.changed_records(*(DIFF.LoadDigest.of(load[name].drop("dwh_create_date"), key) for load in (old, new))).select(F.lit(name).alias("table_name"), "*")
        for name, key in RECORD_KEYS.items()]
    return reduce(DataFrame.unionByName, changes)
