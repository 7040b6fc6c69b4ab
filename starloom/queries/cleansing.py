"""Jobs that show one cleansing or modelling rule on the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import cleanse as C
from starloom.functions.codes import CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE
from starloom.operators.modeling import current_rows, end_before, lookup, number_rows
from starloom.plans import silver as S
from starloom.sources.tables import read_table

AS_OF = S.DEFAULT_AS_OF


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names with leading and trailing spaces removed, one row per raw row."""
    raw = read_table(spark, tables_dir, "crm_cust_info")
    return raw.select(
        "cst_id", "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
    )


def decode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw code of the four coded attributes with its label."""
    cust = read_table(spark, tables_dir, "crm_cust_info")
    prd = read_table(spark, tables_dir, "crm_prd_info")
    erp = read_table(spark, tables_dir, "erp_cust_az12")
    parts = [
        (cust, "cst_material_status", "marital_status", MARITAL_STATUS),
        (cust, "cst_gender", "crm_gender", CRM_GENDER),
        (prd, "prd_line", "product_line", PRODUCT_LINE),
        (erp, "gen", "erp_gender", ERP_GENDER),
    ]
    out = None
    for df, col, domain, mapping in parts:
        codes = df.select(F.col(col).alias("code")).distinct()
        decoded = codes.select(
            F.lit(domain).alias("domain"), "code", C.decode("code", mapping).alias("label")
        )
        out = decoded if out is None else out.unionByName(decoded)
    return out


def standardize_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw country value with its standard name."""
    raw = read_table(spark, tables_dir, "erp_loc_a101")
    return raw.select(F.col("cntry").alias("raw")).distinct().select(
        "raw", C.standardize("raw").alias("country")
    )


def split_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product key split into category id and product number."""
    raw = read_table(spark, tables_dir, "crm_prd_info")
    return raw.select(
        "prd_id",
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("product_number"),
    )


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product costs with NULL replaced by zero."""
    raw = read_table(spark, tables_dir, "crm_prd_info")
    return raw.select("prd_id", C.fill_null("prd_cost", 0).cast("int").alias("prd_cost"))


def parse_int_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct non-NULL yyyymmdd value of the three sales date columns, parsed."""
    raw = read_table(spark, tables_dir, "crm_sales_details")
    values = raw.select(
        F.explode(F.array("sls_order_dt", "sls_ship_dt", "sls_due_dt")).alias("raw")
    ).where(F.col("raw").isNotNull()).distinct()
    return values.select("raw", C.int_to_date("raw").alias("parsed"))


def _measure_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "crm_sales_details")
    return raw.select("sls_sales", "sls_quantity", "sls_price").distinct()


def repair_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw (amount, quantity, price) with the repaired amount."""
    t = _measure_triples(spark, tables_dir)
    return t.select(
        "*", C.repair_amount("sls_sales", "sls_quantity", "sls_price").cast("int").alias("amount")
    )


def repair_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw (amount, quantity, price) with the repaired price."""
    t = _measure_triples(spark, tables_dir)
    return t.select(
        "*", C.repair_price("sls_sales", "sls_quantity", "sls_price").cast("int").alias("price")
    )


def strip_key_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct ERP customer key with its legacy prefix removed."""
    raw = read_table(spark, tables_dir, "erp_cust_az12")
    return raw.select("cid").distinct().select("cid", C.strip_prefix("cid").alias("customer_key"))


def strip_key_separators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct location customer key with its hyphens removed."""
    raw = read_table(spark, tables_dir, "erp_loc_a101")
    return raw.select("cid").distinct().select("cid", C.remove_chars("cid", "-").alias("customer_key"))


def null_future_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct birthdate with the value kept for the run date."""
    raw = read_table(spark, tables_dir, "erp_cust_az12")
    return raw.select("bdate").where(F.col("bdate").isNotNull()).distinct().select(
        "bdate", C.null_if_after("bdate", AS_OF).alias("kept")
    )


def source_precedence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (CRM gender, ERP gender) pairs as the customer join sees them, resolved.

    The location join only multiplies rows, so it cannot add or remove a pair
    and is left out.
    """
    cust = S.clean_customers(read_table(spark, tables_dir, "crm_cust_info")).select("cst_key", "cst_gndr")
    demo = S.clean_demographics(read_table(spark, tables_dir, "erp_cust_az12"), AS_OF)
    demo = demo.select(F.col("cid").alias("_demo_cid"), "gen")
    joined = lookup(cust, demo, C.fold("cst_key"), C.fold("_demo_cid"))
    pairs = joined.select(F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender")).distinct()
    return pairs.select("crm_gender", "erp_gender", C.prefer("crm_gender", "erp_gender").alias("gender"))


def dedupe_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole newest raw row per customer id."""
    return S.dedupe_customers(read_table(spark, tables_dir, "crm_cust_info"))


def validity_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw product version with its end rebuilt from the next version's start."""
    raw = read_table(spark, tables_dir, "crm_prd_info")
    return S.with_next_version_start(raw).select(
        "prd_id", "prd_key",
        F.col("prd_start_dt").cast("date").alias("start_date"),
        end_before(F.col("_next_start")).alias("end_date"),
    )


def current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open version of each product history."""
    prd = S.clean_products(read_table(spark, tables_dir, "crm_prd_info"))
    return current_rows(prd, "prd_end_dt").select("prd_id", "cat_id", "prd_key", "prd_start_dt")


def audit_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean customers stamped with one fixed load time."""
    load_time = dt.datetime(2026, 1, 1, 0, 0, 0)
    cust = S.clean_customers(read_table(spark, tables_dir, "crm_cust_info"), load_time)
    return cust.select("cst_id", "dwh_create_date")


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct order number numbered 1..N in binary string order."""
    raw = read_table(spark, tables_dir, "crm_sales_details")
    orders = raw.select("sls_ord_num").distinct()
    numbered = number_rows(orders, [F.col("sls_ord_num").asc_nulls_last()], "order_key")
    return numbered.select("sls_ord_num", "order_key")
