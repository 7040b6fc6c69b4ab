"""Sales reports and approximate analytics computed from the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleanse import fold
from starloom.operators.matching import same_people
from starloom.operators.profile import distinct_profile
from starloom.plans import baskets
from starloom.plans import customers as C
from starloom.plans import gold as G
from starloom.plans import orders as O
from starloom.plans import reports as R
from starloom.queries import star
from starloom.sources.schemas import RAW_TABLES
from starloom.sources.tables import read_raw, read_table


def sales_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, quantity, lines and orders per product category and order month."""
    return R.by_category_month(star.fact_with_products(spark, tables_dir))


def sales_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, lines and distinct customers per customer country and order year."""
    return R.by_country_year(star.fact_with_customers(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest revenue in each category."""
    tables = star.star_tables(spark, tables_dir)
    return R.top_products(tables["fact_sales"], tables["dim_product"], k=10)


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and last order date, orders, lines and revenue."""
    return R.customer_summary(star.fact_sales(spark, tables_dir))


def sales_asof_product_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line matched to the product version valid on its order date."""
    sales = star.silver_sales(spark, tables_dir).select("sls_ord_num", "sls_prd_key", "sls_order_dt")
    matched = R.valid_versions(sales, star.silver_products(spark, tables_dir), ("prd_id", "cat_id", "prd_cost"))
    return matched.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "prd_id", "cat_id", "prd_cost")


def sales_margin_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost of goods in force on the order date and margin per category and month."""
    return R.margin_by_category_month(star.silver_sales(spark, tables_dir), star.silver_products(spark, tables_dir))


def shipping_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from order to shipment per order month, with early shipments counted."""
    return R.lead_time_by_month(star.silver_sales(spark, tables_dir))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and NULLs and an approximate distinct count of every raw column."""
    raw = read_raw(spark, tables_dir)
    return reduce(DataFrame.unionByName, [distinct_profile(raw[t], t) for t in RAW_TABLES])


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buying customers per order month."""
    return R.distinct_customers_by_month(star.silver_sales(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile line amount per product category."""
    return R.amount_quantiles(star.fact_with_products(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least one percent of all order lines."""
    return R.heavy_products(read_table(spark, tables_dir, "crm_sales_details"))


def order_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sales order with its dates, totals and customer, and flags for contradicting lines."""
    return O.order_headers(read_table(spark, tables_dir, "crm_sales_details"))


def customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of key, name, marital status or gender between successive raw records of a customer."""
    return C.customer_changes(read_table(spark, tables_dir, "crm_cust_info"))


def customer_golden_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one record per customer, merged from CRM, demographics and location."""
    return C.golden_records(
        star.silver_customers(spark, tables_dir), star.silver_demographics(spark, tables_dir), star.silver_locations(spark, tables_dir)
    )


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buying customer scored from 1 to 5 on recency, order frequency and revenue."""
    return C.rfm_scores(star.silver_sales(spark, tables_dir), star.silver_customers(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return C.cohort_retention(star.silver_sales(spark, tables_dir), star.silver_customers(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, and how much more often than chance."""
    return baskets.bought_together(read_table(spark, tables_dir, "crm_sales_details"))


def revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by customer country, product category and order year, with every subtotal and the grand total."""
    resolved = G.resolve_keys(
        star.silver_sales(spark, tables_dir), star.dim_product(spark, tables_dir), star.dim_customers(spark, tables_dir),
        product_columns=("category_name",), customer_columns=("country", "customer_id"))
    return R.revenue_cube(G.fact_columns(resolved, "category_name", "country", "customer_id"))


def customers_with_birthdates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean customers' ids and names with the birthdate of their golden record."""
    dates = customer_golden_record(spark, tables_dir).select("customer_number", "birthdate")
    names = star.silver_customers(spark, tables_dir).select(
        "cst_id", F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"), fold("cst_key").alias("customer_number"))
    return names.join(dates, "customer_number", "left").drop("customer_number")


def customer_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers registered under several ids, found by birthdate and similar names."""
    return same_people(customers_with_birthdates(spark, tables_dir))


def shipping_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines waiting for shipment on every day."""
    return O.shipping_backlog(star.silver_sales(spark, tables_dir))
