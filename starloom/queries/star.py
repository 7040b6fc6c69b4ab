"""Jobs that compute the clean tables and the star schema from raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import gold as G
from starloom.plans import silver as S
from starloom.sources.tables import read_table

AS_OF = S.DEFAULT_AS_OF


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean customers: newest row per id, names trimmed, status and gender decoded, load-stamped."""
    return S.clean_customers(read_table(spark, tables_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean product versions: key split, cost filled, line decoded, validity rebuilt, load-stamped."""
    return S.clean_products(read_table(spark, tables_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean order lines: dates parsed, amount and price repaired, every line kept, load-stamped."""
    return S.clean_sales(read_table(spark, tables_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean demographics: key prefix stripped, future birthdates nulled, gender decoded."""
    return S.clean_demographics(read_table(spark, tables_dir, "erp_cust_az12"), AS_OF)


def silver_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean locations: key hyphens removed, country standardised."""
    return S.clean_locations(read_table(spark, tables_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories copied unchanged into the clean layer, load-stamped."""
    return S.clean_categories(read_table(spark, tables_dir, "erp_px_cat_g1v2"))


def _customer_inputs(spark, tables_dir):
    return (
        silver_customers(spark, tables_dir),
        silver_demographics(spark, tables_dir),
        silver_locations(spark, tables_dir),
    )


def _product_inputs(spark, tables_dir):
    return silver_products(spark, tables_dir), silver_categories(spark, tables_dir)


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension with gap-free surrogate keys."""
    return G.dim_customers(*_customer_inputs(spark, tables_dir))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension (current versions) with gap-free surrogate keys."""
    return G.dim_product(*_product_inputs(spark, tables_dir))


def star_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Both dimensions and the fact, sharing one numbering."""
    customers = dim_customers(spark, tables_dir)
    products = dim_product(spark, tables_dir)
    fact = G.fact_sales(silver_sales(spark, tables_dir), products, customers)
    return {"dim_customers": customers, "dim_product": products, "fact_sales": fact}


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales fact: every clean order line with surrogate keys."""
    return star_tables(spark, tables_dir)["fact_sales"]


def enrich_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean customer with ERP birthdate, gender and country."""
    e = G.enrich_customers(*_customer_inputs(spark, tables_dir))
    return e.select("cst_id", "cst_key", "bdate", "gen", "cntry")


def enrich_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean product version with its category columns."""
    e = G.enrich_products(*_product_inputs(spark, tables_dir))
    return e.select("prd_id", "cat_id", "cat", "subcat", "maintenance")


def lookup_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean order line's natural keys beside the surrogate keys they resolve to."""
    customers = dim_customers(spark, tables_dir)
    products = dim_product(spark, tables_dir)
    r = G.resolve_keys(silver_sales(spark, tables_dir), products, customers)
    return r.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "product_key", "customer_key")


def fact_with_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows beside the natural keys of the clean line they came from."""
    customers = dim_customers(spark, tables_dir)
    products = dim_product(spark, tables_dir)
    return G.resolve_keys(silver_sales(spark, tables_dir), products, customers)


def fact_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with their product's category and number (NULL for an unresolved key)."""
    products = dim_product(spark, tables_dir)
    customers = dim_customers(spark, tables_dir)
    resolved = G.resolve_keys(
        silver_sales(spark, tables_dir), products, customers,
        product_columns=("category_name", "product_number"),
    )
    return G.fact_columns(resolved, "category_name", "product_number")


def fact_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with their customer's country (NULL for an unresolved key)."""
    products = dim_product(spark, tables_dir)
    customers = dim_customers(spark, tables_dir)
    resolved = G.resolve_keys(
        silver_sales(spark, tables_dir), products, customers, customer_columns=("country",)
    )
    return G.fact_columns(resolved, "country")
