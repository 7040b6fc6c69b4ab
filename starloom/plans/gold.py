"""Star-schema builds: customer and product dimensions and the sales fact.

The dimensions are numbered with gap-free surrogate keys
(:func:`starloom.operators.modeling.number_rows`); the numbered result is
materialised, so the fact built from it refers to exactly the published
numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleanse import fold, prefer
from starloom.operators.modeling import current_rows, lookup, number_rows

DIM_CUSTOMER_COLUMNS = [
    "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
]

DIM_PRODUCT_COLUMNS = [
    "product_id", "product_number", "product_name", "category_id", "category_name",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
]

FACT_COLUMNS = [
    "sales_order_number", "product_key", "customer_key", "order_date", "shipping_date",
    "due_date", "sale_amt", "quantity", "price",
]


def enrich_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Clean customers left-joined to every matching demographics and location row.

    Keys compare through :func:`fold`.  Output: the customer columns, then
    ``bdate``, ``gen`` (demographics) and ``cntry`` (location).
    """
    cust = customers.drop("dwh_create_date")
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    with_demo = lookup(cust, demo, fold("cst_key"), fold("_demo_cid"))
    with_loc = lookup(with_demo, loc, fold("cst_key"), fold("_loc_cid"))
    return with_loc.drop("_demo_cid", "_loc_cid")


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension's rows before numbering."""
    e = enrich_customers(customers, demographics, locations)
    return e.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension numbered by customer id, then the other columns (NULLs last)."""
    rows = customer_rows(customers, demographics, locations)
    order = [F.col(c).asc_nulls_last() for c in DIM_CUSTOMER_COLUMNS]
    return number_rows(rows, order, "customer_key")


def enrich_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions left-joined to every category row with a matching id."""
    cats = categories.select(F.col("id").alias("_cat_key"), "cat", "subcat", "maintenance")
    joined = lookup(products.drop("dwh_create_date"), cats, fold("cat_id"), fold("_cat_key"))
    return joined.drop("_cat_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension's rows before numbering: current versions only."""
    e = enrich_products(current_rows(products, "prd_end_dt"), categories)
    return e.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category_name"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered by start date, product number (ignoring
    case), product id and then the remaining columns, NULLs last."""
    rows = product_rows(products, categories)
    rest = [c for c in DIM_PRODUCT_COLUMNS if c not in ("start_date", "product_number", "product_id")]
    order = (
        [F.col("start_date").asc_nulls_last(), F.upper(F.col("product_number")).asc_nulls_last(),
         F.col("product_id").asc_nulls_last()]
        + [F.col(c).asc_nulls_last() for c in rest]
        + [F.col("product_number").asc_nulls_last()]
    )
    return number_rows(rows, order, "product_key").select("product_key", *DIM_PRODUCT_COLUMNS)


def resolve_keys(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    product_columns: tuple[str, ...] = (),
    customer_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Clean order lines with the dimension surrogate keys attached.

    Product numbers compare through :func:`fold`, customer ids exactly; an
    unmatched line keeps a NULL key and several matches multiply the line.
    ``product_columns`` / ``customer_columns`` name dimension attributes to
    carry along in the same join (so a report never joins the fact to a
    dimension a second time).
    """
    prod = products.select("product_key", F.col("product_number").alias("_prd_number"), *product_columns)
    cust = customers.select("customer_key", F.col("customer_id").alias("_cust_id"), *customer_columns)
    with_prod = lookup(sales, prod, fold("sls_prd_key"), fold("_prd_number"))
    with_cust = lookup(with_prod, cust, F.col("sls_cust_id"), F.col("_cust_id"))
    return with_cust.drop("_prd_number", "_cust_id")


def fact_columns(resolved: DataFrame, *extra: str) -> DataFrame:
    """The fact's columns (plus ``extra``) from resolved order lines."""
    return resolved.select(
        F.col("sls_ord_num").alias("sales_order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sale_amt"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *extra,
    )


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact: every clean line with natural keys replaced by surrogate keys."""
    return fact_columns(resolve_keys(sales, products, customers))


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three star tables from the clean tables (keyed by raw table name)."""
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = dim_product(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], products, customers)
    return {"dim_customers": customers, "dim_product": products, "fact_sales": fact}
