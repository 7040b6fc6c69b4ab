"""Fixed schemas of the raw (bronze), clean (silver) and star (gold) tables.

Nothing is inferred: every feed binds its fields by position to the column
list below, in file order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# --- raw tables, in file column order -------------------------------------

BRONZE = {
    "crm_cust_info": _struct(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_material_status", S), ("cst_gender", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _struct(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", TS), ("prd_end_dt", TS),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
        ("sls_order_dt", I), ("sls_ship_dt", I), ("sls_due_dt", I),
        ("sls_sales", I), ("sls_quantity", I), ("sls_price", I),
    ),
    "erp_cust_az12": _struct(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _struct(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _struct(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# --- clean tables -----------------------------------------------------------

SILVER = {
    "crm_cust_info": _struct(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
        ("dwh_create_date", TS),
    ),
    "crm_prd_info": _struct(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), ("dwh_create_date", TS),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L),
        ("sls_order_dt", D), ("sls_ship_dt", D), ("sls_due_dt", D),
        ("sls_sales", I), ("sls_quantity", I), ("sls_price", I), ("dwh_create_date", TS),
    ),
    "erp_cust_az12": _struct(("cid", S), ("bdate", D), ("gen", S), ("dwh_create_date", TS)),
    "erp_loc_a101": _struct(("cid", S), ("cntry", S), ("dwh_create_date", TS)),
    "erp_px_cat_g1v2": _struct(
        ("id", S), ("cat", S), ("subcat", S), ("maintenance", S), ("dwh_create_date", TS),
    ),
}

# --- star schema ------------------------------------------------------------

GOLD = {
    "dim_customers": _struct(
        ("customer_key", L), ("customer_id", L), ("customer_number", S),
        ("first_name", S), ("last_name", S), ("country", S), ("marital_status", S),
        ("gender", S), ("birthdate", D), ("create_date", D),
    ),
    "dim_product": _struct(
        ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
        ("category_id", S), ("category_name", S), ("subcategory", S), ("maintenance", S),
        ("cost", I), ("product_line", S), ("start_date", D),
    ),
    "fact_sales": _struct(
        ("sales_order_number", S), ("product_key", L), ("customer_key", L),
        ("order_date", D), ("shipping_date", D), ("due_date", D),
        ("sale_amt", I), ("quantity", I), ("price", I),
    ),
}

# Raw tables in load order: customers, products, sales, demographics,
# locations, categories.
RAW_TABLES = list(BRONZE)


@dataclass(frozen=True)
class Feed:
    """A delivered CSV feed: its name in the landing zone and its raw table."""

    name: str
    table: str

    @property
    def schema(self) -> T.StructType:
        return BRONZE[self.table]


# Landing-zone feed names and the raw table each one loads, in load order.
FEEDS = [
    Feed("crm_cust", "crm_cust_info"),
    Feed("crm_prd", "crm_prd_info"),
    Feed("crm_sales", "crm_sales_details"),
    Feed("erp_cust", "erp_cust_az12"),
    Feed("erp_loc", "erp_loc_a101"),
    Feed("erp_cat", "erp_px_cat_g1v2"),
]
FEED_BY_NAME = {f.name: f for f in FEEDS}
FEED_BY_TABLE = {f.table: f for f in FEEDS}

# Longest text a raw field may hold.
MAX_FIELD_CHARS = 50
