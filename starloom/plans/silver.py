"""Clean-layer builds: one pure function per raw table.

Each takes the raw DataFrame (and, where the rule needs it, the run's
``as_of`` date or load time) and returns the clean DataFrame in the clean
table's column order.  None of them writes anything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import cleanse as C
from starloom.functions.codes import CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE
from starloom.operators.modeling import WINDOW_GROUP_ROWS, end_before, latest_per_key, with_next

# Date against which future birthdates are judged when none is given.
DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Columns that break ties between customer rows of one id and one date.
CUSTOMER_TIEBREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gender"]


def load_time_column(load_time: dt.datetime | Column | None) -> Column:
    """The ``dwh_create_date`` value: a fixed load time, or now (no time zone)."""
    if load_time is None:
        return F.localtimestamp()
    if isinstance(load_time, Column):
        return load_time.cast("timestamp_ntz")
    return F.lit(load_time).cast("timestamp_ntz")


def with_load_time(df: DataFrame, load_time: dt.datetime | Column | None = None) -> DataFrame:
    """Stamp every row with ``dwh_create_date``, the load time of the run."""
    return df.withColumn("dwh_create_date", load_time_column(load_time))


def dedupe_customers(raw: DataFrame) -> DataFrame:
    """The whole newest raw row per customer id; rows without an id dropped."""
    return latest_per_key(raw, ["cst_id"], "cst_create_date", CUSTOMER_TIEBREAK)


def clean_customers(raw: DataFrame, load_time=None) -> DataFrame:
    """One row per customer id: names trimmed, status and gender decoded."""
    latest = dedupe_customers(raw)
    return latest.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        F.col("cst_key"),
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode("cst_material_status", MARITAL_STATUS).alias("cst_marital_status"),
        C.decode("cst_gender", CRM_GENDER).alias("cst_gndr"),
        F.col("cst_create_date"),
        load_time_column(load_time).alias("dwh_create_date"),
    )


def with_next_version_start(raw: DataFrame, max_group_rows: int = WINDOW_GROUP_ROWS) -> DataFrame:
    """Raw product versions with ``_next_start``, the next version's start.

    Versions are rows with the same full raw key, ordered by start timestamp
    then version id; it must run on the raw key, before the key is shortened.
    """
    return with_next(raw, ["prd_key"], ["prd_start_dt", "prd_id"], "prd_start_dt", "_next_start", max_group_rows)


def clean_products(raw: DataFrame, load_time=None, max_group_rows: int = WINDOW_GROUP_ROWS) -> DataFrame:
    """Every product version: key split, cost filled, line decoded, validity rebuilt."""
    staged = with_next_version_start(raw, max_group_rows)
    return staged.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("prd_key"),
        F.col("prd_nm"),
        C.fill_null("prd_cost", 0).cast("int").alias("prd_cost"),
        C.decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        end_before(F.col("_next_start")).alias("prd_end_dt"),
        load_time_column(load_time).alias("dwh_create_date"),
    )


def clean_sales(
    raw: DataFrame, load_time=None, on_invalid_date: str = "error", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every order line: integer dates parsed, amount and price repaired.

    A pure projection: no shuffle, one output row per input row.  Both repairs
    read the raw values.  ``keep`` names extra input columns to carry in front.
    """
    a, q, p = "sls_sales", "sls_quantity", "sls_price"
    return raw.select(
        *[F.col(c) for c in keep],
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        C.int_to_date("sls_order_dt", on_invalid_date).alias("sls_order_dt"),
        C.int_to_date("sls_ship_dt", on_invalid_date).alias("sls_ship_dt"),
        C.int_to_date("sls_due_dt", on_invalid_date).alias("sls_due_dt"),
        C.repair_amount(a, q, p).cast("int").alias("sls_sales"),
        F.col(q).cast("int").alias("sls_quantity"),
        C.repair_price(a, q, p).cast("int").alias("sls_price"),
        load_time_column(load_time).alias("dwh_create_date"),
    )


def clean_demographics(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, load_time=None) -> DataFrame:
    """Every demographics row: key prefix stripped, future birthdates nulled, gender decoded."""
    return raw.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_if_after("bdate", as_of).alias("bdate"),
        C.decode("gen", ERP_GENDER).alias("gen"),
        load_time_column(load_time).alias("dwh_create_date"),
    )


def clean_locations(raw: DataFrame, load_time=None) -> DataFrame:
    """Every location row: key hyphens removed, country standardised."""
    return raw.select(
        C.remove_chars("cid", "-").alias("cid"),
        C.standardize("cntry").alias("cntry"),
        load_time_column(load_time).alias("dwh_create_date"),
    )


def clean_categories(raw: DataFrame, load_time=None) -> DataFrame:
    """Categories copied unchanged, repeats and conflicting ids kept."""
    return raw.select(
        F.col("id"), F.col("cat"), F.col("subcat"), F.col("maintenance"),
        load_time_column(load_time).alias("dwh_create_date"),
    )


def silver_builds(
    raw: dict[str, DataFrame],
    as_of: dt.date = DEFAULT_AS_OF,
    load_time=None,
) -> dict[str, Callable[[], DataFrame]]:
    """What builds each clean table, keyed by the raw table name, in load order."""
    return {
        "crm_cust_info": lambda: clean_customers(raw["crm_cust_info"], load_time),
        "crm_prd_info": lambda: clean_products(raw["crm_prd_info"], load_time),
        "crm_sales_details": lambda: clean_sales(raw["crm_sales_details"], load_time),
        "erp_cust_az12": lambda: clean_demographics(raw["erp_cust_az12"], as_of, load_time),
        "erp_loc_a101": lambda: clean_locations(raw["erp_loc_a101"], load_time),
        "erp_px_cat_g1v2": lambda: clean_categories(raw["erp_px_cat_g1v2"], load_time),
    }


def build_silver(
    raw: dict[str, DataFrame],
    as_of: dt.date = DEFAULT_AS_OF,
    load_time=None,
) -> dict[str, DataFrame]:
    """All six clean tables, keyed by the raw table name, in load order."""
    return {table: build() for table, build in silver_builds(raw, as_of, load_time).items()}
