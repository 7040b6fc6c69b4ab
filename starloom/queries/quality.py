"""Data-quality jobs over the raw, clean and star tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import quality as Q
from starloom.operators.intervals import overlapping_pairs
from starloom.operators.modeling import current_rows
from starloom.operators.profile import null_profile
from starloom.plans import gold as G
from starloom.plans import silver as S
from starloom.plans.tracing import trace_keys
from starloom.queries import star
from starloom.sources.schemas import RAW_TABLES
from starloom.sources.tables import read_raw, read_table

CLEAN_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
]


def dq_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customer ids occurring more than once, and the missing id."""
    raw = read_table(spark, tables_dir, "crm_cust_info")
    return Q.duplicate_or_null_keys(raw, "cst_id").select("cst_id", "n")


def dq_inspect_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw rows of customer ids that occur more than once."""
    raw = read_table(spark, tables_dir, "crm_cust_info")
    return Q.rows_for_repeated_keys(raw, "cst_id")


def dq_untrimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw first names carrying leading spaces."""
    raw = read_table(spark, tables_dir, "crm_cust_info")
    return Q.leading_spaces(raw, "cst_firstname").select("cst_id", "cst_firstname")


def dq_null_or_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product versions with a missing or negative cost."""
    raw = read_table(spark, tables_dir, "crm_prd_info")
    return Q.null_or_negative(raw, "prd_cost").select("prd_id", "prd_cost")


def dq_value_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw product-line codes, compared ignoring case and trailing spaces."""
    raw = read_table(spark, tables_dir, "crm_prd_info")
    return Q.value_domain(raw, "prd_line")


def dq_inverted_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product versions whose source end precedes their start."""
    raw = read_table(spark, tables_dir, "crm_prd_info")
    return Q.inverted_ranges(raw, "prd_start_dt", "prd_end_dt")


def dq_validity_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source end timestamp of each raw version beside the one rebuilt from the next version."""
    raw = S.with_next_version_start(read_table(spark, tables_dir, "crm_prd_info"))
    rebuilt = F.col("_next_start") - F.expr("INTERVAL 1 DAY")
    return raw.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt",
        rebuilt.cast("timestamp_ntz").alias("rebuilt_end_dt"),
    )


def dq_invalid_int_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw due dates that are not plausible yyyymmdd integers."""
    raw = read_table(spark, tables_dir, "crm_sales_details")
    return Q.invalid_int_dates(raw, "sls_due_dt")


def dq_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean order lines ordered after their ship or due date."""
    sales = star.silver_sales(spark, tables_dir)
    return Q.out_of_order(sales, "sls_order_dt", "sls_ship_dt", "sls_due_dt").select(*CLEAN_COLUMNS)


def dq_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clean measure triples still inconsistent or invalid after repair."""
    sales = star.silver_sales(spark, tables_dir)
    return Q.inconsistent_measures(sales, "sls_sales", "sls_quantity", "sls_price")


def dq_join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that the ERP joins turn into more than one row."""
    return Q.repeated_keys(star.enrich_customers(spark, tables_dir), "cst_id").select("cst_id", "n")


def dq_current_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product numbers with more than one current row after the category join."""
    prd = current_rows(star.silver_products(spark, tables_dir), "prd_end_dt")
    joined = G.enrich_products(prd, star.silver_categories(spark, tables_dir))
    return Q.duplicate_folded(joined, "prd_key")


def dq_unresolved_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys of order lines that find no dimension row, with the fact rows they orphan."""
    rows = star.fact_with_lines(spark, tables_dir)
    missing = F.array(
        F.when(F.col("product_key").isNull(), F.struct(F.lit("product").alias("side"), F.col("sls_prd_key").alias("natural_key"))),
        F.when(F.col("customer_key").isNull(), F.struct(F.lit("customer").alias("side"), F.col("sls_cust_id").cast("string").alias("natural_key"))),
    )
    return rows.select(F.inline(F.array_compact(missing))).groupBy("side", "natural_key").agg(F.count(F.lit(1)).alias("lines"))


def dq_missing_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product category ids that no category row carries."""
    prd = star.silver_products(spark, tables_dir)
    missing = Q.unmatched_keys(prd, "cat_id", star.silver_categories(spark, tables_dir), "id")
    return missing.groupBy("cat_id").agg(
        F.count_distinct("prd_key").alias("products"), F.count(F.lit(1)).alias("versions")
    )


def dq_overlapping_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of clean versions of one product history whose ranges overlap, and inverted versions."""
    prd = star.silver_products(spark, tables_dir)
    pairs = overlapping_pairs(prd, ["cat_id", "prd_key"], "prd_id", "prd_start_dt", "prd_end_dt")
    return pairs.select(F.col("id_a").alias("prd_id_a"), F.col("id_b").alias("prd_id_b"), "prd_key")


def dq_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines stored more than once, with their copies."""
    raw = read_table(spark, tables_dir, "crm_sales_details")
    return Q.repeated_rows(raw, "copies")


def dq_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and blank strings of every raw column."""
    raw = read_raw(spark, tables_dir)
    parts = [null_profile(raw[t], t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def _raw_and_clean_counts(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame, DataFrame]]:
    raw = read_raw(spark, tables_dir)
    clean = S.build_silver(raw, S.DEFAULT_AS_OF)
    return [(t, raw[t], clean[t]) for t in RAW_TABLES]


def dq_row_count_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw against clean row counts per table, with the expected clean count.

    Each table contributes two one-row aggregates (raw, clean); they are
    stacked and folded into one row per table.
    """
    parts = []
    for table, raw, clean in _raw_and_clean_counts(spark, tables_dir):
        expected = F.count_distinct("cst_id") if table == "crm_cust_info" else F.count(F.lit(1))
        parts.append(raw.agg(
            F.lit(table).alias("table_name"), F.lit("raw").alias("side"),
            F.count(F.lit(1)).alias("n"), expected.alias("expected"),
        ))
        parts.append(clean.agg(
            F.lit(table).alias("table_name"), F.lit("clean").alias("side"),
            F.count(F.lit(1)).alias("n"), F.lit(None).cast("long").alias("expected"),
        ))
    stacked = reduce(DataFrame.unionByName, parts)
    counts = stacked.groupBy("table_name").agg(
        F.max(F.when(F.col("side") == "raw", F.col("n"))).alias("raw_rows"),
        F.max(F.when(F.col("side") == "clean", F.col("n"))).alias("clean_rows"),
        F.max("expected").alias("expected_rows"),
    )
    return counts.select(
        "table_name", "raw_rows", "clean_rows", "expected_rows",
        (F.col("clean_rows") == F.col("expected_rows")).alias("ok"),
    )


def _checks(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "dq_duplicate_keys": dq_duplicate_keys(spark, tables_dir),
        "dq_untrimmed": dq_untrimmed(spark, tables_dir),
        "dq_null_or_negative": dq_null_or_negative(spark, tables_dir),
        "dq_value_domain": dq_value_domain(spark, tables_dir),
        "dq_inverted_ranges": dq_inverted_ranges(spark, tables_dir),
        "dq_invalid_int_dates": dq_invalid_int_dates(spark, tables_dir),
        "dq_date_order": dq_date_order(spark, tables_dir),
        "dq_measures": dq_measures(spark, tables_dir),
        "dq_join_fanout": dq_join_fanout(spark, tables_dir),
        "dq_current_unique": dq_current_unique(spark, tables_dir),
        "dq_unresolved_keys": dq_unresolved_keys(spark, tables_dir),
        "dq_missing_category": dq_missing_category(spark, tables_dir),
    }


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every data-quality check; a check passes when it finds nothing."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("check_name"), "rows", (F.col("rows") == 0).alias("passed")
        )
        for name, df in _checks(spark, tables_dir).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def dq_stray_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text values that start or end with white space, in all raw tables."""
    raw = read_raw(spark, tables_dir)
    return reduce(DataFrame.unionByName, [Q.stray_spaces(raw[t], t) for t in RAW_TABLES])


# Keys shown unless the caller names others.
CHOSEN_CUSTOMERS = (11003, 11190, 29466)
CHOSEN_PRODUCTS = ("AP-JA-PM-00000-48", "GR-MI-RK-00001-62")


def trace_chosen_keys(
    spark: SparkSession, tables_dir: str, customers: tuple[int, ...] = CHOSEN_CUSTOMERS, products: tuple[str, ...] = CHOSEN_PRODUCTS
) -> DataFrame:
    """Every raw row about chosen customers and products in all feeds, one row per chosen key and raw row."""
    return trace_keys(read_raw(spark, tables_dir), customers, products)
