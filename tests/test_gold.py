"""Star-schema rules on hand-built rows.

The customers, products and sales below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators import quality as Q
from starloom.plans import gold as G
from starloom.plans import silver as S
from starloom.sources.schemas import BRONZE

D = dt.date


def _raw(spark, table, rows):
    return spark.createDataFrame(rows, BRONZE[table])


def test_fanout_multiplies_dimension_rows_and_sales(spark):
    cust = S.clean_customers(_raw(spark, "crm_cust_info", [
        (1, "CS1", "Ana", "A", "M", "F", D(2024, 1, 1)),
        (2, "CS2", "Bo", "B", "S", None, D(2024, 1, 1)),
        (3, "CS3", "Cy", "C", "S", "x", D(2024, 1, 1)),
    ]))
    demo = S.clean_demographics(_raw(spark, "erp_cust_az12", [
        ("NASCS2", D(1990, 1, 1), "Male"),
        ("cs3 ", D(3000, 1, 1), "female"),
    ]))
    loc = S.clean_locations(_raw(spark, "erp_loc_a101", [
        ("CS-1", "DE"), ("CS1", "USA "), ("CS-2", None),
    ]))
    dim = G.dim_customers(cust, demo, loc)
    rows = sorted((r.customer_id, r.country, r.gender, r.birthdate, r.customer_key) for r in dim.collect())
    assert rows == [
        (1, "Germany", "Female", None, 1),
        (1, "United States", "Female", None, 2),
        (2, "n/a", "Male", D(1990, 1, 1), 3),
        (3, None, "Female", None, 4),
    ]
    fanout = Q.repeated_keys(G.enrich_customers(cust, demo, loc), "cst_id").collect()
    assert [(r.cst_id, r.n) for r in fanout] == [(1, 2)]

    prod = G.dim_product(S.clean_products(_raw(spark, "crm_prd_info", [
        (10, "AB-CD-P-1", "Pedal", 5, "M", dt.datetime(2020, 1, 1), None),
    ])), S.clean_categories(_raw(spark, "erp_px_cat_g1v2", [("AB_CD", "Parts", "Pedals", "Yes")])))
    sales = S.clean_sales(_raw(spark, "crm_sales_details", [
        ("SO1", "p-1 ", 1, 20240101, 20240102, 20240103, 10, 2, 5),
        ("SO2", "P-9", 2, 20240101, 20240102, 20240103, 10, 2, 5),
        ("SO3", "P-1", 99, 0, 20240102, 20240103, 10, 2, 5),
    ]))
    fact = G.fact_sales(sales, prod, dim)
    got = sorted((r.sales_order_number, r.product_key, r.customer_key) for r in fact.collect())
    assert got == [("SO1", 1, 1), ("SO1", 1, 2), ("SO2", None, 3), ("SO3", 1, None)]


def test_product_number_under_two_categories_has_two_current_rows(spark):
    raw = _raw(spark, "crm_prd_info", [
        (1, "AA-AA-X", "x", None, "m ", dt.datetime(2020, 1, 1), dt.datetime(2019, 1, 1)),
        (2, "AA-AA-X", "x", 3, "r", dt.datetime(2021, 1, 1, 8, 30), None),
        (3, "BB-BB-X", "x", -1, None, dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1)),
        (4, "BB-BB-X", "x", 2, "T", dt.datetime(2020, 6, 1), None),
    ])
    prd = S.clean_products(raw)
    ends = {r.prd_id: (r.prd_start_dt, r.prd_end_dt, r.prd_cost, r.prd_line) for r in prd.collect()}
    assert ends == {
        1: (D(2020, 1, 1), D(2020, 12, 31), 0, "Mountian"),
        2: (D(2021, 1, 1), None, 3, "Road"),
        3: (D(2020, 6, 1), D(2020, 5, 31), -1, "n/a"),
        4: (D(2020, 6, 1), None, 2, "Touring"),
    }
    cats = S.clean_categories(_raw(spark, "erp_px_cat_g1v2", [("AA_AA", "A", "a", "No")]))
    dup = Q.duplicate_folded(G.enrich_products(prd.where(F.col("prd_end_dt").isNull()), cats), "prd_key").collect()
    assert [(r.prd_key, r.n) for r in dup] == [("X", 2)]


def test_latest_customer_row_wins_even_with_null_fields(spark):
    raw = _raw(spark, "crm_cust_info", [
        (7, "CS7", " Old ", "Name", "S", "F", D(2024, 1, 1)),
        (7, "CS7", None, None, None, None, D(2024, 2, 1)),
        (7, "CS7", "Nulldate", "X", "M", "M", None),
        (None, "PO1", None, None, None, None, None),
    ])
    got = [tuple(r) for r in S.clean_customers(raw).drop("dwh_create_date").collect()]
    assert got == [(7, "CS7", None, None, "n/a", "n/a", D(2024, 2, 1))]


def test_untrimmed_reports_leading_spaces_only(spark):
    raw = _raw(spark, "crm_cust_info", [
        (1, "K", " Al", None, None, None, None),
        (2, "K", "Al ", None, None, None, None),
        (3, "K", "\tAl", None, None, None, None),
        (4, "K", None, None, None, None, None),
    ])
    assert [r.cst_id for r in Q.leading_spaces(raw, "cst_firstname").collect()] == [1]
