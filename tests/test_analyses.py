"""Customer, order and landing analyses on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from starloom.operators.quality import stray_spaces
from starloom.plans import customers as C
from starloom.plans import orders as O
from starloom.plans.tracing import trace_keys
from starloom.queries.landing import late_files
from starloom.sources.schemas import BRONZE

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _raw(spark, table, rows):
    return spark.createDataFrame(rows, BRONZE[table])


SALES = "sls_ord_num string, sls_cust_id long, sls_order_dt date, sls_sales int"


def test_changes_between_records(spark):
    raw = _raw(spark, "crm_cust_info", [
        (1, "K1", "Ann", "Lee", "S", "F", D(2024, 1, 1)),
        (1, "K1", "Ann", "Lee", "S", "F", D(2024, 1, 1)),
        (1, "k1 ", "Ann", None, "M", "F", D(2024, 2, 1)),
        (1, "K1", "Anna", None, "M", "F", None),
        (2, "K2", "Bo", "Ek", "S", "M", None),
        (None, "K3", "Cy", "Oh", "S", "M", None),
    ])
    assert _rows(C.customer_changes(raw)) == sorted([
        (1, 2, "cst_firstname", "Anna", "Ann", None, D(2024, 1, 1)),
        (1, 2, "cst_lastname", None, "Lee", None, D(2024, 1, 1)),
        (1, 2, "cst_material_status", "M", "S", None, D(2024, 1, 1)),
        (1, 3, "cst_lastname", "Lee", None, D(2024, 1, 1), D(2024, 2, 1)),
        (1, 3, "cst_material_status", "S", "M", D(2024, 1, 1), D(2024, 2, 1)),
    ], key=str)


def test_one_golden_record_per_key(spark):
    customers = spark.createDataFrame(
        [(7, "a1", "Ann", "Lee", "n/a"), (3, "A1 ", "Bo", "Ek", "n/a"), (9, "B2", "Cy", "Oh", "Male")],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_gndr string")
    people = spark.createDataFrame(
        [("A1", D(1990, 1, 1), "Female"), ("A1", D(1980, 1, 1), "Female"), ("A1", None, "n/a"), ("A1", None, "n/a"), ("C3", None, "n/a")],
        "cid string, bdate date, gen string")
    places = spark.createDataFrame([("B2", "Germany"), ("B2", "France"), ("B2", "Germany"), ("C3", "n/a")], "cid string, cntry string")
    assert _rows(C.golden_records(customers, people, places)) == [
        ("A1", True, True, False, 3, "Bo", "Ek", "Female", D(1980, 1, 1), None, 1),
        ("B2", True, False, True, 9, "Cy", "Oh", "Male", None, "Germany", 1),
        ("C3", False, True, True, None, None, None, "n/a", None, "n/a", 0),
    ]


def test_scores_count_lower_values(spark):
    rows = [(f"o{c}-{k}", c, D(2024, 1, 1 + c % 4), 10 * (c % 7)) for c in range(1, 24) for k in range(1 + c % 3)]
    rows += [("x", 99, D(2024, 1, 1), 5), ("y", 1, None, 500), ("z", None, D(2024, 1, 1), 5)]
    ids = spark.createDataFrame([(c,) for c in range(1, 30)], "cst_id long")
    got = C.rfm_scores(spark.createDataFrame(rows, SALES), ids).collect()
    assert sorted(r["cst_id"] for r in got) == list(range(1, 24))
    for value, score in (("last_order_date", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        for r in got:
            assert r[score] == 1 + 5 * sum(o[value] < r[value] for o in got) // len(got)
    assert C.rfm_scores(spark.createDataFrame([], SALES), ids).collect() == []


def test_retention_of_cohorts(spark):
    sales = spark.createDataFrame([
        ("a", 1, D(2023, 12, 5), 10), ("b", 1, D(2024, 2, 1), None), ("b", 1, D(2024, 2, 9), 7),
        ("c", 2, D(2023, 12, 31), 1), ("d", 3, D(2024, 2, 1), 4), ("e", 8, D(2023, 1, 1), 4), ("f", 2, None, 4),
    ], SALES)
    ids = spark.createDataFrame([(1,), (2,), (3,)], "cst_id long")
    assert _rows(C.cohort_retention(sales, ids)) == [
        (D(2023, 12, 1), 0, 2, 2, 1.0, 11), (D(2023, 12, 1), 2, 2, 1, 0.5, 7), (D(2024, 2, 1), 0, 1, 1, 1.0, 4),
    ]


def test_order_headers_flag_conflicts(spark):
    line = ("O1", "P", 5, 20240105, 20240107, 20240110, 20, 2, 10)
    raw = _raw(spark, "crm_sales_details", [
        line, line, ("O1", "Q", 6, 20240104, 0, 20240110, 10, 1, 10), ("O2", "P", None, 0, 0, 0, 30, 1, 30)])
    assert _rows(O.order_headers(raw)) == [
        ("O1", 3, 1, None, D(2024, 1, 4), D(2024, 1, 7), D(2024, 1, 10), 5, 50, True, True, False, False),
        ("O2", 1, 0, None, None, None, None, 1, 30, False, False, False, False),
    ]


def test_revenue_adds_up_over_arrivals(spark):
    sales = spark.createDataFrame([
        (D(2024, 1, 3), dt.datetime(2024, 1, 9), 30), (D(2024, 1, 4), dt.datetime(2024, 3, 9), 10),
        (None, dt.datetime(2024, 1, 9), None),
    ], "sls_order_dt date, received_at timestamp_ntz, sls_sales int")
    assert _rows(O.revenue_by_arrival(sales)) == sorted([
        (D(2024, 1, 1), D(2024, 1, 1), 1, 30, 1, 30, 0.75), (D(2024, 1, 1), D(2024, 3, 1), 1, 10, 2, 40, 1.0),
        (None, D(2024, 1, 1), 1, 0, 1, 0, None),
    ], key=str)


def test_late_redelivered_and_refused_files(spark):
    inventory = spark.createDataFrame(
        [("f", 1, D(2024, 1, 5), 1, 9, 0), ("f", 2, D(2024, 1, 9), 2, 20, 20), ("f", 1, None, None, 3, 10)],
        "feed string, deliveries long, business_date date, days_late int, data_lines long, rejected long")
    assert _rows(late_files(inventory)) == sorted([
        ("f", D(2024, 1, 1), 2, 29, 1, 20, 1, 20, 1, 20), ("f", None, 1, 3, 0, 0, 0, 0, 0, 0)], key=str)


def test_stray_spaces(spark):
    df = spark.createDataFrame([(" a", 1), (" a", 2), ("b\t", 3), (" ", 4), ("a b", 5), ("", 6), (None, 7)], "s string, n int")
    assert _rows(stray_spaces(df, "t")) == sorted([
        ("t", "s", " a", 2, True, False), ("t", "s", "b\t", 1, False, True), ("t", "s", " ", 1, True, True)], key=str)


def test_rows_of_chosen_keys(spark):
    raw = {
        "crm_cust_info": _raw(spark, "crm_cust_info", [(1, "CS1", "Ann", None, "S", "F", D(2024, 1, 1)), (2, "CS2", "Bo", "Ek", "S", "M", None)]),
        "crm_prd_info": _raw(spark, "crm_prd_info", [(5, "AB-CD-p1 ", "Bike", None, "R", dt.datetime(2024, 1, 1), None)]),
        "crm_sales_details": _raw(spark, "crm_sales_details", [("O1", "P1", 1, 20240105, 0, 0, 20, 2, 10)]),
        "erp_cust_az12": _raw(spark, "erp_cust_az12", [("NAScs1", None, "F"), ("NASCS2", None, "M")]),
        "erp_loc_a101": _raw(spark, "erp_loc_a101", [("CS-1", "DE")]),
    }
    assert _rows(trace_keys(raw, [1], ["AB-CD-P1"])) == sorted([
        ("1", "crm_cust_info", "1,CS1,Ann,,S,F,2024-01-01"), ("1", "crm_sales_details", "O1,P1,1,20240105,0,0,20,2,10"),
        ("1", "erp_cust_az12", "NAScs1,,F"), ("1", "erp_loc_a101", "CS-1,DE"),
        ("AB-CD-P1", "crm_prd_info", "5,AB-CD-p1 ,Bike,,R,2024-01-01 00:00:00,"),
        ("AB-CD-P1", "crm_sales_details", "O1,P1,1,20240105,0,0,20,2,10"),
    ], key=str)
