"""Landing-line parsing on made-up delivered files.

Every file name, line and value below is invented for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.sources import landing as L

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)
SALES_HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def _lines(spark, files):
    rows = []
    line_id = 0
    for feed, name, received, lines in files:
        for no, text in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, feed, name, received, no, text))
    return spark.createDataFrame(
        rows, "line_id long, feed string, file_name string, received_at timestamp_ntz, line_no int, line string"
    )


def test_sales_lines_accept_reject_and_reasons(spark):
    long_name = "x" * 51
    files = [
        ("crm_sales", "crm_sales_20240229_000001.csv", T0, [
            "﻿" + SALES_HEADER,
            "SO1,PK-1,11000,20240101,20240105,20240110,20,2,10\r",
            "",
            "SO2,PK-1,,0,,-1,,0,\r",
            "SO3,PK-1,11000,2024010A,20240105,20240110,20,2,10",
            "SO4,PK-1,11000,20240101,20240105",
            'SO5,"PK,1",11000,20240101,20240105,20240110,20,2,10',
            f"SO6,{long_name},11000,20240101,20240105,20240110,20,2,10",
            "SO7,PK-1,99999999999,20240101,20240105,20240110,20,99999999999,10",
            "SO8, PK-1 ,-5,20240101,20240105,20240110,20,2,10",
        ]),
    ]
    classified = L.classify_lines(_lines(spark, files))
    reasons = {r.line_no: r.reason for r in classified.collect()}
    assert reasons == {
        2: None, 4: None, 5: "bad_value", 6: "field_count", 7: "field_count",
        8: "too_long", 9: "bad_value", 10: None,
    }
    typed = {r.sls_ord_num: r for r in L.typed_rows(classified, "crm_sales", origin=("line_no",)).collect()}
    assert typed["SO1"].sls_price == 10 and typed["SO1"].sls_order_dt == 20240101
    assert typed["SO2"].sls_cust_id is None and typed["SO2"].sls_order_dt == 0 and typed["SO2"].sls_due_dt == -1
    assert typed["SO8"].sls_prd_key == " PK-1 " and typed["SO8"].sls_cust_id == -5
    rejected = {r.line_no: (r.reason, r.line) for r in L.rejects(classified).collect()}
    assert rejected[5][0] == "bad_value"


def test_file_with_too_many_bad_lines_is_refused_and_redelivery_ignored(spark):
    bad = [f"SO{i},PK-1,11000,BAD,20240105,20240110,20,2,10" for i in range(11)]
    good = ["SO99,PK-1,11000,20240101,20240105,20240110,20,2,10"]
    files = [
        ("crm_sales", "crm_sales_20240301_000002.csv", T0, [SALES_HEADER] + good + bad),
        ("crm_sales", "crm_sales_20240301_000003.csv", T0, [SALES_HEADER] + good + bad[:10]),
        # The same file delivered again later: only the first delivery counts.
        ("crm_sales", "crm_sales_20240301_000003.csv", T0 + dt.timedelta(days=2), [SALES_HEADER] + bad),
    ]
    classified = L.classify_lines(_lines(spark, files)).collect()
    by_file = {}
    for r in classified:
        by_file.setdefault(r.file_name, []).append(r.reason)
    assert sorted(by_file["crm_sales_20240301_000002.csv"]) == ["bad_value"] * 11 + ["file_refused"]
    assert by_file["crm_sales_20240301_000003.csv"].count(None) == 1
    assert len(by_file["crm_sales_20240301_000003.csv"]) == 11


def test_dates_and_timestamps_of_other_feeds(spark):
    files = [
        ("crm_cust", "crm_cust_20240301_000004.csv", T0, [
            "cst_id,cst_key,cst_firstname,cst_lastname,cst_material_status,cst_gender,cst_create_date",
            "11000,CS0000011000, Ana ,Lopez,M,F,2024-02-29",
            "11001,CS0000011001,Bo,Li,S,M,2023-02-29",
            "11002,CS0000011002,Cy,Do,S,M,",
        ]),
        ("crm_prd", "crm_prd_20240301_000005.csv", T0, [
            "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
            "1,PT-CH-FR-1,Frame,10,M,2024-01-01,",
            "2,PT-CH-FR-1,Frame,10,M,2024-01-01 10:30:00,2024-13-01",
        ]),
        ("erp_cat", "erp_cat_20240301_000006.csv", T0, ["ID,CAT,SUBCAT,MAINTENANCE", "PT_CH,Parts,Chains,yes"]),
    ]
    classified = L.classify_lines(_lines(spark, files))
    reasons = {(r.feed, r.line_no): r.reason for r in classified.collect()}
    assert reasons == {
        ("crm_cust", 2): None, ("crm_cust", 3): "bad_value", ("crm_cust", 4): None,
        ("crm_prd", 2): None, ("crm_prd", 3): "bad_value", ("erp_cat", 2): None,
    }
    cust = {r.cst_id: r for r in L.typed_rows(classified, "crm_cust").collect()}
    assert cust[11000].cst_firstname == " Ana " and cust[11000].cst_create_date == dt.date(2024, 2, 29)
    assert cust[11002].cst_create_date is None
    prd = L.typed_rows(classified, "crm_prd").collect()
    assert prd[0].prd_start_dt == dt.datetime(2024, 1, 1) and prd[0].prd_end_dt is None


def test_a_number_before_a_stray_line_break_is_refused(spark):
    from starloom.sources.landing import INT_PATTERN

    values = spark.createDataFrame([("10",), ("-3",), ("10\r",), ("1\n",), ("x",)], "v string")
    assert [r[0] for r in values.select(F.col("v").rlike(INT_PATTERN)).collect()] == [True, True, False, False, False]
