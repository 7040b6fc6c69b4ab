"""Approximate analytics stay within their error bounds of the exact answers."""

from __future__ import annotations

import os

import duckdb

from starloom.queries import reports, star


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.sql(sql).fetchall()


def test_column_profile_distincts_within_five_percent(spark, mid_dir):
    got = reports.approx_column_profile(spark, mid_dir).collect()
    assert len(got) == 7 + 7 + 9 + 3 + 2 + 4
    for r in got:
        exact_rows, exact_nulls, exact_distinct = _duck(
            mid_dir,
            f"SELECT count(*), count(*) - count({r.column_name}), count(DISTINCT {r.column_name}) FROM {r.table_name}",
        )[0]
        assert (r.rows, r.nulls) == (exact_rows, exact_nulls), (r.table_name, r.column_name)
        assert abs(r.distinct_estimate - exact_distinct) <= 0.05 * exact_distinct, (r.table_name, r.column_name)


def test_customers_by_month_within_five_percent(spark, mid_dir):
    sales = star.silver_sales(spark, mid_dir).where("sls_order_dt IS NOT NULL")
    got = {
        r.order_month: (r.lines, r.customers_estimate)
        for r in reports.approx_distinct_customers_by_month(spark, mid_dir).collect()
    }
    rows = sales.selectExpr("trunc(sls_order_dt, 'month') AS m", "sls_cust_id").collect()
    lines, custs = {}, {}
    for m, c in rows:
        lines[m] = lines.get(m, 0) + 1
        if c is not None:
            custs.setdefault(m, set()).add(c)
    assert set(got) == set(lines)
    for m, (n, est) in got.items():
        exact = len(custs.get(m, ()))
        assert n == lines[m]
        assert abs(est - exact) <= 0.05 * exact


def test_amount_quantiles_within_rank_error(spark, mid_dir):
    fact = star.fact_with_products(spark, mid_dir).where("sale_amt IS NOT NULL")
    values = {}
    for cat, amt in fact.select("category_name", "sale_amt").collect():
        values.setdefault(cat, []).append(amt)
    got = reports.approx_amount_quantiles(spark, mid_dir).collect()
    assert {r.category_name for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.category_name])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.category_name, q, v)


def test_heavy_hitters(spark, mid_dir):
    exact = dict(_duck(mid_dir, "SELECT upper(rtrim(sls_prd_key, ' ')), count(*) FROM crm_sales_details GROUP BY 1"))
    total = sum(exact.values())
    got = {r.product_number: r.lines_estimate for r in reports.approx_top_products(spark, mid_dir).collect()}
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * total
