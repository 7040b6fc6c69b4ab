"""What a task gets doesn't grow with the table."""

from __future__ import annotations

import re

import pytest

from starloom.operators import modeling
from starloom.operators.quality import repeated_rows
from starloom.plans import baskets, customers, reports
from starloom.streaming.sessions import sessions


@pytest.fixture
def small_parts(monkeypatch):
    """Parts of about ten rows."""
    monkeypatch.setattr(modeling, "TASK_ROWS", 10)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _parts(df) -> list[int]:
    """Into how many parts the plan spreads rows by key."""
    return [int(n) for n in re.findall(r"RepartitionByExpression \[.*?\], (\d+)", _plan(df))]


@pytest.mark.parametrize("rows", [40, 400])
def test_order_lines_are_summed_in_parts_before_they_meet_customers(spark, small_parts, monkeypatch, rows):
    stored = []
    monkeypatch.setattr(customers, "materialize", lambda df: stored.append(df) or df)
    sales = spark.range(rows).selectExpr(
        "id % 7 AS sls_cust_id", "concat('SO', id div 2) AS sls_ord_num", "date'2024-01-01' AS sls_order_dt", "1 AS sls_sales")
    ids = spark.range(5).withColumnRenamed("id", "cst_id")
    assert sum(r.revenue for r in customers.rfm_scores(sales, ids).collect()) == sales.where("sls_cust_id < 5").count()
    for df in (stored[0], customers.cohort_retention(sales, ids)):
        assert _parts(df) == [rows // 10] and "LeftSemi" not in _plan(df)


@pytest.mark.parametrize("rows", [40, 400])
def test_repeated_rows_are_counted_in_parts(spark, small_parts, rows):
    lines = spark.range(rows).selectExpr("nullif(id % 29, 3) AS a", "'x' AS b")
    counts = repeated_rows(lines)
    assert _parts(counts) == [rows // 10]
    assert sum(r.copies for r in counts.collect()) == (22 if rows == 40 else 400)


def test_only_large_orders_are_paired_by_a_join(spark, monkeypatch):
    """The products of a usual order are brought together once and paired in place."""
    stored = []
    monkeypatch.setattr(baskets, "materialize", lambda df: stored.append(df) or df)
    lines = spark.range(60).selectExpr("concat('SO', id div 3) AS sls_ord_num", "concat('P', id % 3) AS sls_prd_key")
    large = spark.range(12).selectExpr("'SO-large' AS sls_ord_num", "concat('P', id) AS sls_prd_key")
    pairs = {(r.product_a, r.product_b): r.orders_together for r in baskets.bought_together(lines.unionByName(large), paired_items=5).collect()}
    assert len(pairs) == 66 and pairs["P0", "P1"] == 21 and pairs["P10", "P11"] == 1
    assert {r.order_number for r in stored[-1].collect()} == {"SO-large"}


@pytest.mark.parametrize("rows", [40, 400])
def test_margins_are_summed_in_parts(spark, small_parts, rows):
    sales = spark.range(rows).selectExpr(
        "concat('p', id % 20) AS sls_prd_key", "date'2024-01-01' AS sls_order_dt", "5 AS sls_sales", "1 AS sls_quantity")
    products = spark.range(20).selectExpr(
        "id AS prd_id", "concat('P', id) AS prd_key", "'C' AS cat_id", "2 AS prd_cost", "date'2023-01-01' AS prd_start_dt", "CAST(NULL AS date) AS prd_end_dt")
    margins = reports.margin_by_category_month(sales, products)
    assert _parts(margins) == [rows // 10]
    assert [r.margin for r in margins.collect()] == [3 * rows]


@pytest.mark.parametrize("rows", [40, 400])
def test_orders_of_one_customer_are_spread_before_sessions_are_built(spark, small_parts, rows):
    sums = spark.range(rows).selectExpr(
        "id DIV 1000 + 7 AS customer_id", "date_add(date'2024-01-01', CAST(id % 4 AS int)) AS order_date", "concat('SO', id) AS order_number", "1L AS lines", "2L AS amount")
    found = sessions(sums, spark.createDataFrame([(7,)], "cst_id long"))
    assert [tuple(r)[3:] for r in found.collect()] == [(rows, rows, 2 * rows)]
    assert _parts(found) == [rows // 10] * 2 and "LeftSemi" not in _plan(found)
    keys = re.findall(r"RepartitionByExpression \[(.*?)\]", _plan(found))
    assert [re.findall(r"[a-z_]+(?=#)", k) for k in keys] == [["customer_id"], ["customer_id", "order_number"]]
