"""Growing stars, sessions, load comparisons and profiles on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starloom.plans.load_diff import LoadDigest, changed_records
from starloom.plans.orders import costs_as_known, shipping_backlog
from starloom.plans.period_profiles import file_summaries, profile_period, trailing_profiles
from starloom.plans.reports import revenue_cube
from starloom.plans.star_increments import GrowingStar
from starloom.sources.schemas import BRONZE
from starloom.streaming.sessions import SUMS, SessionTables, order_sums, sessions, start_sessions, stored_sessions

D = dt.date


def _delivered(spark, files):
    """Landing lines of (feed, number, arrival, data lines)."""
    rows = [
        (feed, f"{feed}_20240101_{n:06d}.csv", dt.datetime.combine(day, dt.time(9)), k, line)
        for feed, n, day, lines in files for k, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "feed string, file_name string, received_at timestamp_ntz, line_no int, line string")


def test_keys_last_while_late_customers_arrive(spark, tmp_path):
    files = [
        ("crm_cust", 1, D(2024, 1, 5), ["20,K,Ann,Lee,S,F,2024-01-01", "bad"]), ("crm_prd", 1, D(2024, 1, 5), ["1,AB-CD-p1,Bike,5,R,2024-01-01,"]),
        ("crm_sales", 1, D(2024, 1, 6), ["O1,P1 ,10,20240105,0,0,20,2,10", "O2,P2,20,20240105,0,0,20,2,10", "O3,,,20240105,0,0,20,2,10"]),
        ("crm_cust", 2, D(2024, 2, 5), ["10,K,Bo,Ek,S,M,2024-01-01", "5,K,Cy,Oh,S,M,2024-01-01", "20,K,Ann,Lee,M,F,2024-02-01"]),
        ("crm_sales", 1, D(2024, 2, 6), ["O1,P1,10,20240105,0,0,20,2,10"]),
        ("crm_prd", 2, D(2024, 3, 5), ["2,AB-CD-P2,Bell,5,R,2024-01-01,", "3,AB-CD-A,Hat,5,R,2024-01-01,"]),
    ]
    monthly, at_once = GrowingStar(spark, f"{tmp_path}/monthly"), GrowingStar(spark, f"{tmp_path}/once")

    def keys(star):
        return sorted((r["sales_order_number"], r["customer_key"], r["product_key"]) for r in star.fact().collect())

    seen = []
    for month in (1, 2, 3):
        assert monthly.refresh(_delivered(spark, [f for f in files if f[2].month <= month])) == month
        seen.append(keys(monthly))
    assert seen == [
        [("O1", None, 1), ("O2", 1, None), ("O3", None, None)], [("O1", 3, 1), ("O2", 1, None), ("O3", None, None)], [("O1", 3, 1), ("O2", 1, 3), ("O3", None, None)]]
    assert monthly.refresh(_delivered(spark, files)) == 3  # nothing is left to take
    at_once.refresh(_delivered(spark, files))
    assert keys(at_once) == keys(monthly) == seen[-1]
    assert monthly.table("quarantine").count() == 1
    assert sorted((r["customer_key"], r["cst_id"]) for r in monthly.table("customers").collect()) == [(1, 20), (1, 20), (2, 5), (3, 10)]


def test_costs_follow_what_was_known(spark):
    rng = random.Random(9)
    rows = [
        (f"f{n % 7}", n, dt.datetime(2024, 1, 1 + 3 * (n % 7), 9), rng.choice([None, n]), rng.choice(["A", "B", None]), rng.choice([None, n]), dt.datetime(2023, 1, rng.randint(1, 9), rng.choice([0, 12])))
        for n in range(40)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp_ntz, prd_id long, prd_key string, prd_cost int, prd_start_dt timestamp_ntz")
    found = costs_as_known(df).collect()
    for key in "AB":
        own = sorted((r for r in rows if r[4] == key), key=lambda r: (r[6], r[3] is None, r[3] or 0, r[0], r[1]))
        for known in (D(2023, 12, 31) + dt.timedelta(n) for n in range(25)):
            for valid in (D(2022, 12, 31) + dt.timedelta(n) for n in range(12)):
                holding = [r["line_no"] for r in found if r["product_key"] == key and r["valid_from"] <= valid <= (r["valid_to"] or valid) and r["known_from"] <= known <= (r["known_to"] or known)]
                assert holding == [r[1] for r in own if r[2].date() <= known and r[6].date() <= valid][-1:]


def test_only_differing_groups_are_opened(spark):
    old = spark.range(1000).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    new = old.where("k != 7").withColumn("v", F.when(F.col("k") == 8, None).otherwise(F.col("v")))
    new = new.union(spark.createDataFrame([(None, "n"), (None, "n"), (9, "x")], "k long, v string"))
    before, after = LoadDigest.of(old, "k"), LoadDigest.of(new, "k")
    changes = changed_records(before, after)
    assert {tuple(r) for r in changes.collect()} == {("7", "removed", 1, 0), ("8", "changed", 1, 1), ("9", "changed", 1, 2), (None, "added", 0, 2)}
    differing = [g for g in before.groups if before.groups[g] != after.groups.get(g)]
    assert len(differing) <= 4 < len(before.groups)
    assert "PartitionFilters: [row_group" in changes._jdf.queryExecution().toString().replace("isnotnull(row_group", "row_group")
    assert changed_records(before, before).count() == 0


def test_sessions_from_a_restarted_stream(spark, tmp_path):
    rng = random.Random(3)
    days = [20240101 + 100 * rng.randrange(12) + rng.randrange(28) for _ in range(120)]
    rows = [(f"O{n % 50}", "P", rng.choice([1, 2, 3, None]), rng.choice([day, day, 0]), 0, 0, 10, 1, 10) for n, day in enumerate(days)]
    lines = spark.createDataFrame(rows, BRONZE["crm_sales_details"])
    customers = spark.createDataFrame([(1,), (2,)], "cst_id long")
    tables = SessionTables(f"{tmp_path}/tables")
    for part in (rows[:40], rows[40:]):
        spark.createDataFrame(part, lines.schema).repartition(3).write.mode("append").parquet(f"{tmp_path}/lines")
        start_sessions(spark, f"{tmp_path}/lines", tables, files_per_batch=2).awaitTermination()
    streamed = sorted(map(tuple, stored_sessions(spark, tables, customers).collect()))
    assert streamed == sorted(map(tuple, sessions(order_sums(lines), customers).collect()))
    assert sum(r[4] for r in streamed) == sum(r[2] in (1, 2) and r[3] > 0 for r in rows)
    for (a, _, last, *_), (b, first, *_) in zip(streamed, streamed[1:]):
        assert a != b or (first - last).days > 30


def test_an_order_counts_once_in_each_of_its_sessions(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 4), D(2024, 1, 1) + dt.timedelta(rng.randrange(500)), f"O{rng.randrange(12)}", rng.randint(1, 3), rng.randint(0, 9)) for _ in range(150)]
    expected = []
    for customer in (1, 2, 3):
        runs = []
        for row in sorted(r for r in rows if r[0] == customer):
            if not runs or (row[1] - runs[-1][-1][1]).days > 30:
                runs.append([])
            runs[-1].append(row)
        expected += [(customer, run[0][1], run[-1][1], len({r[2] for r in run}), sum(r[3] for r in run), sum(r[4] for r in run)) for run in runs]
    found = sessions(spark.createDataFrame(rows, SUMS), spark.createDataFrame([(1,), (2,), (3,), (3,), (9,)], "cst_id long"))
    assert sorted(map(tuple, found.collect())) == expected


def test_profiles_come_from_summaries(spark):
    rows = [(f"f{n % 4}", D(2024, 1 + n % 4, 5) if n % 4 < 3 else None, n % 300, f"p{n % 50}", n) for n in range(4000)]
    lines = spark.createDataFrame(rows, "file_name string, day date, sls_cust_id long, sls_prd_key string, sls_sales int")
    summaries = file_summaries(lines, F.col("day"))
    two = profile_period(summaries, D(2024, 1, 1), D(2024, 2, 1)).first()
    assert (two["files"], two["lines"]) == (2, 2000)
    assert two["customers_estimate"] == pytest.approx(150, rel=0.05) and two["products_estimate"] == pytest.approx(50, rel=0.05)
    assert two["amount_p50"] == pytest.approx(2000, abs=40) and two["amount_p99"] == pytest.approx(3960, abs=40)
    assert profile_period(summaries, D(2020, 1, 1), D(2020, 2, 1)).count() == 0
    assert {r["last_month"]: r["files"] for r in trailing_profiles(summaries, 2).collect()} == {D(2024, 1, 1): 1, D(2024, 2, 1): 2, D(2024, 3, 1): 2}


def test_backlog_by_day(spark):
    rows = [(D(2024, 1, 1), D(2024, 1, 4), D(2024, 1, 1), 10), (D(2024, 1, 2), D(2024, 1, 3), None, None), (D(2024, 1, 6), D(2024, 1, 7), D(2024, 1, 9), 5), (D(2024, 1, 9), D(2024, 1, 9), None, 1), (None, D(2024, 1, 9), None, 1)]
    sales = spark.createDataFrame(rows, "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int")
    assert [tuple(r)[1:] for r in shipping_backlog(sales).orderBy("day").collect()] == [(1, 10, 0), (2, 10, 1), (1, 10, 1), (0, 0, 0), (0, 0, 0), (1, 5, 0)]
    assert shipping_backlog(sales.limit(0)).count() == 0


def test_subtotals_count_customers_once(spark):
    rows = [("DE", "Bikes", D(2024, 1, 1), 1, 10), ("DE", None, D(2024, 5, 1), 1, None), ("FR", "Bikes", None, 2, 5), (None, None, None, None, 1)]
    fact = spark.createDataFrame(rows, "country string, category_name string, order_date date, customer_id long, sale_amt int")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in revenue_cube(fact).collect()}
    assert got[False, False, False, None, None, None] == (4, 2, 16)
    assert got[True, False, False, "DE", None, None] == (2, 1, 10)
    assert got[True, False, False, None, None, None] == (1, 0, 1)
    assert got[False, True, True, None, None, 2024] == (1, 1, 0)
