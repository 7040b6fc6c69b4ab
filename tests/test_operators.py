"""Relational operators against brute-force versions on built rows."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.intervals import overlapping_pairs
from starloom.operators.modeling import latest_per_key, lookup, materialize, number_rows, temporary_tables, with_next
from starloom.operators.profile import distinct_profile, null_profile
from starloom.queries import star


def test_latest_per_key_keeps_whole_newest_row(spark):
    rows = [
        (1, "a", dt.date(2024, 1, 1)),
        (1, None, dt.date(2024, 2, 1)),
        (1, "c", None),
        (2, "b", None),
        (2, "a", None),
        (None, "z", dt.date(2030, 1, 1)),
        (3, "x", dt.date(2024, 5, 5)),
        (3, "x", dt.date(2024, 5, 5)),
    ]
    df = spark.createDataFrame(rows, "id long, name string, d date")
    got = sorted(tuple(r) for r in latest_per_key(df, ["id"], "d", ["name"]).collect())
    assert got == [(1, None, dt.date(2024, 2, 1)), (2, "a", None), (3, "x", dt.date(2024, 5, 5))]


def test_latest_per_key_matches_window_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = 7 if i % 3 == 0 else rng.randint(1, 300)
        d = None if rng.random() < 0.1 else dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 30))
        rows.append((key, rng.choice(["a", "b", None, "c"]), d, i))
    df = spark.createDataFrame(rows, "id long, name string, d date, seq long").repartition(6)
    got = sorted(tuple(r) for r in latest_per_key(df, ["id"], "d", ["name", "seq"]).collect())
    w = Window.partitionBy("id").orderBy(
        F.col("d").desc_nulls_last(), F.col("name").asc_nulls_last(), F.col("seq").asc_nulls_last()
    )
    ref = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    assert got == sorted(tuple(r) for r in ref.collect())


def test_number_rows_is_gap_free_under_any_partitioning(spark):
    rng = random.Random(5)
    values = [f"SO{rng.randint(0, 10**6):07d}" for _ in range(5000)]
    base = spark.createDataFrame([(v,) for v in values], "k string").distinct()
    expected = {v: i + 1 for i, v in enumerate(sorted(set(values)))}
    for parts in (1, 3, 17):
        numbered = number_rows(base.repartition(parts), [F.col("k").asc()], "n")
        got = {r.k: r.n for r in numbered.collect()}
        assert got == expected


@pytest.fixture
def shuffled(spark):
    """Joins by shuffle only, with partitions split as soon as one is a little larger than the others."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_fact_is_the_same_when_joined_by_shuffle(spark, small_dir, shuffled):
    columns = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "product_key", "customer_key"]
    by_shuffle = star.lookup_surrogate_keys(spark, small_dir).select(*columns)
    assert "BroadcastHashJoin" not in by_shuffle._jdf.queryExecution().executedPlan().toString()
    rows = sorted(map(tuple, by_shuffle.collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64m")
    assert rows == sorted(map(tuple, star.lookup_surrogate_keys(spark, small_dir).select(*columns).collect()), key=str)


def test_temporary_tables_are_deleted(spark):
    with temporary_tables(spark):
        stored = materialize(spark.range(5))
        assert stored.count() == 5
        folder = stored.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_lookup_by_shuffle_equals_plain_join(spark, shuffled):
    rng = random.Random(11)
    left = spark.createDataFrame(
        [(i, 1 if i % 3 == 0 else rng.randint(1, 50)) for i in range(4000)] + [(9999, None)],
        "line long, k long",
    )
    right = spark.createDataFrame(
        [(k, f"v{k}") for k in range(1, 40)] + [(1, "v1-again"), (None, "nullkey")],
        "rk long, v string",
    )
    # Key 1 holds a third of the left rows.
    by_shuffle = lookup(left.repartition(8), right, F.col("k"), F.col("rk"))
    plain = left.join(right, left.k == right.rk, "left").select("line", "k", "rk", "v")
    assert sorted(map(tuple, by_shuffle.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64m")
    broadcast = lookup(left, right, F.col("k"), F.col("rk"))
    assert sorted(map(tuple, broadcast.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_lookup_with_range_condition_keeps_unmatched_once(spark):
    left = spark.createDataFrame([(1, "A", 5), (2, "A", 50), (3, "B", 1), (4, None, 1)], "id int, k string, d int")
    right = spark.createDataFrame([("a ", 0, 10, "v1"), ("A", 5, 20, "v2")], "rk string, s int, e int, v string")
    got = lookup(
        left, right, F.upper(F.rtrim("k")), F.upper(F.rtrim("rk")),
        extra=(F.col("s") <= F.col("d")) & (F.col("d") <= F.col("e")),
    ).select("id", "v").collect()
    assert sorted((r.id, r.v) for r in got if r.v) == [(1, "v1"), (1, "v2")]
    assert sorted(r.id for r in got if r.v is None) == [2, 3, 4]


def _brute_pairs(rows):
    out = set()
    by_group = {}
    for g, i, s, e in rows:
        g = g if g is not None else "<null>"
        by_group.setdefault(g, []).append((i, s, e))
        if e is not None and e < s:
            out.add((i, i, None if g == "<null>" else g))
    big = dt.date(9999, 12, 31)
    for g, items in by_group.items():
        for (i, s1, e1), (j, s2, e2) in itertools.combinations(items, 2):
            if max(s1, s2) <= min(e1 or big, e2 or big):
                out.add((min(i, j), max(i, j), None if g == "<null>" else g))
    return out


@pytest.mark.parametrize("max_group_rows", [10_000, 0])
def test_overlapping_pairs_matches_brute_force(spark, max_group_rows):
    rng = random.Random(21)
    rows = []
    for i in range(400):
        # Group "A" holds most intervals; None is a group of its own.
        g = rng.choice(["A", "A", "A", "B", "C", None])
        s = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        e = None if rng.random() < 0.2 else s + dt.timedelta(days=rng.randint(-5, 20))
        rows.append((g, i, s, e))
    df = spark.createDataFrame(rows, "g string, id long, s date, e date")
    got = overlapping_pairs(df, ["g"], "id", "s", "e", max_group_rows=max_group_rows).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert {tuple(r) for r in got} == _brute_pairs(rows)


@pytest.mark.parametrize("max_group_rows", [10_000, 0])
def test_with_next_matches_lead(spark, max_group_rows):
    rng = random.Random(13)
    rows = [
        (rng.choice(["k1", "k1", "k1", "k2", None]), rng.randint(0, 40), i, rng.randint(0, 100))
        for i in range(600)
    ]
    df = spark.createDataFrame(rows, "k string, s int, id long, v int")
    got = with_next(df, ["k"], ["s", "id"], "v", "next_v", max_group_rows=max_group_rows)
    by_key = {}
    for k, s_, i, v in rows:
        by_key.setdefault(k, []).append((s_, i, v))
    expected = {}
    for k, items in by_key.items():
        items.sort()
        for (s_, i, v), nxt in zip(items, items[1:] + [None]):
            expected[i] = nxt[2] if nxt else None
    assert {r.id: r.next_v for r in got.collect()} == expected


def test_profiles_count_nulls_blanks_and_distincts(spark):
    df = spark.createDataFrame(
        [("a", 1), ("  ", 2), ("", None), (None, 2), ("a", 3)], "s string, n int"
    )
    nulls = {r.column_name: (r.rows, r.nulls, r.blanks) for r in null_profile(df, "t").collect()}
    assert nulls == {"s": (5, 1, 2), "n": (5, 1, 0)}
    distinct = {r.column_name: (r.rows, r.nulls, r.distinct_estimate) for r in distinct_profile(df, "t").collect()}
    assert distinct == {"s": (5, 1, 3), "n": (5, 1, 3)}
    empty = {r.column_name: (r.rows, r.nulls, r.distinct_estimate) for r in distinct_profile(df.limit(0), "t").collect()}
    assert empty == {"s": (0, 0, 0), "n": (0, 0, 0)}
