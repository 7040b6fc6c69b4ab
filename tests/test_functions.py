"""Column rules on hand-built edge rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starloom.functions import cleanse as C
from starloom.functions.codes import CRM_GENDER, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE

# (amount, quantity, price) -> (repaired amount, repaired price)
MEASURES = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((21, 2, None), (21, 10)),
    ((20, 2, -10), (20, 10)),
    ((50, 2, -10), (20, 25)),
    ((None, 2, -10), (20, None)),
    ((100, 2, 0), (0, 50)),
    ((20, 0, None), (20, None)),
    ((20, 0, 10), (0, 10)),
    ((None, 2, None), (None, None)),
    ((-7, 2, None), (None, -3)),
    ((20, None, 10), (20, 10)),
]


def test_measure_repairs(spark):
    df = spark.createDataFrame([m for m, _ in MEASURES], "a int, q int, p int")
    got = df.select(
        "a", "q", "p", C.repair_amount("a", "q", "p").alias("amount"), C.repair_price("a", "q", "p").alias("price")
    ).collect()
    table = {(r.a, r.q, r.p): (r.amount, r.price) for r in got}
    for inputs, expected in MEASURES:
        assert table[inputs] == expected, inputs


def _one(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn("v")).collect()]


def test_decode_trims_and_ignores_case(spark):
    assert _one(spark, [" s", "Single", "", None, "m ", "M"], lambda c: C.decode(c, MARITAL_STATUS)) == [
        "Single", "n/a", "n/a", "n/a", "Married", "Married",
    ]
    assert _one(spark, ["female", "F "], lambda c: C.decode(c, CRM_GENDER)) == ["n/a", "Female"]
    assert _one(spark, ["female", " MALE ", "x", None], lambda c: C.decode(c, ERP_GENDER)) == [
        "Female", "Male", "n/a", "n/a",
    ]
    assert _one(spark, ["m ", "r", "S", " t", "X", None], lambda c: C.decode(c, PRODUCT_LINE)) == [
        "Mountian", "Road", "Other Sales", "Touring", "n/a", "n/a",
    ]


def test_standardize_country(spark):
    got = _one(spark, ["de", "USA ", "  ", None, " France", "us", "Österreich", "\tDE"], C.standardize)
    assert got == ["Germany", "United States", "n/a", "n/a", "France", "United States", "Österreich", "\tDE"]


def test_trim_only_spaces(spark):
    got = _one(spark, ["  Al  ", "\tAl ", None, "A  l"], C.trim_spaces)
    assert got == ["Al", "\tAl", None, "A  l"]


def test_split_composite_key(spark):
    df = spark.createDataFrame([("AB-CD-XY-1",), ("AB",), (None,), ("CO-RF-FR-R92B-58",)], "k string")
    got = df.select(C.category_id("k"), C.product_number("k")).collect()
    assert [tuple(r) for r in got] == [
        ("AB_CD", "XY-1"), ("AB", ""), (None, None), ("CO_RF", "FR-R92B-58"),
    ]


def test_prefix_and_separators(spark):
    assert _one(spark, ["NASAW1", "nasAW1", "NASNAS1", "XNAS1", None], C.strip_prefix) == [
        "AW1", "AW1", "NAS1", "XNAS1", None,
    ]
    assert _one(spark, ["AW-00-1", "A B-"], C.remove_chars) == ["AW001", "A B"]


def test_null_if_after(spark):
    as_of = dt.date(2025, 1, 1)
    vals = [as_of, dt.date(1900, 1, 1), as_of + dt.timedelta(days=1), None]
    got = _one(spark, vals, lambda c: C.null_if_after(c, as_of), "date")
    assert got == [as_of, dt.date(1900, 1, 1), None, None]


def test_prefer(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "p string, f string")
    assert [r[0] for r in df.select(C.prefer("p", "f")).collect()] == ["Male", "Female", "n/a", "Male"]


def test_int_to_date_matches_calendar(spark):
    rng = random.Random(7)
    vals = [0, -1, 5489, 20101229, 20240229, 20230229, 20231340, 20230431, -1234567, 99991231, 10000101]
    vals += [rng.randint(10_000_000, 99_999_999) for _ in range(2000)]

    def expected(v):
        if v == 0 or len(str(v)) != 8:
            return None
        try:
            return dt.datetime.strptime(str(v), "%Y%m%d").date()
        except ValueError:
            return None

    got = _one(spark, vals, lambda c: C.int_to_date(c, on_invalid="null"), "int")
    assert got == [expected(v) for v in vals]


@pytest.mark.parametrize("value", [20231340, -1234567, 20230229])
def test_int_to_date_raises_on_impossible_date(spark, value):
    df = spark.createDataFrame([(value,)], "v int")
    with pytest.raises(Exception):
        df.select(C.int_to_date("v")).collect()


def test_fold_ignores_case_and_trailing_spaces(spark):
    got = _one(spark, ["ab  ", " ab", "AB"], C.fold)
    assert got == ["AB", " AB", "AB"]
