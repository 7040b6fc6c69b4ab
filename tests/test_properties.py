"""Laws of the column rules on generated values, checked against plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.functions import cleanse as C
from starloom.functions.codes import ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.lists(
    st.one_of(st.none(), st.text(alphabet=" \tabcMSFmsfÄé-", max_size=8)), min_size=1, max_size=40
)
small_ints = st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000))


def _column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


@SETTINGS
@given(values=texts)
def test_trim_is_idempotent_and_spaces_only(spark, values):
    df = _column(spark, values)
    once = [r[0] for r in df.select(C.trim_spaces("v")).collect()]
    twice = [r[0] for r in df.select(C.trim_spaces(C.trim_spaces("v"))).collect()]
    assert once == twice == [None if v is None else v.strip(" ") for v in values]


@SETTINGS
@given(values=texts)
def test_decoded_labels_ignore_case_and_surrounding_spaces(spark, values):
    variants = []
    for v in values:
        variants.append(v)
        if v is not None:
            variants.append("  " + v.swapcase() + " ")
    df = _column(spark, variants)
    for mapping in (MARITAL_STATUS, PRODUCT_LINE, ERP_GENDER):
        got = [r[0] for r in df.select(C.decode("v", mapping)).collect()]
        expected = [
            mapping.get(v.strip(" ").upper(), "n/a") if v is not None else "n/a" for v in variants
        ]
        assert got == expected


def _amount(a, q, p):
    e = None if q is None or p is None else q * abs(p)
    if a is None or a <= 0:
        return e
    if e is not None and a != e:
        return e
    return a


def _price(a, q, p):
    if p is None or p <= 0:
        if a is None or q is None or q == 0:
            return None
        return int(a / q)
    return p


@SETTINGS
@given(rows=st.lists(st.tuples(small_ints, small_ints, small_ints), min_size=1, max_size=40))
def test_repairs_follow_the_rule(spark, rows):
    df = spark.createDataFrame(rows, "a int, q int, p int")
    got = df.select(C.repair_amount("a", "q", "p"), C.repair_price("a", "q", "p")).collect()
    assert [tuple(r) for r in got] == [(_amount(*t), _price(*t)) for t in rows]
