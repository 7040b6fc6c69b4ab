"""Column rules of the clean layer.

Every function maps Columns to a Column built only from Spark's built-in
expressions, so the rules run inside whole-stage code generation and can be
combined freely in one ``select``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.codes import (
    COUNTRY_ALIASES,
    MISSING,
)

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: ColumnOrName) -> Column:
    """Comparison form of text: trailing spaces removed, letters upper-cased.

    Keys, codes and groups compare through this form, the way a
    case-insensitive, pad-insensitive collation compares them; the original
    text is what gets published.
    """
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs and CR stay)."""
    return F.trim(_col(c))


def decode(c: ColumnOrName, mapping: Mapping[str, str], default: str = MISSING) -> Column:
    """Map a code to its label after trimming spaces and upper-casing it.

    NULL, empty and unknown codes give ``default``.
    """
    key = F.upper(F.trim(_col(c)))
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def standardize(
    c: ColumnOrName,
    aliases: Mapping[str, str] = COUNTRY_ALIASES,
    blank: str = MISSING,
) -> Column:
    """Map known aliases (compared ignoring case) to a standard value.

    Blank or NULL gives ``blank``; any other value passes through trimmed of
    spaces, its case and accents kept.
    """
    raw = _col(c)
    t = F.trim(raw)
    expr = F.when(raw.isNull() | (t == F.lit("")), F.lit(blank))
    for alias, value in aliases.items():
        expr = expr.when(F.upper(t) == F.lit(alias.upper()), F.lit(value))
    return expr.otherwise(t)


def category_id(key: ColumnOrName, head: int = 5) -> Column:
    """Category id of a composite product key: its first characters, '-' -> '_'."""
    return F.translate(F.substring(_col(key), 1, head), "-", "_")


def product_number(key: ColumnOrName, tail_from: int = 7) -> Column:
    """Product number of a composite product key: the key from ``tail_from`` on.

    Keys that are too short give ``''``.
    """
    return F.substr(_col(key), F.lit(tail_from))


def fill_null(c: ColumnOrName, value) -> Column:
    """Replace NULL by ``value``; every other value stays."""
    return F.coalesce(_col(c), F.lit(value))


def int_to_date(c: ColumnOrName, on_invalid: str = "error") -> Column:
    """Parse a ``yyyymmdd`` integer into a date.

    NULL, 0 and values whose decimal text (minus sign included) is not 8
    characters long give NULL.  An 8-character value that is not a real date
    raises (``on_invalid="error"``) or gives NULL (``on_invalid="null"``).

    The parse is integer arithmetic (year, month and day by division, the
    month's length from the calendar), so it runs in generated code without
    formatting the number as text.
    """
    if on_invalid not in ("error", "null"):
        raise ValueError(f"on_invalid must be 'error' or 'null', not {on_invalid!r}")
    v = _col(c)
    eight_digits = (v >= F.lit(10_000_000)) & (v <= F.lit(99_999_999))
    minus_seven = (v <= F.lit(-1_000_000)) & (v >= F.lit(-9_999_999))
    year = F.call_function("div", v, F.lit(10_000)).cast("int")
    month = F.pmod(F.call_function("div", v, F.lit(100)), F.lit(100)).cast("int")
    day = F.pmod(v, F.lit(100)).cast("int")
    if on_invalid == "error":
        # make_date rejects an impossible date itself; the coalesce makes sure
        # it stops the job in a session without ANSI mode as well.  Kept
        # small so the generated code stays within the JIT's method limit.
        parsed = F.coalesce(
            F.when(eight_digits, F.make_date(year, month, day)),
            F.raise_error(F.concat(F.lit("invalid yyyymmdd date: "), v.cast("string"))).cast("date"),
        )
    else:
        month_ok = (month >= F.lit(1)) & (month <= F.lit(12))
        days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
        parsed = F.when(
            eight_digits & month_ok,
            F.when((day >= F.lit(1)) & (day <= days_in_month), F.make_date(year, month, day)),
        )
    return F.when(eight_digits | minus_seven, parsed)


def expected_amount(qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Quantity times the absolute unit price (NULL when either is NULL)."""
    return _col(qty) * F.abs(_col(price))


def repair_amount(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Recompute a line amount that is missing, non-positive or inconsistent.

    With ``e = qty * |price|``: ``e`` when the amount is NULL or <= 0, ``e`` when
    ``e`` is known and differs from the amount, the amount otherwise.
    """
    a = _col(amount)
    e = expected_amount(qty, price)
    return F.when(a.isNull() | (a <= 0), e).when(e.isNotNull() & (a != e), e).otherwise(a)


def repair_price(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Derive a missing or non-positive unit price from the raw amount.

    The raw amount is divided by the quantity, truncating toward zero; a zero or
    missing quantity gives NULL.  A positive price is kept.
    """
    a, q, p = _col(amount), _col(qty), _col(price)
    derived = F.call_function("div", a, F.nullif(q, F.lit(0))).cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def strip_prefix(c: ColumnOrName, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix``, matched in any letter case."""
    raw = _col(c)
    n = len(prefix)
    has = F.upper(F.substring(raw, 1, n)) == F.lit(prefix.upper())
    return F.when(has, F.substr(raw, F.lit(n + 1))).otherwise(raw)


def remove_chars(c: ColumnOrName, chars: str = "-") -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def null_if_after(c: ColumnOrName, as_of: dt.date | Column) -> Column:
    """Keep a date up to and including ``as_of``; later dates become NULL."""
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of)
    raw = _col(c)
    return F.when(raw <= bound, raw)


def prefer(primary: ColumnOrName, fallback: ColumnOrName, missing: str = MISSING) -> Column:
    """Master value unless it is missing; then the fallback; then ``missing``."""
    p = _col(primary)
    return F.when(p.isNotNull() & (p != F.lit(missing)), p).otherwise(
        F.coalesce(_col(fallback), F.lit(missing))
    )


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")
