"""Parsing delivered CSV files held line by line in the landing zone.

The landing table has one row per text line: ``line_id``, ``feed``,
``file_name``, ``received_at``, ``line_no`` and ``line``.  A file is all lines
sharing a file name; when a file arrives more than once only its earliest
delivery counts.

Lines are parsed positionally against the fixed schema of their feed: one
trailing carriage return is removed, line 1 (the header) and empty lines are
skipped, fields are split at every comma (quotes are ordinary characters) and
an empty field is NULL.  A line is rejected, with a reason, when

* ``field_count``: it does not have exactly as many fields as the schema,
* ``bad_value``: a number field is not an optional '-' plus digits that fit
  the column type, or a date / timestamp field is not a real
  ``yyyy-mm-dd`` date (timestamps may add `` hh:mm:ss``),
* ``too_long``: a field exceeds 50 characters,
* ``file_refused``: its file has more than ``max_errors`` rejected lines, in
  which case the whole file is refused.

All six feeds are parsed in one pass over the landing table; the per-feed
rules are CASE expressions on the feed name, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.modeling import materialize
from starloom.sources.schemas import FEED_BY_NAME, FEEDS, MAX_FIELD_CHARS, Feed

# A file with more rejected lines than this is refused whole.
MAX_ERRORS = 10

# ``\z`` is the very end; ``$`` would also match before a final line break.
INT_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp"
    return "text"


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _value_ok(kind: str, v: Column) -> Column:
    """True when the field text converts to its column type (empty is NULL)."""
    empty = v == F.lit("")
    if kind in ("int", "bigint"):
        ok = v.rlike(INT_PATTERN) & v.try_cast(kind).isNotNull()
    elif kind == "date":
        ok = v.rlike(DATE_PATTERN) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    elif kind == "timestamp":
        ok = v.rlike(TIMESTAMP_PATTERN) & F.coalesce(
            F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")),
            F.when(F.length(v) == 10, F.try_to_date(v, "yyyy-MM-dd").cast("timestamp")),
        ).isNotNull()
    else:
        return F.lit(True)
    return empty | ok


def _convert(kind: str, v: Column) -> Column:
    """Field text to its column value; NULL on lines with a ``reason``.

    Such lines are filtered out anyway, but Spark may run a later filter on the
    value first, which must not fail on their text.
    """
    value = F.when(F.col("reason").isNull() & (v != F.lit("")), v)
    if kind in ("int", "bigint"):
        return value.cast(kind)
    if kind == "date":
        return F.to_date(value, "yyyy-MM-dd")
    if kind == "timestamp":
        return F.when(
            F.length(value) == 10, F.to_timestamp_ntz(value, F.lit("yyyy-MM-dd"))
        ).otherwise(F.to_timestamp_ntz(value, F.lit("yyyy-MM-dd HH:mm:ss")))
    return value


def _by_feed(per_feed: dict[str, Column], default: Column) -> Column:
    expr = None
    for name, value in per_feed.items():
        cond = F.col("feed") == F.lit(name)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's earliest delivery.

    The earliest arrival per file (one row per file, far fewer than lines) is
    stored, so that Spark knows whether it is small enough to broadcast.
    """
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    return lines.join(materialize(first), ["file_name", "received_at"], "left_semi")


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines (header and empty lines dropped) with fields and a line-level reason.

    Output columns: the landing columns, ``text`` (the line without one
    trailing CR), ``fields`` and ``line_reason`` (NULL when accepted).
    """
    raw = F.col("line")
    text = F.when(raw.endswith(F.lit("\r")), F.expr("substring(line, 1, length(line) - 1)")).otherwise(raw)
    data = lines.where(F.col("feed").isin([f.name for f in FEEDS])).withColumn("text", text).where(
        (F.col("line_no") != 1) & (F.col("text") != F.lit(""))
    )
    return judge_fields(data)


def judge_fields(data: DataFrame) -> DataFrame:
    """Split ``text`` at every comma into ``fields`` and add ``line_reason``.

    ``data`` carries ``feed`` and ``text``; the reason is NULL for a line that
    converts to its feed's schema, else ``field_count``, ``bad_value`` or
    ``too_long`` (checked in that order).
    """
    data = data.withColumn("fields", F.split(F.col("text"), ",", -1))
    expected = _by_feed({f.name: F.lit(len(f.schema.fields)) for f in FEEDS}, F.lit(-1))
    bad_value = {}
    for f in FEEDS:
        checks = [
            _value_ok(kind, _field(i))
            for i, fld in enumerate(f.schema.fields)
            if (kind := _kind(fld.dataType)) != "text"
        ]
        if checks:
            bad_value[f.name] = ~_all(checks)
    # The field count is checked first, so the length check need not know
    # the feed: it looks at as many positions as the widest feed has.
    widest = max(len(f.schema.fields) for f in FEEDS)
    too_long = _any([F.coalesce(F.length(_field(i)) > MAX_FIELD_CHARS, F.lit(False)) for i in range(widest)])
    reason = (
        F.when(F.size("fields") != expected, F.lit("field_count"))
        .when(_by_feed(bad_value, F.lit(False)), F.lit("bad_value"))
        .when(too_long, F.lit("too_long"))
    )
    return data.withColumn("line_reason", reason)


def _all(cols: list[Column]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & c
    return out


def _any(cols: list[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out


def refuse_files(data: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Add the final ``reason`` to split data lines (see :func:`split_lines`).

    Files with more than ``max_errors`` rejected lines are refused: their
    otherwise accepted lines get ``file_refused``.  The names of refused files
    are stored, so that several outputs read from the result do not each
    recount the errors of every file.
    """
    errors = data.groupBy("file_name").agg(F.count_if(F.col("line_reason").isNotNull()).alias("_errors"))
    refused = errors.where(F.col("_errors") > max_errors).select("file_name", F.lit(True).alias("_refused"))
    with_refusal = data.join(materialize(refused), "file_name", "left")
    reason = F.coalesce(F.col("line_reason"), F.when(F.col("_refused"), F.lit("file_refused")))
    return with_refusal.withColumn("reason", reason).drop("_refused")


def classify_lines(lines: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Every data line of each file's first delivery with its final ``reason``.

    ``reason`` is NULL for a loaded line.  Files with more than ``max_errors``
    rejected lines are refused: their remaining lines get ``file_refused``.
    The lines are parsed once and stored by feed, so that everything read
    from the result reads only the parsed lines of its own feed.
    """
    parsed = split_lines(first_deliveries(lines)).drop("text")
    return refuse_files(materialize(parsed, ["feed"]), max_errors)


def rejects(classified: DataFrame) -> DataFrame:
    """Quarantine rows: every data line that was not loaded, with its reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "feed", "line", "reason"
    )


def typed_rows(classified: DataFrame, feed: Feed | str, origin: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines of one feed, converted by position to the feed's raw schema.

    ``origin`` names landing columns (such as ``file_name``, ``line_no``) to
    carry in front of the typed columns.
    """
    spec = FEED_BY_NAME[feed] if isinstance(feed, str) else feed
    accepted = classified.where((F.col("feed") == F.lit(spec.name)) & F.col("reason").isNull())
    cols = [
        _convert(_kind(fld.dataType), _field(i)).cast(fld.dataType).alias(fld.name)
        for i, fld in enumerate(spec.schema.fields)
    ]
    return accepted.select(*[F.col(c) for c in origin], *cols)
