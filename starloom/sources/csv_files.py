"""Reading delivered feeds from CSV files.

A feed file has one header line and comma-separated fields bound by position
to the feed's fixed schema; quotes are ordinary characters and an empty field
is NULL.  Spark's CSV reader is used only to split the files into lines: it
skips each file's header (also when a large file is split over several
tasks), skips empty lines and accepts LF and CRLF endings.  Every line is
then judged by the same rules as lines held in the landing zone
(:mod:`starloom.sources.landing`), and a file with more than ``max_errors``
rejected lines is refused whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources import landing as L
from starloom.sources.schemas import FEED_BY_NAME, FEED_BY_TABLE, Feed

# A separator and quote character that never occur in text lines, so each
# line arrives whole in one column.
WHOLE_LINE = "\u0001"
NO_QUOTE = "\u0000"


def read_lines(spark: SparkSession, path: str | list[str], feed: Feed | str) -> DataFrame:
    """Data lines of the feed files at ``path`` (header and empty lines dropped).

    Columns: ``feed``, ``file_name`` (the file's full path), ``line`` and
    ``text`` (the line as read, line ending removed).
    """
    spec = FEED_BY_NAME[feed] if isinstance(feed, str) else feed
    reader = (
        spark.read.schema("line string")
        .option("header", True)
        .option("sep", WHOLE_LINE)
        .option("quote", NO_QUOTE)
        .option("escape", NO_QUOTE)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", WHOLE_LINE)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
    )
    lines = reader.csv(path)
    return lines.where(F.col("line").isNotNull() & (F.col("line") != F.lit(""))).select(
        F.lit(spec.name).alias("feed"),
        F.input_file_name().alias("file_name"),
        F.col("line"),
        F.col("line").alias("text"),
    )


def read_feed(
    spark: SparkSession,
    path: str | list[str],
    feed: Feed | str,
    max_errors: int = L.MAX_ERRORS,
) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected lines of the feed files at ``path``.

    Returns ``(rows, rejects)``: ``rows`` in the feed's raw schema with the
    source ``file_name`` in front, and ``rejects`` with ``file_name``,
    ``feed``, ``line`` and ``reason`` (line numbers are not known for files
    read in parallel splits).
    """
    spec = FEED_BY_NAME[feed] if isinstance(feed, str) else feed
    judged = L.judge_fields(read_lines(spark, path, spec))
    classified = L.refuse_files(judged, max_errors)
    rows = L.typed_rows(classified, spec, origin=("file_name",))
    rejected = classified.where(F.col("reason").isNotNull()).select("file_name", "feed", "line", "reason")
    return rows, rejected


def feed_for_table(table: str) -> Feed:
    """The feed that loads a raw table."""
    return FEED_BY_TABLE[table]
