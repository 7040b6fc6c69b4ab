"""Jobs over the landing zone of delivered CSV lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleanse import month_start
from starloom.operators.modeling import lookup, materialize
from starloom.plans.orders import costs_as_known, revenue_by_arrival
from starloom.plans.period_profiles import file_summaries, trailing_profiles
from starloom.plans.silver import clean_sales
from starloom.sources import landing as L
from starloom.sources.tables import read_table

# File names end in _<yyyymmdd>_<sequence>.csv; the date is the business date.
BUSINESS_DATE_PATTERN = r"_([0-9]{8})_[0-9]+\.csv$"


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sales lines typed by position, with their file and line number."""
    lines = landing_lines(spark, tables_dir).where(F.col("feed") == "crm_sales")
    return L.typed_rows(L.classify_lines(lines), "crm_sales", origin=("file_name", "line_no"))


def csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line of any feed that cannot be loaded, with the reason."""
    return L.rejects(L.classify_lines(landing_lines(spark, tables_dir)))


def business_date() -> Column:
    """The date in a file's name, null if it isn't one."""
    return F.try_to_date(F.regexp_extract("file_name", BUSINESS_DATE_PATTERN, 1), "yyyyMMdd")


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: deliveries, first arrival, business date, lateness, data lines, rejects."""
    per_file = lines.groupBy("file_name").agg(
        F.min("feed").alias("feed"),
        F.count_distinct("received_at").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
    )
    counts = L.classify_lines(lines).groupBy(F.col("file_name").alias("_file")).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count("reason").alias("rejected"),
    )
    joined = lookup(per_file, counts, F.col("file_name"), F.col("_file"))
    business = business_date()
    return joined.select(
        "file_name", "feed", "deliveries", "first_received_at",
        business.alias("business_date"),
        F.datediff(F.col("first_received_at").cast("date"), business).alias("days_late"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
    )


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of delivered files."""
    return file_inventory(landing_lines(spark, tables_dir))


# Files normally arrive the day after their business date.
USUAL_DAYS = 1


def late_files(inventory: DataFrame) -> DataFrame:
    """Per feed and business month: all files, and the late, redelivered and refused ones, with their data lines."""
    groups = {
        "late": F.coalesce(F.col("days_late") > USUAL_DAYS, F.lit(False)),
        "redelivered": F.col("deliveries") > 1,
        # Only a refused file has more rejected lines than are allowed.
        "refused": F.col("rejected") > L.MAX_ERRORS,
    }
    counts = [F.count(F.lit(1)).alias("files"), F.sum("data_lines").cast("long").alias("data_lines")]
    for name, chosen in groups.items():
        counts.append(F.count_if(chosen).alias(f"{name}_files"))
        counts.append(F.sum(F.when(chosen, F.col("data_lines")).otherwise(0)).cast("long").alias(f"{name}_lines"))
    return inventory.groupBy("feed", month_start("business_date").alias("business_month")).agg(*counts)


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many files came late, came again or were refused, per feed and business month."""
    return late_files(landing_file_inventory(spark, tables_dir))


def revenue_by_arrival_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each order month's revenue grew as later sales files arrived."""
    lines = landing_lines(spark, tables_dir).where(F.col("feed") == "crm_sales")
    return revenue_by_arrival(clean_sales(L.typed_rows(L.classify_lines(lines), "crm_sales", origin=("received_at",)), keep=("received_at",)))


def product_cost_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which cost the delivered product files gave for any day, as known on any other day."""
    lines = landing_lines(spark, tables_dir).where(F.col("feed") == "crm_prd")
    return costs_as_known(L.typed_rows(L.classify_lines(lines), "crm_prd", origin=("file_name", "line_no", "received_at")))


def profile_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales files of the twelve months up to every month, profiled from one stored summary per file."""
    lines = clean_sales(csv_ingest(spark, tables_dir), keep=("file_name",))
    return trailing_profiles(materialize(file_summaries(lines, business_date())))
