"""Order and product analyses over the raw and clean layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.cleanse import month_start
from starloom.plans.reports import total
from starloom.plans.silver import clean_sales


def order_headers(raw_sales: DataFrame) -> DataFrame:
    """One row per order: dates, totals, customer, and flags for lines that contradict each other.

    Identical raw lines are counted first, so that the rules run once for
    each different line and repeats are known.
    """
    counted = raw_sales.groupBy(*raw_sales.columns).agg(F.count(F.lit(1)).alias("copies"))
    lines = clean_sales(counted, keep=("copies",))

    def conflict(c: str) -> Column:
        return F.coalesce(F.min(c) != F.max(c), F.lit(False))

    def summed(c: str) -> Column:
        return F.coalesce(F.sum(F.col(c).cast("long") * F.col("copies")), F.lit(0)).cast("long")

    return lines.groupBy("sls_ord_num").agg(
        F.sum("copies").cast("long").alias("lines"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeated_lines"),
        F.when(~conflict("sls_cust_id"), F.min("sls_cust_id")).alias("customer_id"),
        F.min("sls_order_dt").alias("order_date"), F.min("sls_ship_dt").alias("ship_date"), F.min("sls_due_dt").alias("due_date"),
        summed("sls_quantity").alias("quantity"), summed("sls_sales").alias("amount"),
        conflict("sls_cust_id").alias("customer_conflict"), conflict("sls_order_dt").alias("order_date_conflict"),
        conflict("sls_ship_dt").alias("ship_date_conflict"), conflict("sls_due_dt").alias("due_date_conflict"),
    )


def product_history(products: DataFrame) -> DataFrame:
    """Every clean product version with its validity range; the version id is its lasting key."""
    return products.select(
        F.col("prd_id").alias("version_key"), F.col("prd_key").alias("product_number"), F.col("cat_id").alias("category_id"),
        F.col("prd_nm").alias("product_name"), F.col("prd_cost").alias("cost"), F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("valid_from"), F.col("prd_end_dt").alias("valid_to"), F.col("prd_end_dt").isNull().alias("is_current"),
    )


def revenue_by_arrival(sales: DataFrame) -> DataFrame:
    """How each order month's revenue grew with the months in which sales files arrived.

    ``sales`` holds clean lines with their ``received_at``.  The running
    totals see one row per order month and arrival month.
    """
    cells = sales.groupBy(month_start("sls_order_dt").alias("order_month"), month_start(F.col("received_at").cast("date")).alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("lines"), total("sls_sales").alias("amount")
    )
    whole = Window.partitionBy("order_month")
    so_far = whole.orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    final = F.sum("amount").over(whole)
    return cells.select(
        "*", F.sum("lines").over(so_far).cast("long").alias("lines_to_date"), F.sum("amount").over(so_far).cast("long").alias("amount_to_date"),
        final.alias("final"),
    ).select(
        "order_month", "arrival_month", "lines", "amount", "lines_to_date", "amount_to_date",
        F.when(F.col("final") != 0, F.col("amount_to_date") / F.col("final")).alias("share_known"),
    )


def costs_as_known(versions: DataFrame) -> DataFrame:
    """Which cost held when, as each day's knowledge had it.

    ``versions`` holds delivered product rows with ``file_name``, ``line_no``
    and ``received_at``.  A version holds until the next one of its key
    starts, and which one is next changes as rows arrive.  So a row appears
    once for every run of days on which its range stayed the same: valid from
    and to, known from and to, open ends null.  Rows without key or start
    don't count.  A product's versions meet in one array; there are few.
    """
    never = F.lit("9999-12-31").cast("date")
    row = F.struct(
        F.col("prd_start_dt").alias("start"), F.col("prd_id").isNull().alias("no_id"), "prd_id", "file_name", "line_no",
        F.coalesce("prd_cost", F.lit(0)).cast("int").alias("cost"), F.col("received_at").cast("date").alias("known"))
    keys = versions.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull()).groupBy(F.col("prd_key").alias("product_key")).agg(
        F.sort_array(F.collect_list(row)).alias("versions"))
    each = keys.select("*", F.posexplode("versions").alias("place", "own"))

    # From a row's neighbour outwards: each later version ends the row's range on the days before any nearer one was known.
    def further(seen: Column, later: Column) -> Column:
        run = F.struct(F.date_sub(later["start"].cast("date"), 1).alias("valid_to"), F.greatest(later["known"], seen["own"]).alias("known_from"), seen["until"].alias("until"))
        shows = (later["known"] < seen["until"]) & (seen["own"] < seen["until"])
        return F.struct(
            seen["own"].alias("own"), F.least(seen["until"], later["known"]).alias("until"),
            F.when(shows, F.concat(seen["runs"], F.array(run))).otherwise(seen["runs"]).alias("runs"))

    def all_runs(seen: Column) -> Column:
        last = F.struct(F.lit(None).cast("date").alias("valid_to"), seen["own"].alias("known_from"), seen["until"].alias("until"))
        return F.when(seen["own"] < seen["until"], F.concat(seen["runs"], F.array(last))).otherwise(seen["runs"])

    nothing = F.array().cast("array<struct<valid_to:date,known_from:date,until:date>>")
    start = F.struct(F.col("own.known").alias("own"), never.alias("until"), nothing.alias("runs"))
    later = F.slice("versions", F.col("place") + 2, F.size("versions"))
    runs = each.select("product_key", "own", F.explode(F.aggregate(later, start, further, all_runs)).alias("run"))
    valid_from = F.col("own.start").cast("date")
    # Versions that start on one day end the range alike, so their days are one run.
    merged = runs.groupBy("own.file_name", "own.line_no", "product_key", "own.cost", valid_from.alias("valid_from"), "run.valid_to").agg(
        F.min("run.known_from").alias("known_from"), F.max("run.until").alias("until"))
    return merged.where("valid_to IS NULL OR valid_to >= valid_from").select(
        "file_name", "line_no", "product_key", "cost", "valid_from", "valid_to", "known_from", F.when(F.col("until") < never, F.date_sub("until", 1)).alias("known_to"))


def shipping_backlog(sales: DataFrame) -> DataFrame:
    """Lines waiting for shipment on every day, their amount, and how many were overdue.

    ``sales`` holds clean lines.  A line waits from its order date to the day
    before its ship date.  It adds to the totals of its first day and takes
    off those of the day it ships; the running totals see one row per day.
    """
    waiting = sales.where(F.col("sls_order_dt") < F.col("sls_ship_dt"))
    amount, overdue_from = F.coalesce("sls_sales", F.lit(0)).cast("long"), F.greatest(F.col("sls_order_dt"), F.date_add("sls_due_dt", 1))
    overdue = F.col("sls_due_dt").isNotNull() & (overdue_from < F.col("sls_ship_dt"))

    def step(day: Column, lines: int, worth: Column, late: int) -> Column:
        return F.struct(day.alias("day"), F.lit(lines).alias("open_lines"), worth.alias("open_amount"), F.lit(late).alias("overdue_lines"))

    zero = F.lit(0).cast("long")
    steps = F.array(
        step(F.col("sls_order_dt"), 1, amount, 0), step(F.col("sls_ship_dt"), -1, -amount, 0),
        step(F.when(overdue, overdue_from), 0, zero, 1), step(F.when(overdue, F.col("sls_ship_dt")), 0, zero, -1))
    totals = ["open_lines", "open_amount", "overdue_lines"]
    changes = waiting.select(F.explode(steps).alias("s")).select("s.*").where("day IS NOT NULL").groupBy("day").agg(*(F.sum(c).alias(c) for c in totals))
    # The last change is the day on which nothing waits any more.
    days = changes.agg(F.min("day").alias("first"), F.date_sub(F.max("day"), 1).alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "day", "left").select("day", *(F.coalesce(F.sum(c).over(so_far), zero).cast("long").alias(c) for c in totals))
