"""Sales reports over the star schema and the clean layer.

Each report takes DataFrames (fact rows, dimension rows or clean tables), so
it runs equally on published gold tables and on a star computed on the fly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.cleanse import fold, month_start
from starloom.operators.modeling import lookup, spread

# Accuracy of the percentile sketch: rank error at most 1/ACCURACY of n.
PERCENTILE_ACCURACY = 10_000

# Relative standard deviation of distinct-count sketches.
DISTINCT_RSD = 0.01

# A product is a heavy hitter when it holds at least this share of all lines.
HEAVY_SHARE = 0.01


def total(c: str) -> Column:
    """Sum that ignores NULLs and is 0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def by_category_month(fact: DataFrame) -> DataFrame:
    """Lines, orders, quantity and revenue per category_name and order month.

    ``fact`` holds fact columns plus ``category_name``.
    """
    return fact.groupBy("category_name", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sales_order_number").alias("orders"),
        total("quantity").alias("quantity"),
        total("sale_amt").alias("revenue"),
    )


def by_country_year(fact: DataFrame) -> DataFrame:
    """Lines, distinct customers and revenue per country and order year.

    ``fact`` holds fact columns plus ``country``.
    """
    return fact.groupBy("country", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_key").alias("customers"),
        total("sale_amt").alias("revenue"),
    )


def revenue_cube(fact: DataFrame) -> DataFrame:
    """Lines, distinct customers and revenue for every choice of country, category and order year.

    ``fact`` holds fact columns plus ``country``, ``category_name`` and
    ``customer_id``.  Lines are first summed per customer, so that the eight
    levels multiply those sums and not the lines.
    """
    levels = {"by_country": "country", "by_category": "category_name", "by_year": "order_year"}
    sums = fact.groupBy("country", "category_name", F.year("order_date").alias("order_year"), "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), total("sale_amt").alias("revenue"))
    cube = sums.cube(*levels.values()).agg(
        *((F.grouping(c) == 0).alias(name) for name, c in levels.items()),
        F.sum("lines").alias("lines"), F.count_distinct("customer_id").alias("customers"), F.sum("revenue").alias("revenue"))
    return cube.select(*levels, *levels.values(), "lines", "customers", "revenue")


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each category.

    Revenue is aggregated per product key first (partial aggregation), so the
    ranking window sees one row per product, and the ``rank <= k`` filter
    lets Spark keep only the top rows of each category on both sides of the
    shuffle.  Ties go to the smaller product key.
    """
    revenue = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key").agg(total("sale_amt").alias("revenue"))
    )
    prod = products.select(F.col("product_key").alias("_pk"), "category_name", "product_number")
    ranked = lookup(revenue, prod, F.col("product_key"), F.col("_pk"))
    w = Window.partitionBy("category_name").orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category_name", "rank", "product_key", "product_number", "revenue")
    )


def customer_summary(fact: DataFrame) -> DataFrame:
    """Per customer key: first and last order date, orders, lines and revenue."""
    return fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("sales_order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        total("sale_amt").alias("revenue"),
    )


def valid_versions(sales: DataFrame, products: DataFrame, version_columns: tuple[str, ...], folded: bool = False) -> DataFrame:
    """Clean order lines matched to the product versions valid on their order date.

    A line matches a version with the same product number (compared through
    :func:`fold`) whose range ``[prd_start_dt, prd_end_dt]`` (open when the end
    is NULL) holds the order date.  An equi-join on the product number with
    the range as an extra condition; a line with no valid version (or no
    order date) keeps one row with NULL version columns.  ``folded`` says that
    ``sls_prd_key`` is folded already: lines that lie together by it then stay
    where they are.
    """
    versions = products.select(
        *version_columns, F.col("prd_key").alias("_v_key"),
        F.col("prd_start_dt").alias("_v_start"), F.col("prd_end_dt").alias("_v_end"),
    )
    in_range = (F.col("_v_start") <= F.col("sls_order_dt")) & (
        F.col("_v_end").isNull() | (F.col("sls_order_dt") <= F.col("_v_end"))
    )
    return lookup(sales, versions, F.col("sls_prd_key") if folded else fold("sls_prd_key"), fold("_v_key"), extra=in_range).drop(
        "_v_key", "_v_start", "_v_end"
    )


def margin_by_category_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, revenue, cost of goods in force on the order date, and margin
    per category id and order month.

    Every line counts once.  Where several versions of a product are in force,
    as for one listed under two categories, that with the latest start counts,
    then the smallest category id and version id.
    """
    lines = sales.select(fold("sls_prd_key").alias("sls_prd_key"), "sls_order_dt", "sls_sales", "sls_quantity")
    daily = spread(lines, ["sls_prd_key"]).groupBy("sls_prd_key", "sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"), total("sls_sales").alias("revenue"), F.sum("sls_quantity").alias("quantity"),
    )
    age = F.datediff(F.lit("9999-12-31").cast("date"), "prd_start_dt")
    matched = valid_versions(daily, products, ("cat_id", "prd_cost", "prd_start_dt", "prd_id"), folded=True).groupBy(*daily.columns).agg(
        F.min_by(F.struct("cat_id", "prd_cost"), F.struct(age, "cat_id", "prd_id")).alias("version")
    )
    out = matched.groupBy(F.col("version.cat_id").alias("cat_id"), month_start("sls_order_dt").alias("order_month")).agg(
        F.sum("lines").alias("lines"),
        F.sum("revenue").cast("long").alias("revenue"),
        F.sum(F.col("quantity") * F.col("version.prd_cost")).cast("long").alias("cost"),
    )
    return out.withColumn("margin", F.col("revenue") - F.col("cost"))


def lead_time_by_month(sales: DataFrame) -> DataFrame:
    """Order-to-ship days per order month: lines, mean, maximum, early shipments."""
    dated = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    d = F.datediff("sls_ship_dt", "sls_order_dt")
    return dated.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(d).alias("avg_days"),
        F.max(d).alias("max_days"),
        F.count_if(d < 0).alias("early_ships"),
    )


def distinct_customers_by_month(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Lines and approximate distinct customers (HyperLogLog++) per order month."""
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    return dated.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sls_cust_id", rsd).alias("customers_estimate"),
    )


def amount_quantiles(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """n and approximate 50th, 90th, 99th percentile amount per category_name."""
    amounts = fact.where(F.col("sale_amt").isNotNull())
    q = F.percentile_approx("sale_amt", [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("category_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category_name", "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_products(raw_sales: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Product numbers (through :func:`fold`) holding at least ``share`` of all lines.

    Counted exactly with a partially aggregated group-by; the line total is
    one scalar from the same table.
    """
    lines = raw_sales.count()
    counts = raw_sales.groupBy(fold("sls_prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).alias("lines_estimate")
    )
    return counts.where(F.col("lines_estimate") >= F.lit(share * lines))
