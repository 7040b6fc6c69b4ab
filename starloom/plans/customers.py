"""Customer analyses over the raw and clean layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.cleanse import fold, month_start
from starloom.operators.modeling import materialize, number_rows, spread
from starloom.plans.reports import total

MISSING = "n/a"

# The attributes whose changes are audited, which also order records of one date.
AUDITED = ("cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gender")

# Scores run from 1 to SCORES.
SCORES = 5


def customer_changes(raw: DataFrame) -> DataFrame:
    """Every change of an audited attribute between successive raw records of a customer.

    Identical records count once.  A customer's records run by date, NULLs
    first, then by the audited attributes in descending order, so that the
    last one is the record the clean layer keeps.  The records are numbered
    over the whole table and meet their predecessor through that number, so a
    customer with very many records is spread over all tasks.
    """
    records = raw.where(F.col("cst_id").isNotNull()).select("cst_id", "cst_create_date", *AUDITED).distinct()
    order = [F.col("cst_id"), F.col("cst_create_date").asc_nulls_first(), *(F.col(c).desc_nulls_first() for c in AUDITED)]
    numbered = number_rows(records, order, "n")
    first = numbered.groupBy(F.col("cst_id").alias("id")).agg(F.min("n").alias("first"))
    older = numbered.select((F.col("n") + 1).alias("n"), F.struct("cst_id", "cst_create_date", *AUDITED).alias("old"))
    pairs = numbered.join(older, "n").where(F.col("cst_id") == F.col("old.cst_id"))
    changes = F.array(*(
        F.struct(F.lit(c).alias("attribute"), F.col(f"old.{c}").alias("old_value"), F.col(c).alias("new_value"))
        for c in AUDITED
    ))
    changed = F.filter(changes, lambda c: ~fold(c["old_value"]).eqNullSafe(fold(c["new_value"])))
    return pairs.select("*", F.explode(changed).alias("c")).join(first, F.col("cst_id") == F.col("id")).select(
        F.col("cst_id").cast("long").alias("cst_id"), (F.col("n") - F.col("first") + 1).cast("int").alias("record_no"), "c.*",
        F.col("old.cst_create_date").alias("old_date"), F.col("cst_create_date").alias("new_date"),
    )


def _prevailing(df: DataFrame, column: str) -> DataFrame:
    """Per key: the value in most rows (the lowest of equals; missing only if there is no other) and whether several compete."""
    missing = F.col(column).isNull() | (F.col(column).cast("string") == MISSING)
    counts = df.groupBy(fold("cid").alias("key"), column).count()
    return counts.groupBy("key").agg(
        F.min_by(column, F.struct(missing, -F.col("count"), F.col(column))).alias(column),
        (F.count_if(~missing) > 1).cast("int").alias(f"{column}_conflict"),
    )


def golden_records(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Exactly one record per customer key found in any of the three clean tables."""
    crm = customers.groupBy(fold("cst_key").alias("key")).agg(
        F.min_by(F.struct("cst_id", "cst_firstname", "cst_lastname", "cst_gndr"), "cst_id").alias("crm")
    )
    people = _prevailing(demographics, "bdate").join(_prevailing(demographics, "gen"), "key").withColumn("in_demographics", F.lit(True))
    places = _prevailing(locations, "cntry").withColumn("in_locations", F.lit(True))

    def known(c: str) -> Column:
        return F.when(F.col(c) != MISSING, F.col(c))

    conflicts = sum((F.coalesce(f"{c}_conflict", F.lit(0)) for c in ("bdate", "gen", "cntry")), F.lit(0))
    return crm.join(people, "key", "full").join(places, "key", "full").select(
        F.col("key").alias("customer_number"), F.col("crm").isNotNull().alias("in_crm"),
        F.coalesce("in_demographics", F.lit(False)).alias("in_demographics"), F.coalesce("in_locations", F.lit(False)).alias("in_locations"),
        F.col("crm.cst_id").alias("customer_id"), F.col("crm.cst_firstname").alias("first_name"), F.col("crm.cst_lastname").alias("last_name"),
        F.coalesce(known("crm.cst_gndr"), known("gen"), F.lit(MISSING)).alias("gender"),
        F.col("bdate").alias("birthdate"), F.col("cntry").alias("country"), conflicts.cast("int").alias("conflicts"),
    )


def _dated_lines(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())


def _of_customers(sums: DataFrame, customers: DataFrame) -> DataFrame:
    """Sums whose ``sls_cust_id`` is a clean customer's.

    An inner join with distinct ids: Spark would move a semi-join before the
    summing, where it sorts all order lines.
    """
    return sums.join(customers.select(F.col("cst_id").alias("sls_cust_id")).distinct(), "sls_cust_id")


def cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in later months.

    Lines are first summed per customer and month; only then do rows of one
    customer, one a month, come together.
    """
    lines = spread(sales.select("sls_cust_id", "sls_order_dt", "sls_sales"), ["sls_cust_id"])
    monthly = _dated_lines(lines).groupBy("sls_cust_id", month_start("sls_order_dt").alias("month")).agg(total("sls_sales").alias("revenue"))
    monthly = _of_customers(monthly, customers)
    own = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id")))
    since = (12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")).cast("int")
    cells = own.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("long").alias("revenue")
    )
    # All customers of a cohort order in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue",
    )


def _values_at(df: DataFrame, column: str, places: list[int]) -> list:
    """The values of ``column`` at some places, from 1, of its ascending order."""
    numbered = number_rows(df.select(column), [F.col(column)], "n")
    return [r[0] for r in numbered.where(F.col("n").isin(places)).select(column, "n").orderBy("n").collect()]


def rfm_scores(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Every buying customer scored from 1 to 5 on recency, frequency and revenue.

    A score is 1 plus the number of fifths of all customers whose value is
    lower.  So it follows from four values of the sorted column, which are
    found by a distributed sort; equal values share a score.  Lines are summed
    per order first, so a customer with very many orders is spread over tasks.
    """
    lines = spread(sales.select("sls_cust_id", "sls_ord_num", "sls_order_dt", "sls_sales"), ["sls_cust_id", "sls_ord_num"])
    orders = _dated_lines(lines).groupBy("sls_cust_id", "sls_ord_num").agg(F.max("sls_order_dt").alias("order_date"), total("sls_sales").alias("revenue"))
    buyers = orders.groupBy("sls_cust_id").agg(
        F.max("order_date").alias("last_order_date"), F.count("sls_ord_num").alias("orders"), F.sum("revenue").alias("revenue"),
    )
    # Stored, as the count, three sorts and the result all read them.
    buyers = materialize(_of_customers(buyers, customers).withColumnRenamed("sls_cust_id", "cst_id"))
    n = buyers.count()
    places = [-(-k * n // SCORES) for k in range(1, SCORES)] if n else []

    def score(column: str) -> Column:
        bounds = _values_at(buyers, column, sorted(set(places))) if places else []
        value = dict(zip(sorted(set(places)), bounds))
        return sum(((F.col(column) > F.lit(value[p])).cast("int") for p in places), F.lit(1)).cast("int")

    return buyers.select(
        "cst_id", "last_order_date", "orders", "revenue", score("last_order_date").alias("recency_score"),
        score("orders").alias("frequency_score"), score("revenue").alias("revenue_score"),
    )
