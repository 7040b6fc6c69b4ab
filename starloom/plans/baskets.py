"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.cleanse import fold
from starloom.operators.modeling import materialize, spread

# Lines of an order that is paired whole, and products of a larger one that a task pairs with the rest.
PAIRED_ITEMS = 1_000


def _pairs_within(baskets: DataFrame) -> DataFrame:
    """The pairs of each order's sorted array ``products``."""
    firsts = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    rest = F.slice("products", F.col("place") + 2, F.size("products"))
    return firsts.select("product_a", F.explode(rest).alias("product_b"))


def _pairs_in_parts(items: DataFrame, paired_items: int) -> DataFrame:
    """The pairs of orders with very many products, each order spread over tasks.

    The products of an order are paired in parts of ``paired_items``: each
    task gets one part and the whole order.
    """
    orders = items.groupBy("order_number").agg(F.ceil(F.count(F.lit(1)) / paired_items).cast("int").alias("parts"))
    mixed = items.join(orders, "order_number")
    one = mixed.select("order_number", F.pmod(F.xxhash64("product"), "parts").cast("int").alias("part"), F.col("product").alias("product_a"))
    other = mixed.select("order_number", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product").alias("product_b"))
    return one.join(other, ["order_number", "part"]).where("product_a < product_b").select("product_a", "product_b")


def bought_together(lines: DataFrame, paired_items: int = PAIRED_ITEMS) -> DataFrame:
    """How often two products share an order, and how much more often than chance.

    ``lines`` needs ``sls_ord_num`` and ``sls_prd_key``; lines without either
    don't count.  A product counts once per order.  An order of at most
    ``paired_items`` lines is brought together once and paired in place;
    larger ones are spread over tasks.
    """
    sold = lines.select(F.col("sls_ord_num").alias("order_number"), fold("sls_prd_key").alias("product"))
    # Stored, so that Spark knows how few they are.
    large = materialize(sold.groupBy("order_number").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > paired_items).select("order_number"))
    usual = spread(sold, ["order_number"]).dropna().join(large, "order_number", "left_anti")
    baskets = materialize(usual.groupBy("order_number").agg(F.sort_array(F.collect_set("product")).alias("products")).select("products"))
    items = materialize(sold.dropna().join(large, "order_number", "left_semi").distinct())

    n_orders = baskets.select(F.lit(1)).unionAll(items.select("order_number").distinct().select(F.lit(1))).agg(F.count(F.lit(1)).alias("all_orders"))
    holding = baskets.select(F.explode("products").alias("product")).unionByName(items.select("product")).groupBy("product").agg(
        F.count(F.lit(1)).alias("orders"))
    # Orders make more pairs than they have products, so few orders go to a task.
    pairs = _pairs_within(spread(baskets, ["products"])).unionByName(_pairs_in_parts(items, paired_items)).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))

    def orders_of(side: str) -> DataFrame:
        return holding.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))

    lift = F.col("orders_together") * F.col("all_orders").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    # The number of all orders is a single row.
    return pairs.join(orders_of("a"), "product_a").join(orders_of("b"), "product_b").join(F.broadcast(n_orders)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
