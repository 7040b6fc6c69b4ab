"""Finding the raw rows behind a reported problem."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.cleanse import fold, product_number, remove_chars, strip_prefix


def _record(df: DataFrame) -> Column:
    """A row as text: its values in column order joined by commas, NULL as nothing."""
    def text(f: T.StructField) -> Column:
        timed = isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
        return F.coalesce(F.date_format(f.name, "yyyy-MM-dd HH:mm:ss") if timed else F.col(f.name).cast("string"), F.lit(""))

    return F.concat_ws(",", *(text(f) for f in df.schema.fields))


def trace_keys(raw: dict[str, DataFrame], customers: Sequence[int], products: Sequence[str]) -> DataFrame:
    """Every raw row about the given customer ids and full product keys, repeats kept.

    The ERP tables know customers by their business key, so their rows are
    found through every key that the CRM has for a chosen id.
    """
    spark = raw["crm_cust_info"].sparkSession
    ids = spark.createDataFrame([(str(c), c) for c in sorted(set(customers))], "chosen_key string, key long")
    keys = spark.createDataFrame([(p,) for p in sorted(set(products))], "chosen_key string")
    numbers = keys.select("chosen_key", fold(product_number("chosen_key")).alias("key"))
    business = raw["crm_cust_info"].join(ids, F.col("cst_id") == F.col("key")).select("chosen_key", fold("cst_key").alias("key")).distinct()

    def rows(table: str, key: Column, chosen: DataFrame) -> DataFrame:
        # The key comes from the untouched row, so that the record shows it as stored.
        df = raw[table]
        return df.select(key.alias("own_key"), _record(df).alias("record")).join(chosen, F.col("own_key") == F.col("key")).select(
            "chosen_key", F.lit(table).alias("table_name"), "record")

    return reduce(DataFrame.unionByName, [
        rows("crm_cust_info", F.col("cst_id").cast("long"), ids),
        rows("crm_sales_details", F.col("sls_cust_id").cast("long"), ids),
        rows("erp_cust_az12", fold(strip_prefix("cid", "NAS")), business),
        rows("erp_loc_a101", fold(remove_chars("cid", "-")), business),
        rows("crm_prd_info", fold("prd_key"), keys.select("chosen_key", fold("chosen_key").alias("key"))),
        rows("crm_sales_details", fold("sls_prd_key"), numbers),
    ])
