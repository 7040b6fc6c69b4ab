"""The clean tables and the star schema against their plain-SQL statements."""

from __future__ import annotations

import pytest

from starloom.queries import result_sql, star
from tests.compare import assert_same_rows

SILVER = [
    "silver_customers", "silver_products", "silver_sales",
    "silver_demographics", "silver_locations", "silver_categories",
]


@pytest.mark.parametrize("name", ["dim_product", "dim_customers"])
def test_dimensions_match_sql(spark, mid_dir, name):
    df = getattr(star, name)(spark, mid_dir)
    n = assert_same_rows(df, mid_dir, result_sql(name))
    keys = sorted(r[0] for r in df.select(df.columns[0]).collect())
    assert keys == list(range(1, n + 1))


def test_products_agree_on_window_and_numbering_paths(spark, mid_dir):
    from starloom.plans import silver
    from starloom.sources.tables import read_table

    raw = read_table(spark, mid_dir, "crm_prd_info")
    by_window = silver.clean_products(raw).drop("dwh_create_date")
    by_numbering = silver.clean_products(raw, max_group_rows=0).drop("dwh_create_date")
    assert sorted(map(tuple, by_window.collect())) == sorted(map(tuple, by_numbering.collect()))


def test_build_gold_from_clean_tables_matches_the_jobs(spark, small_dir):
    from starloom.plans import gold, silver
    from starloom.sources.tables import read_raw

    built = gold.build_gold(silver.build_silver(read_raw(spark, small_dir)))
    for name in ("dim_customers", "dim_product", "fact_sales"):
        expected = getattr(star, name)(spark, small_dir)
        assert sorted(map(tuple, built[name].collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
