"""Physical-plan properties of the main jobs."""

from __future__ import annotations

from starloom.queries import landing, quality, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_cleanse_is_one_stage_without_python(spark, mid_dir):
    plan = _plan(star.silver_sales(spark, mid_dir))
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_filters_and_columns_reach_the_scan(spark, mid_dir):
    df = quality.dq_null_or_negative(spark, mid_dir)
    plan = _plan(df)
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost,0))]" in plan
    assert "ReadSchema: struct<prd_id:bigint,prd_cost:int>" in plan


def test_fact_joins_broadcast_bounded_dimensions(spark, mid_dir):
    plan = _plan(star.fact_sales(spark, mid_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython"):
        assert python_node not in plan


def test_dedupe_is_a_partial_aggregation(spark, mid_dir):
    plan = _plan(star.silver_customers(spark, mid_dir))
    assert "partial_min_by" in plan
    assert "Window" not in plan


def test_numbered_dimension_has_no_single_partition_exchange(spark, mid_dir):
    plan = _plan(star.dim_product(spark, mid_dir))
    # The stored rows get their numbers while they are read.
    assert "Exchange" not in plan
    assert "Join" not in plan


def test_landing_lines_are_parsed_once(spark, mid_dir):
    for job in (landing.csv_ingest, landing.csv_rejects):
        plan = _plan(job(spark, mid_dir))
        assert "landing_lines.parquet" not in plan
        assert plan.count("FileScan parquet") <= 3


def test_unresolved_keys_read_sales_once(spark, mid_dir):
    plan = _plan(quality.dq_unresolved_keys(spark, mid_dir))
    assert plan.count("crm_sales_details.parquet") == 1
