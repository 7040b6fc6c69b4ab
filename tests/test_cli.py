"""The command-line runner."""

from __future__ import annotations

from starloom.__main__ import main
from starloom.queries.registry import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_a_job_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "dim_product")
    assert main(["run", "dim_product", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["dim_product"](spark, small_dir).count()
