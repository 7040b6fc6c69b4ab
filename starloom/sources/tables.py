"""Reading the raw tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``.

    Column pruning and filters applied later reach the Parquet scan.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several raw tables into a name -> DataFrame mapping."""
    from starloom.sources.schemas import RAW_TABLES

    return {n: read_table(spark, tables_dir, n) for n in (names or RAW_TABLES)}
