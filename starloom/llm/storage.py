"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the session's checkpoint folder; nothing is created yet."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


class Stored:
    """A table written once as Parquet in the shared folder.

    The stored copy (``df``) fixes row order and content, cuts the lineage
    and outlives lost executors.
    """

    def __init__(self, df: DataFrame, name: str) -> None:
        self._spark = df.sparkSession
        self._path = new_folder(self._spark, name)
        df.write.parquet(self._path)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        """Delete the copy, once nothing reads it any more."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The stored copy of ``df``, for results that are read until the job ends."""
    return Stored(df, name).df
