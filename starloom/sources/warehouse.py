"""The layered warehouse: raw (bronze), clean (silver) and star (gold) tables.

Each layer is a namespace ``<prefix>_<layer>`` in the session catalog; each
table is a Parquet table stored under ``<root>/<prefix>/<layer>/<table>``.
The storage location is explicit, so a new session re-registers existing
tables over the same files, and on a cluster ``root`` names shared storage.

Writes replace a table as a whole (never append), after conforming the
DataFrame to the table's fixed schema; the number of rows written is observed
during the write itself, without a second pass.
"""

from __future__ import annotations

import os
from collections import namedtuple
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.schemas import BRONZE, GOLD, SILVER

LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}

# Rejected landing lines.
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# One row per table written by a load run.
AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("load_time", T.TimestampNTZType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_class", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])


# One audit row, field by field.
AuditRow = namedtuple("AuditRow", AUDIT_SCHEMA.names)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target's columns by name, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Warehouse:
    """Catalog names and storage paths of one warehouse."""

    spark: SparkSession
    root: str
    prefix: str = "starloom"

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        return os.path.join(self.root, self.prefix, layer, table)

    # -- setup ---------------------------------------------------------------

    def _create_table(self, layer: str, table: str, schema: T.StructType, reset: bool) -> None:
        name = self.name(layer, table)
        if reset:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if self.spark.catalog.tableExists(name):
            return
        path = self.path(layer, table)
        # A table over a folder that does not exist yet reads as empty, so the
        # folder is only written when a reset must empty existing data.
        if reset and _has_data(self.spark, path):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{path}'")

    def create_layers(self, reset: bool = False) -> list[tuple[str, str]]:
        """Create the three namespaces and their typed tables.

        With ``reset`` every table is replaced by an empty one; otherwise
        existing tables (and stored data) are kept.  Returns (layer, table).
        """
        created = []
        for layer, tables in LAYERS.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
            for table, schema in tables.items():
                self._create_table(layer, table, schema, reset)
                created.append((layer, table))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database('audit')}")
        self._create_table("bronze", "quarantine", QUARANTINE_SCHEMA, reset)
        self._create_table("audit", "load_audit", AUDIT_SCHEMA, reset)
        return created

    # -- reads and writes ----------------------------------------------------

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def schema(self, layer: str, table: str) -> T.StructType:
        if layer == "bronze" and table == "quarantine":
            return QUARANTINE_SCHEMA
        return LAYERS[layer][table]

    def overwrite(self, layer: str, table: str, df: DataFrame) -> int:
        """Replace a table's contents with ``df``; return the rows written."""
        out = conform(df, self.schema(layer, table))
        obs = Observation(f"{self.prefix}_{layer}_{table}")
        counted = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("overwrite").parquet(self.path(layer, table))
        self.spark.catalog.refreshTable(self.name(layer, table))
        return int(obs.get["rows"])

    def publish(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a named table beyond the layer's fixed ones, replacing it, and return the table."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
        df.write.mode("overwrite").option("path", self.path(layer, table)).saveAsTable(self.name(layer, table))
        return self.table(layer, table)

    def empty(self, layer: str, table: str) -> None:
        """Replace a table with an empty one."""
        schema = self.schema(layer, table)
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(layer, table))
        self.spark.catalog.refreshTable(self.name(layer, table))

    def append_audit(self, rows: list[tuple]) -> None:
        """Append audit rows (a handful per run) to the audit table."""
        df = self.spark.createDataFrame(rows, AUDIT_SCHEMA)
        df.write.mode("append").parquet(self.path("audit", "load_audit"))
        self.spark.catalog.refreshTable(self.name("audit", "load_audit"))

    def audit(self) -> DataFrame:
        return self.table("audit", "load_audit")


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
