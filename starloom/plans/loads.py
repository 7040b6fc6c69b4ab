"""Load jobs: landing lines -> raw tables -> clean tables -> star schema.

Every step replaces one table as a whole and records an audit row (layer,
table, rows written, seconds, status, error).  The first failure is recorded
and then raised; tables after it are not touched.  A run has one load time,
stamped on every clean row, and one ``as_of`` date.

A refresh can be resumed: steps that the same run already completed are
skipped and the rest are redone, so a stopped or failed refresh ends with the
same tables as an uninterrupted one.  Because every step overwrites its
table, a resumed step never leaves a row twice.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.modeling import temporary_tables
from starloom.plans import gold as G
from starloom.plans import silver as S
from starloom.sources import csv_files
from starloom.sources import landing as L
from starloom.sources.schemas import FEEDS, RAW_TABLES
from starloom.sources.warehouse import AuditRow, Warehouse


class LoadFailed(RuntimeError):
    """A load step failed; its audit row has been stored."""


class RefreshInterrupted(RuntimeError):
    """A refresh was stopped on request in the middle of replacing a table."""


@dataclass
class Run:
    """Identity and fixed parameters of one load run."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    load_time: dt.datetime = field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))
    as_of: dt.date = S.DEFAULT_AS_OF


@dataclass
class Step:
    layer: str
    table: str
    build: Callable[[], DataFrame]


def unfinished_run(wh: Warehouse) -> Run | None:
    """The newest run, if it failed or stopped before its last table was written.

    Rebuilt from the stored audit (run id, load time, as_of), so a new
    process can resume it after a crash or a failure.  Older runs never count,
    since later ones have replaced their tables.
    """
    wh.create_layers()
    audit = wh.audit()
    newest = audit.agg(F.max_by("run_id", "written_at")).first()[0]
    own = audit.where(F.col("run_id") == newest)
    latest = own.groupBy("layer", "table_name").agg(F.max_by("status", F.struct("written_at", F.col("status") != "started")).alias("status"))
    if newest is None or latest.where("status != 'ok'").isEmpty():
        return None
    row = own.select("run_id", "load_time", "as_of").first()
    return Run(run_id=row["run_id"], load_time=row["load_time"], as_of=row["as_of"])


def completed_steps(wh: Warehouse, run: Run) -> set[tuple[str, str]]:
    """(layer, table) pairs the run has already written successfully."""
    rows = (
        wh.audit().where((F.col("run_id") == run.run_id) & (F.col("status") == "ok"))
        .select("layer", "table_name").distinct().collect()
    )
    return {(r[0], r[1]) for r in rows}


def run_steps(
    wh: Warehouse,
    run: Run,
    steps: list[Step],
    skip: set[tuple[str, str]] = frozenset(),
    interrupt_at: tuple[str, str] | None = None,
) -> list[AuditRow]:
    """Write each step's table in order, auditing every write.

    Returns the audit rows of the steps run.  A table is marked as started
    before it is written and its outcome is stored right after, so that even
    a killed run shows where it stood.  The first failure raises
    :class:`LoadFailed`.  ``interrupt_at`` stops the run while that table is
    being replaced (the table is left empty), as a crash would.  Intermediate
    tables that the steps store are deleted at the end.
    """
    with temporary_tables(wh.spark):
        return _run_steps(wh, run, steps, skip, interrupt_at)


def _run_steps(
    wh: Warehouse, run: Run, steps: list[Step], skip: set[tuple[str, str]], interrupt_at: tuple[str, str] | None
) -> list[AuditRow]:
    audit: list[AuditRow] = []
    todo = [(i, step) for i, step in enumerate(steps) if (step.layer, step.table) not in skip]

    def row(i: int, step: Step, status: str, rows: int | None = None, seconds: float = 0.0, error: Exception | None = None) -> AuditRow:
        return AuditRow(
            run.run_id, run.load_time, run.as_of, i, step.layer, step.table, rows, seconds, status,
            type(error).__name__ if error else None, str(error) if error else None, dt.datetime.now(),
        )

    if todo:
        wh.append_audit([row(*todo[0], "started")])
    for n, (i, step) in enumerate(todo):
        start = time.monotonic()
        try:
            if interrupt_at == (step.layer, step.table):
                wh.empty(step.layer, step.table)
                raise RefreshInterrupted(f"stopped while replacing {step.layer}.{step.table}")
            rows = wh.overwrite(step.layer, step.table, step.build())
        except Exception as exc:
            audit.append(row(i, step, "failed", None, time.monotonic() - start, exc))
            wh.append_audit(audit[-1:])
            raise LoadFailed(f"{step.layer}.{step.table}: {exc}") from exc
        audit.append(row(i, step, "ok", rows, time.monotonic() - start))
        wh.append_audit(audit[-1:] + [row(*following, "started") for following in todo[n + 1 : n + 2]])
    return audit


# --- bronze -------------------------------------------------------------------


def bronze_steps(wh: Warehouse, lines: DataFrame) -> list[Step]:
    staged: dict[str, DataFrame] = {}

    def parsed() -> DataFrame:
        if "df" not in staged:
            staged["df"] = L.classify_lines(lines)
        return staged["df"]

    steps = [Step("bronze", f.table, lambda f=f: L.typed_rows(parsed(), f)) for f in FEEDS]
    steps.append(Step("bronze", "quarantine", lambda: L.rejects(parsed())))
    return steps


def load_bronze(wh: Warehouse, lines: DataFrame, run: Run | None = None) -> list[AuditRow]:
    """Load the six raw tables and the quarantine from landing lines."""
    run = run or Run()
    wh.create_layers()
    return run_steps(wh, run, bronze_steps(wh, lines))


def bronze_file_steps(wh: Warehouse, paths: dict[str, str | list[str]]) -> list[Step]:
    """Steps loading raw tables from feed files; ``paths`` maps raw table -> files."""
    spark = wh.spark
    parsed = {t: csv_files.read_feed(spark, p, csv_files.feed_for_table(t)) for t, p in paths.items()}
    steps = [
        Step("bronze", f.table, lambda t=f.table: parsed[t][0].drop("file_name"))
        for f in FEEDS if f.table in parsed
    ]

    def quarantine() -> DataFrame:
        parts = [rej.select("file_name", F.lit(None).cast("int").alias("line_no"), "feed", "line", "reason")
                 for _, rej in parsed.values()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    if parsed:
        steps.append(Step("bronze", "quarantine", quarantine))
    return steps


def load_bronze_files(wh: Warehouse, paths: dict[str, str | list[str]], run: Run | None = None) -> list[AuditRow]:
    """Load raw tables from delivered CSV files, in feed order, replacing them.

    ``paths`` maps a raw table name (``crm_cust_info`` ...) to a file, folder
    or list of files of its feed.
    """
    run = run or Run()
    wh.create_layers()
    return run_steps(wh, run, bronze_file_steps(wh, paths))


def bronze_summary(wh: Warehouse, audit: list[AuditRow]) -> DataFrame:
    """Rows loaded and rejected per raw table of a bronze load."""
    loaded = {r.table_name: r.rows for r in audit if r.layer == "bronze"}
    rejected = {
        r[0]: r[1]
        for r in wh.table("bronze", "quarantine").groupBy("feed").count().collect()
    }
    rows = [(f.table, int(loaded.get(f.table) or 0), int(rejected.get(f.name, 0))) for f in FEEDS]
    return wh.spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_rejected bigint")


# --- silver -------------------------------------------------------------------


def silver_steps(wh: Warehouse, run: Run, raw: dict[str, DataFrame] | None = None) -> list[Step]:
    def source() -> dict[str, DataFrame]:
        return raw if raw is not None else {t: wh.table("bronze", t) for t in RAW_TABLES}

    def build(table: str) -> DataFrame:
        return S.silver_builds(source(), run.as_of, run.load_time)[table]()

    return [Step("silver", t, lambda t=t: build(t)) for t in RAW_TABLES]


def load_silver(
    wh: Warehouse, run: Run | None = None, raw: dict[str, DataFrame] | None = None
) -> list[AuditRow]:
    """Cleanse the raw tables (the bronze layer, or ``raw``) into the clean layer."""
    run = run or Run()
    wh.create_layers()
    return run_steps(wh, run, silver_steps(wh, run, raw))


# --- gold ---------------------------------------------------------------------


def gold_steps(wh: Warehouse) -> list[Step]:
    def silver(t: str) -> DataFrame:
        return wh.table("silver", t)

    return [
        Step("gold", "dim_customers", lambda: G.dim_customers(
            silver("crm_cust_info"), silver("erp_cust_az12"), silver("erp_loc_a101"))),
        Step("gold", "dim_product", lambda: G.dim_product(silver("crm_prd_info"), silver("erp_px_cat_g1v2"))),
        # The fact reads the published dimensions, so its keys are theirs.
        Step("gold", "fact_sales", lambda: G.fact_sales(
            silver("crm_sales_details"), wh.table("gold", "dim_product"), wh.table("gold", "dim_customers"))),
    ]


def publish_gold(wh: Warehouse, run: Run | None = None) -> list[AuditRow]:
    """Materialise the star schema from the clean layer."""
    run = run or Run()
    wh.create_layers()
    return run_steps(wh, run, gold_steps(wh))


# --- whole refresh ------------------------------------------------------------


def refresh(
    wh: Warehouse,
    lines: DataFrame,
    run: Run | None = None,
    resume: bool = False,
    interrupt_at: tuple[str, str] | None = None,
) -> list[AuditRow]:
    """Full refresh from landing lines through raw, clean and star tables.

    With ``resume`` the steps ``run`` already completed are skipped.
    """
    run = run or Run()
    wh.create_layers()
    steps = bronze_steps(wh, lines) + silver_steps(wh, run) + gold_steps(wh)
    skip = completed_steps(wh, run) if resume else set()
    return run_steps(wh, run, steps, skip, interrupt_at)


def run_audit(wh: Warehouse, run: Run) -> DataFrame:
    """The run's audit: the latest attempt of each table it wrote."""
    a = wh.audit().where(F.col("run_id") == run.run_id)
    latest = a.groupBy("layer", "table_name").agg(
        F.max_by(F.struct(*a.columns), F.struct("written_at", F.col("status") != "started")).alias("_r")
    )
    return latest.select("_r.*")


def table_counts(spark: SparkSession, wh: Warehouse, tables: list[tuple[str, str]]) -> DataFrame:
    """Row counts of stored tables, one aggregate job for all of them."""
    parts = [
        wh.table(layer, t).agg(
            F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows")
        )
        for layer, t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
