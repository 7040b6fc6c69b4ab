"""Feed files on disk read back exactly like the same lines in the landing zone."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from starloom.plans import loads as LD
from starloom.sources import csv_files
from starloom.sources import landing as L
from starloom.sources.tables import read_table
from starloom.sources.warehouse import Warehouse

FEED_TABLES = {
    "crm_cust": "crm_cust_info", "crm_prd": "crm_prd_info", "crm_sales": "crm_sales_details",
    "erp_cust": "erp_cust_az12", "erp_loc": "erp_loc_a101", "erp_cat": "erp_px_cat_g1v2",
}


def _write_files(spark, tables_dir, root):
    """Write each file's first delivery from the landing table as a real CSV file."""
    lines = L.first_deliveries(read_table(spark, tables_dir, "landing_lines"))
    by_file = {}
    for r in lines.select("feed", "file_name", "line_no", "line").collect():
        by_file.setdefault((r.feed, r.file_name), []).append((r.line_no, r.line))
    for (feed, name), rows in by_file.items():
        os.makedirs(os.path.join(root, feed), exist_ok=True)
        text = "\n".join(line for _, line in sorted(rows))
        with open(os.path.join(root, feed, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text + "\n")
    return {FEED_TABLES[f]: os.path.join(root, f) for f in {f for f, _ in by_file}}


def test_files_round_trip_to_the_landing_parse(spark, small_dir):
    root = tempfile.mkdtemp(prefix="starloom-feeds-")
    paths = _write_files(spark, small_dir, root)
    landing = L.classify_lines(read_table(spark, small_dir, "landing_lines"))
    for table, path in sorted(paths.items()):
        feed = csv_files.feed_for_table(table)
        rows, rejects = csv_files.read_feed(spark, path, feed)
        got = Counter(
            tuple(r) for r in rows.withColumn("file_name", F.regexp_extract("file_name", r"([^/]+)$", 1)).collect()
        )
        expected = Counter(tuple(r) for r in L.typed_rows(landing, feed, origin=("file_name",)).collect())
        assert got == expected, table
        got_rej = Counter(
            (r.file_name.rsplit("/", 1)[-1], r.reason) for r in rejects.collect()
        )
        want_rej = Counter(
            (r.file_name, r.reason) for r in L.rejects(landing).where(F.col("feed") == feed.name).collect()
        )
        assert got_rej == want_rej, table


def test_bronze_load_from_files(spark, small_dir):
    root = tempfile.mkdtemp(prefix="starloom-feeds-")
    paths = _write_files(spark, small_dir, root)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="starloom-wh-"), "files")
    audit = LD.load_bronze_files(wh, paths)
    loaded = {r.table_name: r.rows for r in audit}
    landing = L.classify_lines(read_table(spark, small_dir, "landing_lines"))
    for table in paths:
        feed = csv_files.feed_for_table(table)
        assert loaded[table] == L.typed_rows(landing, feed).count()
        assert wh.table("bronze", table).count() == loaded[table]
    assert loaded["quarantine"] == L.rejects(landing).count()
