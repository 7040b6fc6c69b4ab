"""Named jobs of the warehouse.

Each public function takes a SparkSession and the folder holding the raw
tables (``<name>.parquet``) and returns a DataFrame.  Where a job's result can
be stated in plain SQL, the SQL lies beside the code as ``<job>.sql``; tests
run it with DuckDB over the same tables and compare.  A job whose rows carry
the run's load time has ``<job>_unstamped.sql`` instead, stating its rows
without the ``dwh_create_date`` column.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(__file__)


def result_sql(name: str) -> str | None:
    """The plain-SQL statement of a job's result, if it has one."""
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


UNSTAMPED = "_unstamped"


def all_result_sql(include_unstamped: bool = False) -> dict[str, str]:
    """Every job that has a plain-SQL statement of its whole result.

    With ``include_unstamped`` the statements of load-stamped jobs (without
    their stamp column) are included under their file names.
    """
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        if not fname.endswith(".sql"):
            continue
        name = fname[:-4]
        if name.endswith(UNSTAMPED) and not include_unstamped:
            continue
        out[name] = result_sql(name)
    return out
