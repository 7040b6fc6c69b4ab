"""Every job that has a plain-SQL statement gives the same rows as DuckDB.

Run on the mid-size table set and on the small odd set, which holds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from starloom.queries import UNSTAMPED, all_result_sql
from starloom.queries.registry import JOBS
from tests.compare import assert_same_rows

# The column that carries the run's load time, which SQL cannot know.
LOAD_TIME = "dwh_create_date"

SQL = all_result_sql(include_unstamped=True)
NAMES = sorted(SQL)


def _job(name):
    return name[: -len(UNSTAMPED)] if name.endswith(UNSTAMPED) else name


def test_every_statement_names_a_job():
    assert all(_job(n) in JOBS for n in NAMES)


def _check(spark, tables_dir, name):
    df = JOBS[_job(name)](spark, tables_dir)
    if name.endswith(UNSTAMPED):
        df = df.drop(LOAD_TIME)
    return assert_same_rows(df, tables_dir, SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_mid_tables(spark, mid_dir, name):
    _check(spark, mid_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)
