"""Each query with reference SQL must return the same rows as DuckDB running that SQL."""

from __future__ import annotations

import glob
import os

import pytest

import tillflow.plans as plans_pkg
from tests.oracle import compare
from tillflow.plans import jobs

SQL_DIR = os.path.join(os.path.dirname(plans_pkg.__file__), "sql")
CASES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, tables_dir, name):
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        sql = fh.read()
    df = getattr(jobs, f"{name}_job")(spark, tables_dir)
    ok, message = compare(df, sql, tables_dir)
    assert ok, message
