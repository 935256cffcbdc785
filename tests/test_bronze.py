"""The bronze layer lands every raw row with its origin."""

from __future__ import annotations

import os

from tillflow.plans import jobs
from tillflow.plans.raw import RAW_TABLES


def test_bronze_lands_every_row(spark, small_dir):
    counts = {r.table: r.rows for r in jobs.bronze_layer_job(spark, small_dir).collect()}
    assert set(counts) == set(RAW_TABLES)
    for name in RAW_TABLES:
        assert counts[name] == spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).count()
