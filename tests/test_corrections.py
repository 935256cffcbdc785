"""Edges of loads, merges and models: rows that must fail, vanish or fall into place."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tillflow import entities as E
from tillflow.functions.codec import decode_status
from tillflow.sources.topics import publish_csv_extracts


@pytest.mark.parametrize(("text", "valid"), [
    ('{"SalesID":"5"}', True), (' {"a":{"b":[1]}} ', True), ("{}", True),
    ("{'SalesID':'5'}", False), ('{"SalesID":"5"}] x', False), ('{"SalesID":"5"}} x', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}, "w": {"b":2}', False), ("[1]", False), ("5", False), ('{"a":', False), ("", False),
])
def test_only_one_strict_json_object_is_valid(spark, text, valid):
    df = spark.createDataFrame([(bytearray(text.encode()),)], "value binary")
    assert (df.select(decode_status(F.col("value"))).first()[0] is None) == valid


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_publishing_skips_missing_folders(spark, tmp_path):
    _write(str(tmp_path / "in/employees/e.csv"), ",".join(E.EMPLOYEE_COLUMNS) + "\n" + ",".join("1" for _ in E.EMPLOYEE_COLUMNS) + "\n")
    rows = publish_csv_extracts(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert [r["topic"] for r in rows] == [E.EMPLOYEES_TOPIC]


def _enriched(spark, rows):
    return spark.createDataFrame(rows, "SalesID int, CustomerID int, CountryID int, SalesDate date, Quantity int, Revenue double")


def test_weekly_buyers_match_exact_counts(spark, small_dir):
    from tillflow.plans import jobs
    from tillflow.plans.layers import Layers

    sales = Layers(spark, small_dir).sales.filter(F.col("SalesDate").isNotNull() & F.col("CustomerID").isNotNull())
    exact = {r[0]: r[1] for r in sales.groupBy(F.trunc("SalesDate", "week")).agg(F.count_distinct("CustomerID")).collect()}
    for row in jobs.weekly_active_customers_job(spark, small_dir).collect():
        if exact.get(row["period"]):
            assert abs(row["active_est"] - exact[row["period"]]) <= max(1, 0.1 * exact[row["period"]])


def test_a_refresh_stores_every_layer(spark, small_dir):
    from tillflow.plans import jobs

    counts = {r[0]: r[1] for r in jobs.medallion_refresh_job(spark, small_dir).select("table", "rows").collect()}
    assert {"silver_sales", "enriched_sales", "monthly_sales_trend"} <= {name.split("/")[-1] for name in counts}
