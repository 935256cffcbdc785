"""Idempotent batch insert of the store's CSV sales into the stream-maintained sales table."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import entities as E
from tillflow.operators.cleaning import first_per_key, split_rejects
from tillflow.plans import messages as M
from tillflow.plans.silver import sales_export_lines
from tillflow.sinks import keyed


def batch_writer_id() -> int:
    """A write id for a batch load, above any micro-batch id of the stream writer."""
    return keyed.LOAD_IDS + time.time_ns() // 1000


def insert_new_batch_sales(spark: SparkSession, sales_lines: DataFrame, load, rejects_path: str) -> int:
    """Stage the export's sales, set invalid lines aside and insert the SalesIDs the target lacks.

    Candidates are typed by the stream's rules; per SalesID the first valid
    line (file name, then line number) is the candidate. The insert is one
    write of the absent keys; existing rows never change. Returns rows inserted.
    """
    typed = M.type_lines(sales_export_lines(sales_lines), E.SALES_TOPIC)
    valid, rejects = split_rejects(typed)
    writer = batch_writer_id()
    keyed.write_batch_rows(
        rejects.select("file_name", "line_no", F.col("reject_reason").alias("reason")), rejects_path, writer)
    names = [f.name for f in E.SALES_TYPED.fields]
    staged = first_per_key(valid.select(*names, "file_name", "line_no"), ["SalesID"], ["file_name", "line_no"])
    return load.table.insert(staged.select(*names, keyed.arrival_now().alias("arrived")), writer)
