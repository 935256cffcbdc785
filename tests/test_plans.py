"""Physical plans: no Python in the hot path, pushed-down scans, no needless shuffles."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow import entities as E
from tillflow.operators.projection import TOGETHER, once
from tillflow.plans import audits as A
from tillflow.plans import messages as M
from tillflow.plans.layers import Layers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_sales_runs_without_python(spark, small_dir):
    plan = _plan(Layers(spark, small_dir).sales)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_message_json_is_parsed_once_per_row(spark, small_dir):
    typed = M.type_messages(M.topic_messages(Layers(spark, small_dir).raw.topic_log, E.SALES_TOPIC), E.SALES_TOPIC)
    plan = _plan(typed.filter("reject_reason IS NULL"))
    assert plan.count("from_json") <= 2


def test_parse_audit_classes_each_field_once_per_message(spark, small_dir):
    """The patterns of a field are not run again for every class that is counted."""
    plan = _plan(A.field_parse_audit(Layers(spark, small_dir).raw.topic_log))
    assert 0 < plan.count("RLIKE") <= 2 * sum(map(len, A.AUDITED_FIELDS.values()))


def test_many_columns_are_divided_among_generators(spark):
    made = once(spark.range(3), {f"c{k}": F.col("id") + k for k in range(2 * TOGETHER + 1)})
    assert [tuple(r) for r in made.collect()] == [(i, *range(i, i + 2 * TOGETHER + 1)) for i in range(3)]
    assert made._jdf.queryExecution().optimizedPlan().toString().count("Generate") == 3
