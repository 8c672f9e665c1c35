"""Physical plans: no Cartesian products or Python evaluation, and sale lines shuffled once."""

import os

from tillflow.plans import invoicing, reporting


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_invoice_plan_has_no_cartesian_or_python(spark, data_dir):
    plan = _plan(invoicing.invoice_documents(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_lines_shuffled_once_before_numbering(spark, data_dir):
    plan = _plan(invoicing.line_numbering(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "REPARTITION_BY_COL" in plan


def test_report_scan_prunes_columns(spark, data_dir):
    plan = _plan(reporting.vat_by_rate_daily(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "remision" not in scan and "precio" not in scan


def test_invoice_shuffles_each_fact_once(spark, data_dir):
    # Between the sizes of the largest dimension and the smallest fact.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "150k")
    try:
        plan = _plan(invoicing.invoice_documents(spark, os.path.join(data_dir, "sf0.1")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # sale lines, tenders and serials are each hash-partitioned on the transaction key once
    assert plan.count("Exchange hashpartitioning") <= 3
