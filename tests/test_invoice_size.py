"""Large runs: texts are made last, tasks get a bounded number of lines, and small files share a batch."""

import os

import builders
from pyspark.sql import functions as F

from tillflow.functions.columns import K, spread_by_key


def test_many_lines_are_spread_over_more_tasks(spark):
    rows = spark.range(1000).select(*[F.col("id").cast("string").alias(k) for k in K])
    spread = spread_by_key(rows, 10)
    assert spread.rdd.getNumPartitions() == 100
    assert sorted(r.terminal for r in spread.collect()) == sorted(str(i) for i in range(1000))
