"""Sketch estimates within their bounds, and the audit sample's exact size."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tillflow.functions.columns import K
from tillflow.operators.estimates import audit_sample


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def location(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_audit_sample_takes_the_lowest_draws(spark):
    rows = [("2024-01-01", store, f"{k % 900:03d}", f"{k:04d}") for store, n in (("a", 3000), ("b", 7), ("c", 1)) for k in range(n)]
    keys = spark.createDataFrame([*rows, *rows[:50]], ", ".join(f"{k} string" for k in K))
    draws = {tuple(x)[:4]: x.u for x in keys.select(*K, F.expr(f"pmod(xxhash64({', '.join(K)}, 5), 2147483647)").alias("u")).collect()}
    for fraction, sizes in ((0.01, (30, 1, 1)), (0.5, (1500, 4, 1)), (1.0, (3000, 7, 1))):
        expected = [k for store, m in zip("abc", sizes) for k in sorted((k for k in draws if k[1] == store), key=draws.get)[:m]]
        assert sorted(map(tuple, audit_sample(keys, fraction, 5).collect())) == sorted(expected)
    assert audit_sample(keys.limit(0)).count() == 0
