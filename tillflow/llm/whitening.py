"""Whitening of vectors: their leading uncorrelated directions, each scaled to unit variance.

The covariance is never formed, as that would square the error. Every task reduces its
centred rows, block by block, to the triangular factor of a QR decomposition; factors are
merged in a tree, and the last one has the same singular values and directions as all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.bidiagonal import leading_directions
from tillflow.llm.storage import written

_ROWS_AT_ONCE = 1024


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Arrow lists of whole numbers as a matrix; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    lengths = np.diff(vectors.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def triangular_factor(rows: DataFrame, centred: Callable[[pa.Array], np.ndarray], width: int, fan_in: int = 16) -> np.ndarray:
    """The triangular factor of all centred rows of ``v``.

    Each task gives one factor, ``width`` squared numbers. A task merges at most ``fan_in`` of
    them, and as many rounds follow as it takes to leave one.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor, part = np.zeros((0, width)), None
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                some = batch.slice(start, _ROWS_AT_ONCE)
                part = some.column("part")[0].as_py()
                factor = np.linalg.qr(np.vstack([factor, centred(some.column("v"))]), mode="r")
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([factor.ravel()])], names=["part", "r"])

    def merge(some: pd.DataFrame) -> pd.DataFrame:
        stacked = np.vstack([np.reshape(r, (-1, width)) for r in some.sort_values("part")["r"]])
        return pd.DataFrame({"part": [some["part"].min() // fan_in], "r": [np.linalg.qr(stacked, mode="r").ravel()]})

    schema = "part long, r array<double>"
    factors = written(rows.select(F.spark_partition_id().cast("long").alias("part"), "v").mapInArrow(reduce, schema), "whitening")
    last = factors.agg(F.max("part")).first()[0]
    while last:
        factors, last = factors.groupBy(F.floor(F.col("part") / fan_in)).applyInPandas(merge, schema), last // fan_in
    factor = np.reshape(factors.first()["r"], (-1, width))
    return np.vstack([factor, np.zeros((width - len(factor), width))])


def whiten(vectors: DataFrame, most: int = 8) -> DataFrame:
    """Project every vector on the ``most`` directions of greatest variance, scaled to variance one.

    ``vectors`` has ``vec_id`` and ``v``, an array of whole numbers; shorter ones count as filled up
    with zeros. Returns a row per vector and ``component`` (from 1, by falling variance): ``n``
    vectors in all; ``deviation``, the exact sum over dimensions of (n * value - sum of values)
    squared; ``whitened``; ``explained``, the component's share of the variance; and
    ``identity_error``, the largest difference between the covariance of the results and the
    identity. Directions without variance have no component, so equal vectors, or a single one,
    give no rows, as does an empty table. Rows whose ``v`` is null or holds a null take no part; others may
    repeat or lack an id.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    rows = written(vectors.where("v is not null and not exists(v, x -> x is null)").select(F.col("vec_id").cast("long"), F.col("v").cast("array<long>")),
                   "whitening")
    n, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    sums = np.zeros(width or 0, np.int64)
    for row in rows.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect():
        sums[row["at"]] = row["x"]  # one row per dimension

    factor = triangular_factor(rows, lambda v: (n * _rows(v, width) - sums) / n, width) if width else np.zeros((0, 0))
    squares, directions = leading_directions(factor, most)
    if not len(squares):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(squares / n)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                some = batch.slice(start, _ROWS_AT_ONCE)
                away = n * _rows(some.column("v"), width) - sums
                exact = away if float(np.abs(away).max()) ** 2 * width < 2**62 else away.astype(object)
                deviation = [Decimal(int(x)) for x in (exact * exact).sum(1)]
                yield pa.RecordBatch.from_arrays(
                    [some.column("vec_id"), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(away / n @ scaled))],
                    names=["vec_id", "deviation", "w"])

    done = written(rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), w array<double>"), "whitening")
    k = len(squares)
    moments = [F.covar_pop(F.col("w")[i], F.col("w")[j]) - float(i == j) for i in range(k) for j in range(i + 1)]
    error = done.agg(F.greatest(*[F.abs(m) for m in moments], F.lit(0.0))).first()[0]
    shares = F.lit((squares / (factor**2).sum()).tolist())
    return done.select("vec_id", "deviation", F.posexplode("w").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"))
