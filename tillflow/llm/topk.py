"""Exact search for the highest inner products by a Voronoi join.

Pivots cut the vectors into cells. A cell's summary (its size, its radius and the few
smallest distances to its pivot) bounds the inner product of any query with its
members. From the summaries follows a score that each query's k-th best must reach,
and a query only travels to cells that can reach it. Each cell is searched on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.storage import written
from tillflow.llm.text import map_rows


def quantised(vector: str, factor: int = 1024) -> Column:
    """floor(factor * x) of each component; null if the vector or a component is null, infinite or no number."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Rows padded with zeros to ``width`` columns."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; in floating point where every sum fits."""
    if len(a) and len(b) and float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def asked_for(placed: DataFrame, sent: DataFrame) -> DataFrame:
    """The vectors of ``placed``, once for each block of queries in ``sent`` that goes to their part of a cell."""
    return placed.join(sent.select("cell", "part", "block").distinct(), ["cell", "part"])


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int | None = None, cell_rows: int = 8192,
                 query_rows: int = 4096) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row.

    ``vectors`` has ``vec_id`` and ``v`` (an array of whole numbers; shorter ones count as
    padded with zeros). Candidates are all rows but those of the query's own id. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. Rows
    with a null id or vector take no part, equal rows count once, and a query without candidates has no rows.

    Large cells are split into parts of about ``cell_rows`` vectors and many queries into
    blocks of about ``query_rows``, so one task never holds more than one part and one block.
    A part is copied only for blocks with a query that needs it. By default the number of
    ``pivots`` grows with the square root of the number of vectors, from 32 on.
    """
    names = "query_id long, rank int, vec_id long, score long"
    sound = written(vectors.where("vec_id is not null and v is not null").select(
        "vec_id", "v", is_query.alias("q")).distinct(), "topk")
    width, total = sound.agg(F.max(F.size("v")), F.count("*")).first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], names)
    pivots = pivots or max(32, int(total**0.5 / 8))
    drawn = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    points = np.unique(_matrix([r["v"] for r in drawn], width), axis=0).astype(np.float64)

    def near():
        def step(rows):
            x = _matrix(rows["v"], width).astype(np.float64)
            far = (x**2).sum(1)[:, None] - 2 * x @ points.T + (points**2).sum(1)
            cell = far.argmin(1)
            return {"vec_id": rows["vec_id"], "v": rows["v"], "q": rows["q"], "cell": cell,
                    "away": np.sqrt(((x - points[cell])**2).sum(1))}
        return step

    placed = written(map_rows(sound, near, "vec_id long, v array<long>, q boolean, cell int, away double"), "topk")
    summaries = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius"))
    first = F.row_number().over(Window.partitionBy("cell").orderBy("away"))
    nearest = placed.select("cell", "away").withColumn("_r", first).where(F.col("_r") <= k + 1).groupBy("cell").agg(
        F.sort_array(F.collect_list("away")).alias("nearest"))
    cells = summaries.join(nearest, "cell").collect()  # as many rows as pivots
    n_queries = placed.where("q").count()
    blocks = max(1, -(-n_queries // query_rows))
    parts = ["1"] * len(points)
    for r in cells:
        parts[r["cell"]] = str(-(-r["n"] // cell_rows))

    def reach():
        """Cells that may hold one of a query's k best."""
        at = np.array([r["cell"] for r in cells])
        radius = np.array([r["radius"] for r in cells])
        inner = np.full((len(cells), k + 1), np.inf)
        for row, r in zip(inner, cells):
            row[:len(r["nearest"])] = r["nearest"]

        at_once = max(1, 2**22 // inner.size)

        def some(x):
            middle, length = x @ points[at].T, np.sqrt((x**2).sum(1))[:, None]
            slack = 1e-9 * (1 + np.abs(middle).max(initial=0) + length.max(initial=0) * radius.max(initial=0))
            with np.errstate(invalid="ignore"):
                sure = middle[:, :, None] - np.nan_to_num(length[:, :, None] * inner, nan=np.inf)
            sure = np.sort(sure.reshape(len(x), -1), axis=1)[:, -(k + 1)] if len(x) else np.empty(0)
            return np.nonzero(middle + length * radius >= sure[:, None] - slack)

        def step(rows):
            x = _matrix(rows["v"], width).astype(np.float64)
            found = [(row + start, cell) for start in range(0, len(x), at_once) for row, cell in [some(x[start:start + at_once])]]
            row, cell = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 2
            return {"vec_id": [rows["vec_id"][r] for r in row], "v": [rows["v"][r] for r in row], "cell": at[cell]}
        return step

    part_count = F.element_at(F.split(F.lit(",".join(parts)), ","), F.col("cell") + 1).cast("int")
    going = written(map_rows(placed.where("q").select("vec_id", "v"), reach, "vec_id long, v array<long>, cell int"), "topk")
    sent = going.select("*", F.explode(F.sequence(F.lit(0), part_count - 1)).alias("part"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    dealt = placed.select("vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), part_count).cast("int").alias("part"))
    held = asked_for(dealt, sent).withColumnRenamed("block", "for_block")

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        there = there.sort_values("vec_id")
        ids, x = there["vec_id"].to_numpy(), _matrix(list(there["v"]), width)
        out = []
        for start in range(0, len(asked) if len(x) else 0, 256):
            some = asked.iloc[start:start + 256]
            scores = _products(_matrix(list(some["v"]), width), x)
            for query, row in zip(some["vec_id"], scores):
                least = np.partition(row, -(k + 1))[-(k + 1)] if len(row) > k + 1 else row.min()
                # Of equal scores the smaller ids come first, so a stable sort settles ties.
                at = np.flatnonzero(row >= least)
                at = at[ids[at] != query]
                at = at[np.argsort(-row[at], kind="stable")][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": row[at]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = sent.groupBy("cell", "part", "block").cogroup(held.groupBy("cell", "part", "for_block")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return found.select("query_id", best, "vec_id", "score").where(F.col("rank") <= k)
