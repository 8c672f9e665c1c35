"""SimHash groups, importance resampling and whitening against plain versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus import SCHEMA, documents, edited, odd_texts, prose
from tillflow.llm import bidiagonal, queries, resampling, simhash, whitening


def _fingerprint(text):
    many = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(many[k:k + 3]) for k in range(max(1, len(many) - 2))] if many else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest_reachable(ids, linked):
    """The smallest id reachable from each, by comparing all pairs."""
    best, changed = dict(ids), True
    while changed:
        changed = False
        for a in best:
            for b in best:
                if best[b] < best[a] and linked(a, b):
                    best[a], changed = best[b], True
    return best


def test_near_copies_equal_all_pairs(spark, tmp_path):
    r = random.Random(2)
    base = prose(r, 2500)
    texts = [*odd_texts(), *(prose(r, 30) for _ in range(30)), *(edited(r, base, k // 3) for k in range(40)), base, base]
    rows = [(3 * k + 1, t, "x", None, None) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    prints = {k: _fingerprint(t) for k, t, *_ in rows}
    want = _smallest_reachable({k: k for k in prints}, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = queries.near_copy_groups(spark, str(tmp_path))
    assert found.columns[:3] == ["doc_id", "fingerprint", "component_id"]
    assert {x[0]: x[1:3] for x in map(tuple, found.collect())} == {k: (f"{prints[k]:016x}", want[k]) for k in prints}
    assert len(set(want.values())) < len(want) - 15

    again = simhash.near_copies(docs.union(docs.withColumn("doc_id", F.lit(None))).withColumn("fingerprint", F.lit("own")))
    assert again.count() == 2 * len(rows) and again.where("component_id is null").isEmpty()
    assert simhash.near_copies(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("reach", [0, 1, 2])
def test_all_close_fingerprints_are_linked(spark, reach):
    r = random.Random(reach)
    values = {r.getrandbits(64) for _ in range(20)}
    for _ in range(60):
        values.add(r.choice(sorted(values)) ^ sum({1 << r.randrange(64) for _ in range(r.randint(1, 5))}))
    signed = {v - 2**64 if v >> 63 else v for v in values}
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), reach).collect()
    near = {frozenset(map(int, p)) for p in pairs}

    def close(a, b):
        return ((a ^ b) % 2**64).bit_count() <= 2 * reach

    assert all(close(*p) for p in near)
    ids = {v: v for v in signed}
    assert _smallest_reachable(ids, close) == _smallest_reachable(ids, lambda a, b: frozenset((a, b)) in near)


def _runs(text, longest):
    many = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(many), [" ".join(many[k:k + n]) for n in range(1, longest + 1) for k in range(len(many) - n + 1)]


def _resampled(docs, target, longest, buckets, percent, least):
    def counts(texts):
        return Counter(crc32(f.encode()) % buckets for t in texts for f in _runs(t, longest)[1])

    s, t = counts(x[1] for x in docs), counts(target)
    gain = [math.floor(1000 * math.log((t[b] + 1.0) * (s.total() + buckets) / ((s[b] + 1.0) * (t.total() + buckets))))
            for b in range(buckets)]
    out = {}
    for k, text, *_ in docs:
        n, features = _runs(text, longest)
        weight = sum(gain[crc32(f.encode()) % buckets] for f in features)
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        out[k] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n]
    able = sorted((k for k in out if out[k][4] >= least), key=lambda k: (-out[k][2], k))
    for rank, k in enumerate(able[:percent * len(able) // 100], 1):
        out[k][3] = rank
    return {k: tuple(v[:4]) for k, v in out.items()}


def test_resampling_equals_plain_counts(spark, tmp_path):
    docs = documents(spark, seed=3, n=150)
    rows, target = [tuple(x) for x in docs.collect()], [r for r in odd_texts() if r is None or len(r) < 2000] + [rows_text(9)]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, t) for t in target], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.documents_like_benchmark(spark, str(tmp_path))
    assert found.columns[:5] == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {x[0]: tuple(x)[1:] for x in found.collect()} == _resampled(rows, target, 1, 10_000, 10, 20)

    bench = spark.createDataFrame([(t,) for t in target], "text string")
    wide = resampling.resample(docs.withColumn("weight", F.lit("own")), bench, percent=50, longest=3, buckets=97, least_words=1)
    assert {x[0]: tuple(x)[1:] for x in wide.collect()} == _resampled(rows, target, 3, 97, 50, 1)
    twice = resampling.resample(docs.union(docs).withColumn("doc_id", F.lit(None)), bench.limit(0), percent=100, least_words=0)
    assert sorted(x["rank"] for x in twice.collect()) == list(range(1, 2 * len(rows) + 1))
    assert resampling.resample(docs.limit(0), bench).isEmpty()


def rows_text(seed):
    return prose(random.Random(seed), 500)


def test_whitened_vectors_have_unit_covariance(spark, tmp_path):
    r = np.random.default_rng(5)
    base = r.normal(size=(700, 12)) @ r.normal(size=(12, 12)) * 0.1
    made = [(k, v.tolist()) for k, v in enumerate(base.astype(np.float32))]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] + [0.0] * 11)]
    made += [(904, made[0][1])]
    vectors = spark.createDataFrame(made + odd, "vec_id long, embedding array<float>").repartition(40)
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_vectors(spark, str(tmp_path))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = found.collect()

    x = np.floor(np.array([v for _, v in made], np.float64) * 1024).astype(np.int64) + 100_000
    n, ids = len(x), [k for k, _ in made]
    away = n * x - x.sum(0)
    values, directions = np.linalg.eigh((away / n).T @ (away / n) / n)
    order = np.argsort(-values)[:8]
    want = away / n @ directions[:, order] / np.sqrt(values[order])
    got = np.full((n, 8), np.nan)
    for row in rows:
        at = ids.index(row["vec_id"])
        got[at, row["component"] - 1] = row["whitened"]
        assert row["n"] == n and row["deviation"] == sum(int(a)**2 for a in away[at]) and row["identity_error"] < 1e-12
        assert abs(row["explained"] - values[order[row["component"] - 1]] / values.sum()) < 1e-12
    assert len(rows) == 8 * n and np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-9)

    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, v array<long>")
    assert whitening.whiten(same).isEmpty() and whitening.whiten(same.limit(0)).isEmpty()
    line = spark.createDataFrame([(None, [0, 2]), (2, []), (3, [0, 4]), (4, None), (5, [None, 1])], "vec_id long, v array<long>")
    assert [round(x["whitened"]**2, 9) for x in whitening.whiten(line).orderBy("vec_id").collect()] == [0, 1.5, 1.5]


@pytest.mark.parametrize("made", [
    lambda r: r.normal(size=(30, 30)), lambda r: np.diag([3, 3, 3, 2, 2, 1, 0, 0.0]), lambda r: np.ones((6, 6)),
    lambda r: np.zeros((4, 4)), lambda r: np.array([[2.0]]), lambda r: np.diag(10.0 ** -np.arange(12)) @ r.normal(size=(12, 12)),
    lambda r: np.linalg.qr(r.normal(size=(20, 20)))[0] @ np.diag([5] * 8 + [1] * 12)])
def test_leading_directions_equal_a_full_decomposition(made):
    matrix = made(np.random.default_rng(3))
    diagonal, above, _ = bidiagonal.bidiagonal(matrix)
    singular = np.linalg.svd(matrix)[1]
    assert np.allclose(np.sqrt(bidiagonal.squared_singular_values(diagonal, above)), singular, atol=1e-13 * singular[0])
    values, directions = bidiagonal.leading_directions(matrix, 8)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * values, atol=1e-12 * singular[0]**2)
    assert len(values) == min(8, int((singular > 1e-7 * singular[0]).sum()))
