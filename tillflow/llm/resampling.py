"""Drawing documents that resemble a target collection, by importance weights of hashed word runs.

Words are split, numbered and joined to runs by Arrow kernels over whole columns. Every
run falls into one of a fixed number of buckets; how much more frequent a bucket is in the
target than in the corpus is its gain, and a document's weight is the sum of its gains.
Documents are then drawn without replacement, in proportion to the exponential of their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.batches import by_text_size, map_texts
from tillflow.llm.storage import written

# Everything in ASCII but digits and lower-case letters parts words.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_runs(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words per text; and for each length up to ``longest``, the bucket and the text of every run of so many words.

    A bucket is the CRC-32 of the run, its words joined by one space, modulo ``buckets``. Runs
    are told apart by numbers of their words, so each distinct one is hashed once.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=_BETWEEN)
    flat, of = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(flat, "")
    coded = pc.dictionary_encode(pc.filter(flat, real))
    of, word = (pc.filter(of, real).to_numpy(), coded.indices.to_numpy().astype(np.int64))
    spelled = [w.encode() for w in coded.dictionary.to_pylist()]
    run, sums = word, np.array([crc32(w) for w in spelled], np.int64)
    found = [(sums[run] % buckets, of)]
    for n in range(2, longest + 1):
        pair, run = np.unique(run[:-1] * max(len(spelled), 1) + word[n - 1:], return_inverse=True)
        before, last = np.divmod(pair, max(len(spelled), 1))
        sums = np.array([crc32(b" " + spelled[w], int(sums[b])) for b, w in zip(before, last)], np.int64)
        inside = of[:len(run)] == of[n - 1:]
        found.append(((sums[run] % buckets)[inside], of[:len(run)][inside]))
    return np.bincount(of, minlength=len(texts)), found


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Every task adds up its own before anything is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for rows in by_text_size(batches):
            for cells, _ in hashed_runs(rows.column("text"), longest, buckets)[1]:
                total += np.bincount(cells, minlength=buckets)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier each bucket is in the target, rounded down; one is added to every count."""
    s, t, size = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """(``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``) of every row of ``docs``.

    Draws ``percent`` % of the documents with at least ``least_words`` words, those that score
    highest; ``rank`` counts them from 1 and is null for the others. ``score`` is the weight plus a
    random term that only depends on ``seed`` and ``doc_id``. Ties go to the smaller id. Null and
    empty texts have no features and weight 0. Rows may repeat; a missing ``doc_id`` counts as empty and comes last among ties.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def make():
        def weigh(rows):
            n_words, found = hashed_runs(rows.column("text"), longest, buckets)
            features, weight = np.zeros((2, len(n_words)), np.int64)
            for cells, of in found:
                ends = np.searchsorted(of, np.arange(len(n_words) + 1))
                sums = np.concatenate([[0], np.cumsum(gains[cells])])
                features += np.diff(ends)
                weight += np.diff(sums[ends])
            return {"doc_id": rows.column("doc_id"), "n_words": n_words, "n_features": features, "weight": weight}
        return weigh

    weighed = map_texts(docs.select(F.col("doc_id").cast("long"), "text"), make,
                        "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    order = [F.desc("able"), F.desc("score"), F.asc_nulls_last("doc_id")]
    scored = (weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn))))
              .withColumn("able", F.col("n_words") >= least_words))
    # Ranges of the order lie in partitions; a place is the rows of all ranges before, plus the place within.
    placed = written(written(scored, "resampling").repartitionByRange(*order)
                     .withColumn("part", F.spark_partition_id()), "resampling")
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if("able").alias("able"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    starts = sizes.select("part", before.alias("before"), F.sum("able").over(Window.partitionBy()).alias("eligible"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    limit = F.floor(F.col("eligible") * percent / 100)
    return placed.join(F.broadcast(starts), "part").withColumn("_place", place).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("_place") <= limit, F.col("_place")).alias("rank"))
