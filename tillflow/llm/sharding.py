"""Stable shards by jump consistent hashing, with gapless places inside each shard.

A row's shard follows from its key and the number of shards alone: no ring or
lookup table is kept, and adding a shard moves rows only into the new one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard (0 to ``shards`` - 1) of each 64-bit key."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    following = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = following[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(2**31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        following[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of an integer key column; rows without a key share the shard of key 0."""
    @F.pandas_udf("int")
    def jumped(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(jump_hash(keys.to_numpy(np.int64), shards).astype(np.int32))

    return jumped(F.coalesce(key.cast("long"), F.lit(0)))


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", buckets: int = 1024) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot`` to ``rows``.

    ``slot`` numbers a shard's rows from 0 without gaps. Rows are counted per shard and
    bucket of the hashed key; a row's slot is the count of the buckets before its own plus
    its place in the bucket, so no task sees a whole shard. Equal keys get following slots
    in one shard; rows without a key are numbered too. Columns of these names are replaced.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    held = rows.drop("shard", "grown_shard", "slot").select(
        "*", shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard"),
        bucket.alias("_bucket"))
    counts = held.groupBy("shard", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(key))
    return (held.join(starts, ["shard", "_bucket"])
            .withColumn("slot", (F.col("_start") + place - 1).cast("long")).drop("_bucket", "_start"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write sharded rows as Parquet, one folder per shard."""
    rows.write.partitionBy("shard").parquet(path)


def document_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with its size in bytes (one more than its text) and checksum."""
    narrow = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                         F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(narrow, shards).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
