"""From raw documents to training tokens: filter, thin out, clean, mix and encode a corpus.

``run`` applies the stages in order. Each takes (spark, docs, location), works on all
rows that the stage before it kept, and returns the columns of ``documents``; the last
adds token ids. ``location`` holds further tables, such as the labels to learn from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.bpe import default_ranks, encode_texts
from tillflow.llm.jaccard import similar_documents
from tillflow.llm.mixing import mix_sources, word_count
from tillflow.llm.quality import score_quality
from tillflow.llm.queries import KEEP_FROM, quality_model
from tillflow.llm.storage import written
from tillflow.llm.substring import remove_repeats


def _beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """The rows of ``step(docs)`` with the columns of ``docs``, also where the step adds some of the same names."""
    own = {c: f"_own_{c}" for c in added if c in docs.columns}
    return step(docs.withColumnsRenamed(own)).drop(*added).withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null and empty texts are scored like any other."""
    model = quality_model(spark, location)
    return _beside(docs, lambda x: score_quality(x, model).where(F.col("score") >= KEEP_FROM), "score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one row of each group of similar documents: the one with the smallest id, or one without if none has an id.

    Ids may repeat or be missing, so rows are told apart by a hash of all their values. Of
    equal rows one is kept. Texts without words are not similar to any and stay.
    """
    rows = docs.withColumn("_row", F.xxhash64(F.coalesce("text", F.lit("")), *docs.columns))
    repeated = written(rows.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).groupBy("_row").count()
                       .where("count > 1").select("_row"), "pipeline")
    if not repeated.isEmpty():
        once = rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        rows = rows.join(repeated, "_row", "left_anti").unionByName(once)
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text")).where("n_shingles > 0")
    members = written(groups.select(F.col("doc_id").alias("_row"), "component_id").join(
        rows.select("_row", "doc_id"), "_row"), "pipeline")
    first = members.groupBy("component_id").agg(
        F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first"))
    others = written(members.join(first, "component_id").where("_row != _first").select("_row"), "pipeline")
    if others.count() <= 1_000_000:  # 16 MB go to the texts; with more, texts are shuffled to them
        others = F.broadcast(others)
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Take passages out that still stand in more than one place; documents stay, if only with an empty text."""
    clean = _beside(docs, remove_repeats, "n_words", "n_removed")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words; those without words go."""
    return _beside(docs, lambda x: mix_sources(x, word_count()).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))), "size", "source_size", "target", "copies")


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Turn every text into token ids."""
    return encode_texts(docs, default_ranks()).drop("text").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", drop_repeated_passages),
    ("source mixture", mix_to_weights),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to ``<location>/documents.parquet``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{location.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, location), "pipeline")
    return docs
