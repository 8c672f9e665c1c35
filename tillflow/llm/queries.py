"""Corpus jobs over the tables below a folder, with production settings.

Each takes (spark, location), reads ``<location>/<table>.parquet`` and covers whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.bpe import default_ranks, round_trip_digests
from tillflow.llm.jaccard import similar_documents
from tillflow.llm.language import learn_languages, predict_languages
from tillflow.llm.licenses import find_licenses
from tillflow.llm.mixing import mix_sources, word_count
from tillflow.llm.quality import GatedAttention, learn_quality, score_quality
from tillflow.llm.resampling import resample
from tillflow.llm.rules import judge_documents
from tillflow.llm.sharding import document_shards
from tillflow.llm.simhash import near_copies
from tillflow.llm.substring import remove_repeats
from tillflow.llm.topk import quantised, top_products
from tillflow.llm.whitening import whiten

KEEP_FROM = 0.3  # quality scores from here on count as good


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of each row, by the checksum of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")), F.lit(0)) % folds


def quality_model(spark: SparkSession, location: str) -> GatedAttention | None:
    """Learn document quality from labelled documents outside the held-out fold."""
    labels = _table(spark, location, "labels").where(_fold("doc_id", 5) != 0).select("doc_id", "quality")
    return learn_quality(_table(spark, location, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Score every document's quality from its text; a fifth of the documents is held out of learning."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    return score_quality(docs, quality_model(spark, location)).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth embedding, on whole numbers."""
    vectors = _table(spark, location, "embeddings").select("vec_id", quantised("embedding").alias("v"))
    return top_products(vectors, F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Remove passages of 35 words or more that stand in more than one place, and fingerprint what is left."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Recognise the licences that each document states."""
    return find_licenses(_table(spark, location, "documents").select("doc_id", "text")).drop("text")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict every document's language from its text; a third of the documents is held out of learning."""
    docs = _table(spark, location, "documents")
    model = learn_languages(docs.where(_fold("doc_id", 3) != 1).select("doc_id", "text", "lang"))
    return predict_languages(docs, model).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def similar_document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group documents that share at least 80 % of their five-word shingles, directly or through others."""
    return similar_documents(_table(spark, location, "documents"))


def token_digests(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, decode it again and fingerprint both.

    ``tokenizers`` is the folder of the rank file; by default the one that TOKENIZER_DIR names.
    """
    return round_trip_digests(_table(spark, location, "documents"), default_ranks(tokenizers))


def document_rules(spark: SparkSession, location: str) -> DataFrame:
    """Judge every document by surface counts and by the lines that its source repeats across documents."""
    return judge_documents(_table(spark, location, "documents"))


def document_shards_by_key(spark: SparkSession, location: str) -> DataFrame:
    """Put every document into one of eight stable shards, and show where a ninth would take it from."""
    return document_shards(_table(spark, location, "documents"))


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Mix the sources to target weights, and show how many words of each document the mix takes."""
    docs = _table(spark, location, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, word_count()).select("doc_id", "size", "source_size", "target",
                                                  (F.col("copies") * F.col("size")).alias("taken"))


def whitened_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Project every embedding, on whole numbers, on the eight directions of greatest variance, scaled to variance one.

    ``deviation`` is null where it exceeds a long.
    """
    whole = F.transform(quantised("embedding"), lambda x: x + 100_000)
    return whiten(_table(spark, location, "embeddings").select("vec_id", whole.alias("v"))).withColumn(
        "deviation", F.col("deviation").try_cast("long"))


def documents_like_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """Draw the tenth of the documents whose words resemble the benchmark texts most, with a random term."""
    return resample(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def near_copy_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group documents whose 64-bit fingerprints of three-word shingles differ in at most two bits."""
    return near_copies(_table(spark, location, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
