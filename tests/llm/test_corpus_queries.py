"""The corpus jobs and the whole pipeline on tables made for the tests: folds, thresholds, columns and texts that stay."""

import random
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus import SCHEMA, odd_texts, prose
from tillflow.llm import queries


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    """Good prose in two invented languages, shouted junk, a copied text, a shared passage and odd texts."""
    r, folder = random.Random(21), str(tmp_path_factory.mktemp("corpus"))
    passage, rows, labels = prose(r, 50), [], []
    for k in range(260):
        junk, other = k % 5 == 0, k % 2 == 1
        text = prose(r, 90) if not other else " ".join("".join(r.choice(["ung", "ber", "ß", "ich"]) for _ in range(3)) for _ in range(90))
        text = text.upper().replace(" ", "!! ") if junk else text
        rows.append((k, f"{text} {passage}" if k in (6, 8) else text, "yy" if other else "xx", f"s{k % 3}", None))
        labels.append((k, int(not junk), 0))
    rows += [(300, rows[12][1], None, "s1", None)] + [(400 + k, t, None, None, None) for k, t in enumerate(odd_texts())]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _texts(spark, location):
    return {r.doc_id: r for r in spark.read.parquet(f"{location}/documents.parquet").collect()}


def test_quality_and_language_of_held_out_documents(spark, location):
    docs = _texts(spark, location)
    scores = queries.document_quality(spark, location)
    assert scores.columns[:4] == ["doc_id", "held_out", "score", "predicted"] and scores.count() == len(docs)
    for x in scores.collect():
        assert x.held_out == (crc32(str(x.doc_id).encode()) % 5 == 0) and x.predicted == int(x.score >= 0.3) and 0 <= x.score <= 1
        assert x.doc_id >= 260 or x.predicted == int(x.doc_id % 5 > 0)
    languages = queries.document_languages(spark, location)
    assert languages.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"] and languages.count() == len(docs)
    for x in languages.collect():
        assert x.held_out == (crc32(str(x.doc_id).encode()) % 3 == 1) and 0 <= x.score <= 1
        assert x.doc_id >= 260 or x.lang_pred == docs[x.doc_id].lang


def test_what_is_left_without_repeats(spark, location):
    docs, found = _texts(spark, location), queries.documents_without_repeats(spark, location)
    assert found.columns[:4] == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    found = {x.doc_id: x for x in found.collect()}
    for k, removed in ((7, 0), (6, 50), (8, 50), (12, 90), (300, 90)):
        words = docs[k].text.split()
        assert (found[k].n_words, found[k].n_removed) == (len(words), removed)
        assert found[k].kept_sha256 == sha256(" ".join(words[:len(words) - removed]).encode()).hexdigest()


def test_every_hundredth_vector_is_a_query(spark, tmp_path):
    r = random.Random(5)
    vectors = {k: [r.uniform(-1, 1) for _ in range(6)] for k in range(0, 420, 4)}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {k: [int(x * 1024 // 1) for x in v] for k, v in vectors.items()}
    want = {}
    for q in (0, 100, 200, 300, 400):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)
        want |= {(q, rank): (k, -s) for rank, (s, k) in enumerate(scores[:10], 1)}
    found = queries.nearest_vectors(spark, str(tmp_path))
    assert found.columns[:4] == ["query_id", "rank", "vec_id", "score"]
    assert {(x.query_id, x["rank"]): (x.vec_id, x.score) for x in found.collect()} == want


def test_pipeline_keeps_good_documents_once(spark, location, monkeypatch):
    kept = []

    def watched(stage):
        def step(spark, docs, folder):
            kept.append({x.doc_id for x in docs.select("doc_id").collect()})
            return stage(spark, docs, folder)
        return step

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    out = corpus_pipeline.run(spark, location)
    assert {"doc_id", "token_ids", "n_tokens"} <= set(out.columns) and "text" not in out.columns
    good = {k for k in range(260) if k % 5}
    assert good <= kept[1] and not kept[1] & {k for k in range(260) if k % 5 == 0}
    assert kept[2] & {12, 300} == {12} and good <= kept[3] and out.where("n_tokens = 0").isEmpty()


def test_stages_leave_a_documents_own_columns(spark, location):
    own = {"score": 1.5, "n_words": -1, "n_removed": -2, "size": -3, "source_size": -4, "target": -5.5, "copies": -6}
    docs = spark.read.parquet(f"{location}/documents.parquet").where("doc_id < 60").withColumns({k: F.lit(v) for k, v in own.items()})
    for stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.drop_repeated_passages, corpus_pipeline.mix_to_weights):
        found = stage(spark, docs, location)
        assert found.columns == docs.columns
        assert {tuple(x) for x in found.select(*own).distinct().collect()} == {tuple(own.values())}
