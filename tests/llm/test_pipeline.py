"""Stages of the corpus pipeline on rows that repeat or lack an id."""

import random
from collections import Counter

import corpus_pipeline
from corpus import SCHEMA, edited, odd_texts, prose


def test_one_row_of_each_similar_group_stays(spark):
    r = random.Random(8)
    numbered, nameless, mixed, shared = (prose(r, 150) for _ in range(4))

    def row(k, text):
        return k, text, "a", "s", None

    groups = [[row(3, numbered), row(3, numbered), row(7, edited(r, numbered, 1))],
              [row(None, nameless)] * 3 + [row(None, edited(r, nameless, 1))],
              [row(None, mixed), row(9, edited(r, mixed, 1)), row(8, mixed)],
              # One id with two texts: only the copy goes.
              [row(20, shared), row(21, edited(r, shared, 1))]]
    alone = [row(21, prose(r, 120)), row(None, prose(r, 120))] + [row(None, t) for t in (None, "", "", " \n")]
    docs = spark.createDataFrame([x for g in groups for x in g] + alone, SCHEMA)
    kept = Counter(map(tuple, corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()))
    for group, least in zip(groups, [3, None, 8, 20]):
        found = [x for x in kept.elements() if x in group]
        assert len(found) == 1 and found[0][0] == least
    assert all(kept[x] == n for x, n in Counter(alone).items()) and kept.total() == len(groups) + len(alone)

    clean = corpus_pipeline.drop_repeated_passages(spark, spark.createDataFrame(list(kept.elements()), SCHEMA), "")
    assert sorted(x["text"] or "" for x in clean.collect()) == sorted(x[1] or "" for x in kept.elements())
