"""Repeated passages and similar documents against brute force."""

import random
from collections import Counter, defaultdict

from corpus import SCHEMA, documents, edited, prose
from tillflow.llm import jaccard, substring
from tillflow.llm.graph import components


def _without_repeats(texts, width):
    many = [(t or "").encode().split() for t in texts]
    times = Counter(tuple(w[k:k + width]) for w in many for k in range(len(w) - width + 1))
    out = []
    for w in many:
        gone = set()
        for k in range(len(w) - width + 1):
            if times[tuple(w[k:k + width])] > 1:
                gone.update(range(k, k + width))
        out.append((b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone)))
    return out


def test_repeated_passages_go(spark):
    docs = documents(spark).withColumnRenamed("n_chars", "n_words")
    rows = docs.collect()
    expected = dict(zip([r["doc_id"] for r in rows], _without_repeats([r["text"] for r in rows], 35)))
    out = substring.remove_repeats(docs)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_words", "n_removed"]
    assert sum(n for *_, n in expected.values()) > 1000
    for r in out.collect():
        text, n, removed = expected[r["doc_id"]]
        assert (r["n_words"], r["n_removed"]) == (n, removed)
        assert " ".join((r["text"] or "").encode().decode().split(" ")).encode().split() == text.encode().split()


def test_repeated_rows_and_missing_ids(spark):
    text, other = prose(random.Random(3), 50), prose(random.Random(4), 50)
    rows = [(1, text), (1, text), (None, other), (2, other + " end"), (2, "short"), (3, None)]
    out = substring.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in out) == [
        (0, 50, 50), (1, 50, 50), (1, 50, 50), (2, 1, 0), (2, 51, 50), (3, 0, 0)]
    assert substring.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketch_blocks_keep_their_cells():
    import numpy as np
    for n in (0, 3, 32_767, 32_768, 900_000):
        cells = np.sort(np.random.default_rng(1).choice(2**20, n, replace=False))
        assert (substring._unpacked(substring._packed(cells)) == cells).all()


def _groups(texts, percent=80, width=5):
    sets = {}
    for k, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[k] = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}
    parent = {k: k for k in texts}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {k: (len(sets[k]), root(k)) for k in keys}


def test_similar_documents_match_all_pairs(spark):
    for seed in (1, 2):
        r = random.Random(seed)
        docs = documents(spark, seed)
        rows = [tuple(x) for x in docs.collect()]
        top = max(x[0] for x in rows)
        # Chains of copies of copies, and pairs of unequal length close to the threshold.
        text = prose(r, 120)
        for k in range(30):
            text = edited(r, text, r.randint(1, 4))
            cut = text.split(" ")[:r.randint(80, 120)]
            rows.append((top + 1 + k, " ".join(cut), "a", "s0", 0))
        out = jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
        expected = _groups({x[0]: x[1] for x in rows})
        assert len({c for _, c in expected.values()}) < len(rows) - 20
        assert {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in out} == expected


def test_similar_rows_without_ids_and_none(spark):
    text = prose(random.Random(8), 40)
    rows = [(7, text), (7, text), (None, text), (9, edited(random.Random(1), text, 0) + " z"), (None, None), (4, "")]
    out = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in out) == [(0, 0), (0, 7), (4, 4), (7, 7), (7, 7), (9, 7)]
    assert jaccard.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pages_of_shared_paragraphs_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK", 7)  # so that few pages already make frequent shingles
    r = random.Random(12)
    paragraphs = [prose(r, 40) for _ in range(8)]
    pages = [r.sample(paragraphs, 5) for _ in range(120)]
    texts = {k: "\n".join(p) for k, p in enumerate(pages)}
    texts |= {200 + k: edited(r, texts[k], 1 + k % 12) for k in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = {k: component for k, (_, component) in _groups(texts).items()}
    assert 60 < len(set(want.values())) < 150
    assert {x["doc_id"]: x["component_id"] for x in jaccard.similar_documents(docs).collect()} == want


def test_texts_without_an_id_still_link_others(spark):
    r = random.Random(13)
    first = prose(r, 200).split(" ")
    end = prose(r, 16).split(" ")
    middle, last = [*first[:-16], *end], [*first[16:-16], *end]
    rows = [(5, " ".join(first)), (None, " ".join(middle)), (None, " ".join(middle)), (6, " ".join(last))]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [x["component_id"] for x in found] == [5] * 4
    assert [component for _, component in _groups({5: rows[0][1], 6: rows[3][1]}).values()] == [5, 6]


def test_components_of_random_graphs(spark):
    r = random.Random(2)
    edges = [(r.randrange(300), r.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(1000, 1060)]
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b), near[b].add(a)
    expected = {}
    for start in sorted(near):
        reach = [start]
        while reach:
            k = reach.pop()
            if k not in expected:
                expected[k] = start
                reach += near[k]
    out = components(spark.createDataFrame(edges, "a long, b long")).collect()
    found = {x["node"]: x["component"] for x in out}
    assert found == {k: v for k, v in expected.items() if near[k] - {k}} and len(out) == len(found)
