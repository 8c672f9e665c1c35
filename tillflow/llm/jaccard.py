"""Groups of similar documents by an exact Jaccard join on word shingles.

A grouped prefix join: documents with equal sets of shingles are one class, and
classes whose sets start alike and have one size are one group. Groups that share a
shingle of their prefixes are compared first, then their members are verified.

Shingles that only one class holds can't link anything. Leaving them out makes
prefixes short and shows early which classes have no partner at all, and members are
first compared with the most typical class around them. Only what that leaves apart
is paired up, where sizes, cores and bit marks allow a link, so thousands of near copies don't become millions of pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.graph import components
from tillflow.llm.storage import written
from tillflow.llm.text import WindowHashes, WordHashes, map_rows, words


_BLOCK = 1000  # members of a shingle that are compared at once


class ShingleSets:
    """Sets of word shingles as sorted 64-bit hashes; A-Z are lower-cased."""

    def __init__(self, width: int):
        self.width, self.hashes, self.windows = width, WordHashes(), WindowHashes(width)

    def of(self, text: str | None) -> np.ndarray:
        """Distinct shingles; a text with fewer words is one shingle, one without words has none."""
        many = words(text, lower=True)
        if 0 < len(many) < self.width:
            found = np.array([xxhash.xxh3_64_intdigest(b" ".join(many), len(many))], np.uint64)
        else:
            found = self.windows.of(self.hashes.of(many))
        return np.unique(found.view(np.int64))


def _identity(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _marks(shingles: np.ndarray) -> np.ndarray:
    """1,024 bits, each telling whether an odd number of shingles falls on it."""
    odd = np.bincount(shingles & 1023, minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def least_common(size: Column | int, percent: int):
    """Fewest shingles that a set of ``size`` shares with any similar set."""
    if isinstance(size, int):
        return -(-percent * size // 100)
    return F.ceil(size * percent / F.lit(100))


def _head(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The smallest shingles of a set: its prefix and a tenth of the set more."""
    return shingles[:len(shingles) - least_common(len(shingles), percent) + 1 + len(shingles) // 10]


def _summaries(width: int, percent: int):
    """Size and identity of each document's set, and the size of its head."""
    sets = ShingleSets(width)

    def step(rows):
        made = [sets.of(t) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "nameless": rows["nameless"], "n": [len(x) for x in made], "set_id": list(map(_identity, made)),
                "head": [len(_head(x, percent)) for x in made]}
    return step


def _head_shingles(width: int, percent: int):
    """One row per shingle of each head."""
    sets = ShingleSets(width)

    def step(rows):
        made = [sets.of(t) for t in rows["text"]]
        heads = [_head(x, percent) for x in made]
        return {"set_id": np.repeat(np.array(list(map(_identity, made)), np.int64), [len(x) for x in heads]),
                "shingle": np.concatenate(heads) if heads else np.empty(0, np.int64)}
    return step


def _with_partner(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """One document (``rep``) of each class that may be similar to another class, or a text's hash (``nameless``) if none has an id.

    Of two similar sets, the one whose head ends first shares all of its head but what the
    other lacks: over a tenth of its size. So a class needs that many shingles (by the
    size of the smaller set) that other heads hold too. Heads are hashed anew here: that
    costs less than a table of them, which would be as large as the texts.
    """
    classes = members.where("n > 0").groupBy("set_id", "n").agg(F.min("doc_id").alias("rep"),
                                                                  F.min("nameless").alias("nameless"), F.max("head").alias("head"))
    heads = map_rows(docs.select("text"), lambda: _head_shingles(width, percent), "set_id long, shingle long")
    alone = (heads.groupBy("shingle")
             .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other")).where("set_id = other")
             .groupBy(F.col("set_id").alias("_id")).agg(F.count("*").alias("alone")))
    shared = F.col("head") - F.coalesce("alone", F.lit(0))
    return classes.join(alone, F.col("set_id") == F.col("_id"), "left").where(
        shared >= 1 + F.floor(least_common(F.col("n"), percent) / 10)).select("rep", "nameless", "set_id")


def _cores(docs: DataFrame, reps: DataFrame, width: int, percent: int) -> DataFrame:
    """(``set_id``, ``n``, ``marks``, ``core``) of classes whose core can carry a link.

    The core of a set is what other classes hold too.
    """
    def make():
        sets = ShingleSets(width)

        def step(rows):
            made = [(k, x) for k, x in zip(rows["set_id"], map(sets.of, rows["text"])) if _identity(x) == k]
            return {"set_id": [k for k, _ in made], "shingles": [x for _, x in made], "marks": [_marks(x) for _, x in made]}
        return step

    few = reps.where("rep is not null").select("rep", "set_id")
    if few.count() <= 1_000_000:  # 16 MB; larger lists are joined by shuffling
        few = F.broadcast(few)
    texts = docs.join(few, F.col("doc_id") == F.col("rep")).select("set_id", "text")
    nameless = reps.where("rep is null").select("nameless", "set_id")
    if not nameless.isEmpty():
        texts = texts.union(docs.where("doc_id is null").join(nameless, F.xxhash64("text") == F.col("nameless"))
                            .select("set_id", "text").dropDuplicates(["set_id"]))
    whole = written(map_rows(texts, make, "set_id long, shingles array<long>, marks array<long>"), "jaccard")
    own = (whole.select("set_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.min("set_id").alias("_id"), F.max("set_id").alias("other")).where("_id = other")
           .groupBy("_id").agg(F.collect_list("shingle").alias("own")))
    core = F.when(F.col("own").isNull(), F.col("shingles")).otherwise(F.array_except("shingles", "own"))
    return whole.join(own, F.col("set_id") == F.col("_id"), "left").select(
        "set_id", F.size("shingles").alias("n"), "marks", core.alias("core")).where(
        F.size("core") >= least_common(F.col("n"), percent))


def _possible(n1: str, c1: str, n2: str, c2: str, percent: int) -> Column:
    """Whether two sets of these sizes and cores can be similar."""
    n, least = F.col(n1) + F.col(n2), F.least(F.col(c1), F.col(c2))
    return least * (100 + percent) >= n * percent


def _allowed(percent: int) -> Column:
    """Whether ``set_id`` and ``set_id2`` can be similar by their sizes, cores and marks.

    Every bit in which marks differ is a shingle that one of the sets lacks.
    """
    differ = sum((F.bit_count(F.col("marks")[k].bitwiseXOR(F.col("marks2")[k])) for k in range(16)), F.lit(0))
    return _possible("n", "c", "n2", "c2", percent) & (
        differ * (100 + percent) <= (F.col("n") + F.col("n2")) * (100 - percent))


def _verified(pairs: DataFrame, cores: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of classes that really are similar."""
    one = cores.select(F.col("set_id").alias("a"), F.col("n").alias("_n"), F.col("core").alias("_core"))
    two = cores.select(F.col("set_id").alias("b"), F.col("n").alias("_m"), F.col("core").alias("_other"))
    common = F.size(F.array_intersect("_core", "_other"))
    pairs = written(pairs, "jaccard")
    if pairs.count() <= 500_000:  # 8 MB go to the cores; with more, cores are shuffled to the pairs
        pairs = F.broadcast(pairs)
    return pairs.join(one, "a").join(two, "b").where(
        common * 100 >= (F.col("_n") + F.col("_m") - common) * percent).select("a", "b")


def _standing_for_all(spread: DataFrame, cores: DataFrame) -> DataFrame:
    """``spread`` with only the smallest ``shingle`` of those that the same cores hold.

    A paragraph that many pages share gives many such shingles. Whoever has one of them in its
    prefix has the smallest one there too, so no link is lost.
    """
    same = [F.bit_xor(F.xxhash64("set_id", F.lit(k))).alias(f"_h{k}") for k in (0, 1)]
    holders = (cores.join(spread.select("set_id").distinct(), "set_id", "left_semi").select("set_id", F.explode("core").alias("shingle"))
               .groupBy("shingle").agg(F.count("*").alias("_n"), *same))
    first = holders.join(spread.select("shingle").distinct(), "shingle").groupBy("_n", "_h0", "_h1").agg(F.min("shingle").alias("shingle"))
    return spread.join(first, "shingle", "left_semi")


def _pairs_apart(spread: DataFrame, about: tuple[str, ...], percent: int) -> DataFrame:
    """Pairs (``set_id``, ``set_id2``) of classes that share a ``shingle``, have different labels and may be similar.

    Members of a frequent shingle are dealt into blocks, and blocks are compared as
    matrices: only pairs that may be similar ever become rows.
    """
    times = spread.groupBy("shingle").agg(F.count("*").alias("times"))
    rows = spread.join(times, "shingle").select("shingle", "times", *about, "label")

    few = rows.where(F.col("times") <= _BLOCK)
    other = few.select("shingle", *[F.col(k).alias(f"{k}2") for k in (*about, "label")])
    pairs = few.join(other, "shingle").where((F.col("label") < F.col("label2")) & _allowed(percent)).select("set_id", "set_id2")

    blocks = F.ceil(F.col("times") / _BLOCK).cast("int")
    own, others = F.pmod(F.xxhash64("set_id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = rows.where(F.col("times") > _BLOCK).withColumn("own", own).withColumn("with", others).select(
        "shingle", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "own", *about, "label")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        one, two = block[block["own"] == block["a"].iloc[0]], block[block["own"] == block["b"].iloc[0]]
        marks = np.array(list(two["marks"])).view(np.uint64) if len(two) else np.empty((0, 16), np.uint64)
        n2, c2, label2, ids = (two[k].to_numpy() for k in ("n", "c", "label", "set_id"))
        found = []
        for set_id, n, c, mark, label in zip(*(one[k] for k in (*about, "label"))):
            at = np.flatnonzero((label2 != label) & (np.minimum(c, c2) * (100 + percent) >= (n + n2) * percent))
            differ = np.bitwise_count(marks[at] ^ np.asarray(mark).view(np.uint64)).sum(1, dtype=np.int64)
            at = at[differ * (100 + percent) <= (n + n2[at]) * (100 - percent)]
            found.append(np.stack([np.minimum(set_id, ids[at]), np.maximum(set_id, ids[at])], axis=1))
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), np.int64), columns=["set_id", "set_id2"])

    compared = dealt.groupBy("shingle", "a", "b").applyInPandas(compare, "set_id long, set_id2 long")
    return pairs.select(F.least("set_id", "set_id2").alias("set_id"), F.greatest("set_id", "set_id2").alias("set_id2")).union(compared).distinct()


def _links(cores: DataFrame, percent: int) -> DataFrame:
    """(``node``, ``component``) of the classes that are linked with others."""
    size = F.size("core")
    prefix = F.slice("core", F.lit(1), (size - least_common(F.col("n"), percent) + 1).cast("int"))
    sets = cores.select("set_id", "n", size.alias("c"), "marks", prefix.alias("prefix"))
    typical = F.max_by("set_id", F.struct("c", "set_id"))
    groups = written(sets.groupBy("n", "prefix").agg(typical.alias("group"), F.max("c").alias("c")), "jaccard")
    members = written(sets.join(groups.select(F.col("n").alias("_n"), F.col("prefix").alias("_p"), "group"),
                                (F.col("n") == F.col("_n")) & (F.col("prefix") == F.col("_p")))
                      .select("set_id", "n", "c", "marks", "group"), "jaccard")
    shingles = groups.select("group", "n", "c", F.explode("prefix").alias("shingle"))

    # Compare members with their group's most typical class, and that one with the most typical around it.
    centres = shingles.groupBy("shingle").agg(F.max_by(F.struct("group", "n", "c"), F.struct(
        F.col("c") / F.col("n"), "group")).alias("centre"), F.count("*").alias("times")).where("times > 1")
    around = (shingles.join(centres, "shingle").select(
        F.col("group").alias("a"), "n", "c", F.col("centre.group").alias("b"), F.col("centre.n").alias("n2"),
        F.col("centre.c").alias("c2")).where((F.col("a") != F.col("b")) & _possible("n", "c", "n2", "c2", percent))
        .select("a", "b").distinct())
    inside = members.where("set_id != group").select(F.col("set_id").alias("a"), F.col("group").alias("b"))
    edges = written(_verified(inside.union(around), cores, percent), "jaccard")

    rows = written(shingles.select("group", "shingle").join(members, "group").drop("group"), "jaccard")
    about = ("set_id", "n", "c", "marks")

    def apart() -> tuple[DataFrame, DataFrame]:
        """The component of every class so far, and the rows of shingles that more than one component has."""
        found = components(edges)
        labelled = written(members.join(found, F.col("set_id") == F.col("node"), "left").select(
            "set_id", F.coalesce("component", "set_id").alias("label")), "jaccard")
        spread = rows.join(labelled, "set_id")
        mixed = spread.groupBy("shingle").agg(F.min("label").alias("_l"), F.max("label").alias("_h")).where("_l < _h")
        return labelled, written(spread.join(mixed.select("shingle"), "shingle"), "jaccard")

    # Components around different centres often touch: try one member of each, another for every shingle they share.
    _, spread = apart()
    spread = written(_standing_for_all(spread, cores), "jaccard")
    rows = spread.drop("label")
    tried = spread.groupBy("shingle", "label").agg(
        F.min_by(F.struct(*about), F.xxhash64("set_id", "shingle")).alias("one"), F.count("*").alias("times"))
    largest = tried.groupBy("shingle").agg(F.max_by("one", F.struct("times", "label")).alias("two"))
    tries = tried.join(largest, "shingle").select(
        *[F.col(f"one.{k}").alias(k) for k in about], *[F.col(f"two.{k}").alias(f"{k}2") for k in about]).where(
        (F.col("set_id") != F.col("set_id2")) & _allowed(percent))
    edges = written(edges.union(_verified(tries.select(F.col("set_id").alias("a"), F.col("set_id2").alias("b")).distinct(),
                                          cores, percent)), "jaccard")

    # Pair up the members of groups that share a shingle and are still apart.
    labelled, spread = apart()
    pairs = _pairs_apart(spread, about, percent)
    late = written(_verified(pairs.select(F.col("set_id").alias("a"), F.col("set_id2").alias("b")), cores, percent), "jaccard")
    if late.isEmpty():
        return labelled.select(F.col("set_id").alias("node"), F.col("label").alias("component"))
    names = labelled
    joined = components(late.join(names.toDF("a", "x"), "a").join(names.toDF("b", "y"), "b").select(
        F.col("x").alias("a"), F.col("y").alias("b")))
    return names.join(joined, F.col("label") == F.col("node"), "left").select(
        F.col("set_id").alias("node"), F.coalesce("component", "label").alias("component"))


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) of every row.

    Two documents are linked when the sets of their ``width``-word shingles have at least
    ``percent`` % of their union in common. ``component_id`` is the smallest ``doc_id`` that
    links reach, the own one included. Texts without words, and null texts, have no links.
    Shingles and sets are told apart by 64-bit hashes. Rows without a ``doc_id`` get the
    component of their text, which is null if only such rows are in it.
    """
    nameless = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("nameless")
    members = written(map_rows(docs.select("doc_id", "text", nameless), lambda: _summaries(width, percent),
                               "doc_id long, nameless long, n int, set_id long, head int"), "jaccard")
    reps = written(_with_partner(docs, members, width, percent), "jaccard")
    cores = written(_cores(docs, reps, width, percent), "jaccard")
    linked = _links(cores, percent).distinct()
    sets = members.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    sets = written(sets.join(linked, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "least", F.coalesce("component", "set_id").alias("component")), "jaccard")
    names = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    named = sets.join(names, "component").select(F.col("set_id").alias("_id"), "component_id")
    return members.join(named, (F.col("set_id") == F.col("_id")) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
