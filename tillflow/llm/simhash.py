"""Groups of documents whose SimHash fingerprints differ in few bits.

Meet in the middle: two fingerprints within twice ``reach`` bits of each other have a
common variant within ``reach`` bits of both. So every distinct fingerprint is sent to all
its variants, and whoever meets there is a pair to verify. A variant is met by no more
fingerprints than it has variants itself, however many documents look alike.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.batches import map_texts
from tillflow.llm.graph import components
from tillflow.llm.storage import written
from tillflow.llm.text import words

BITS = 64
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, width: int = 3) -> int:
    """64 bits, each set if more than half of the text's shingle hashes have it set.

    Shingles are ``width`` consecutive words, A-Z lower-cased, joined by one space, repeats
    included; a text with fewer words is one shingle, one without words gives 0.
    """
    many = words(text, lower=True)
    if not many:
        return 0
    joined = b" ".join(many)
    ends = np.cumsum([len(w) + 1 for w in many]) - 1
    width = min(width, len(many))
    starts = [0, *(ends[:len(many) - width] + 1).tolist()]
    ends = ends[width - 1:].tolist()
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(ends), _SHINGLES_AT_ONCE):
        some = map(joined.__getitem__, map(slice, starts[k:k + _SHINGLES_AT_ONCE], ends[k:k + _SHINGLES_AT_ONCE]))
        h = np.fromiter(map(xxhash.xxh64_intdigest, some, repeat(42)), "<u8")
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<u8")[0])


def _masks(reach: int) -> list[int]:
    """All signed 64-bit numbers with at most ``reach`` bits set."""
    found = [sum(1 << b for b in bits) for n in range(reach + 1) for bits in combinations(range(BITS), n)]
    return [m - 2**BITS if m >= 2**(BITS - 1) else m for m in found]


def close_pairs(fingerprints: DataFrame, reach: int = 1) -> DataFrame:
    """Pairs (``a``, ``b``) that link all distinct ``fingerprint`` values at most 2 * ``reach`` bits apart.

    All that meet at a variant are that close to each other, so each is paired with the smallest there: a chain
    of pairs connects every close pair, though not every one is listed.
    """
    variants = F.transform(F.lit(_masks(reach)), lambda m: F.col("fingerprint").bitwiseXOR(m))
    met = fingerprints.select("fingerprint", F.explode(variants).alias("variant"))
    first = F.min("fingerprint").over(Window.partitionBy("variant"))
    pairs = met.select(F.col("fingerprint").alias("a"), first.alias("b")).where("a != b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2 * reach)


def near_copies(docs: DataFrame, width: int = 3, reach: int = 1) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) of every row.

    Documents are linked when their fingerprints differ in at most 2 * ``reach`` bits.
    ``component_id`` is the smallest ``doc_id`` that links reach, the own one included. Null
    texts and texts without words have fingerprint 0 and are linked like any other. Rows may
    repeat; those without a ``doc_id`` get the component of their text, which is null if only such rows are in it.
    """
    def make():
        return lambda rows: {"doc_id": rows.column("doc_id"), "fingerprint": np.array(
            [fingerprint(t, width) for t in rows.column("text").to_pylist()], np.uint64).view(np.int64)}

    marked = written(map_texts(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, fingerprint long"),
                     "simhash")
    alike = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash")
    linked = components(close_pairs(alike, reach))
    grouped = written(alike.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")), "simhash")
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
