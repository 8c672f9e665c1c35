"""Removing passages that stand in more than one place, of any documents.

Counting every window of a corpus exactly would shuffle several times the text. So
each window is first stood for by an anchor: the short run of words in it with the
smallest hash. Equal windows have equal anchors, hence a window is never more frequent
than its anchor. Partitions sketch how often anchors occur, merged sketches form a
count-min table that may overestimate but never underestimate, and only windows whose
anchor may be repeated are grouped exactly.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.columns import with_row_results
from tillflow.llm.storage import written
from tillflow.llm.text import WindowHashes, WordHashes, map_rows, words

_BLOCK_BITS = 20  # the sketch is merged in blocks of about a million cells


class Anchors:
    """Hash and place of the anchor of every window of ``width`` words."""

    def __init__(self, width: int):
        self.width = width
        self.run = (width + 1) // 2
        self.hashes, self.runs = WordHashes(), WindowHashes(self.run)

    def of(self, many: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes, and per window the place of its anchor (the first of equal ones)."""
        h = self.hashes.of(many)
        if len(h) < self.width:
            return h, np.empty(0, np.int64)
        run = self.runs.of(h)
        low = (run >> np.uint64(28) << np.uint64(28)) | np.arange(len(run), dtype=np.uint64)
        left, step = self.width - self.run + 1, 1
        while 2 * step <= left:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        if left > step:
            low = np.minimum(low[:step - left], low[left - step:])
        return h, (low & np.uint64(2**28 - 1)).astype(np.int64)

    def cells(self, h: np.ndarray, places: np.ndarray, bits: int) -> np.ndarray:
        """Two cells of the sketch for each anchor, one in each half of it."""
        run = self.runs.of(h)[places]
        half = np.uint64(2 ** (bits - 1) - 1)
        return np.stack([run & half, ((run >> np.uint64(32)) & half) | np.uint64(2 ** (bits - 1))])


def _sketches(width: int, bits: int):
    """Per partition of the text: the cells that its anchors hit, and those hit twice or more."""
    anchors = Anchors(width)

    def step(rows):
        hit = [np.empty(0, np.uint64)]
        for text in rows["text"]:
            h, places = anchors.of(words(text))
            if len(places):
                hit.append(anchors.cells(h, places[np.flatnonzero(np.diff(places, prepend=-1))], bits).ravel())
        cells, times = np.unique(np.concatenate(hit), return_counts=True)
        block = (cells >> np.uint64(_BLOCK_BITS)).astype(np.int64)
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        low = np.split((cells & np.uint64(2**_BLOCK_BITS - 1)).astype(np.uint32), starts[1:]) if len(starts) else []
        often = np.split(times > 1, starts[1:]) if len(starts) else []
        return {"block": block[starts], "once": [_packed(x[~m]) for x, m in zip(low, often)],
                "often": [_packed(x[m]) for x, m in zip(low, often)]}
    return step


def _packed(cells: np.ndarray) -> bytes:
    """Cells of a block as a list, or as a bit map where that is shorter."""
    if len(cells) * 32 < 2**_BLOCK_BITS:
        return cells.astype(np.uint32).tobytes()
    flags = np.zeros(2**_BLOCK_BITS, np.uint8)
    flags[cells] = 1
    return np.packbits(flags, bitorder="little").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    if len(data) * 8 < 2**_BLOCK_BITS:
        return np.frombuffer(data, np.uint32)
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little"))


def _merge(sketches: pd.DataFrame) -> pd.DataFrame:
    """One sketch of a block from many."""
    times = np.zeros(2**_BLOCK_BITS, np.uint8)
    for once, often in zip(sketches["once"], sketches["often"]):
        at = _unpacked(once)
        times[at] = np.minimum(times[at] + 1, 2)
        times[_unpacked(often)] = 2
    return pd.DataFrame({"block": sketches["block"].iloc[:1], "once": [_packed(np.flatnonzero(times == 1))],
                         "often": [_packed(np.flatnonzero(times == 2))]})


def repeated_anchors(docs: DataFrame, width: int, bits: int, ways: int) -> np.ndarray:
    """Bit map of the sketch's cells that were hit twice or more: 2**bits / 8 bytes.

    Sketches of a block are merged in ``ways`` groups first, then those groups.
    """
    schema = "block long, once binary, often binary"
    sketches = map_rows(docs.select("text"), lambda: _sketches(width, bits), schema)
    if ways > 1:
        sketches = sketches.groupBy("block", F.pmod(F.xxhash64("once"), F.lit(ways))).applyInPandas(_merge, schema)
    out = np.zeros((2 ** (bits - _BLOCK_BITS), 2**_BLOCK_BITS // 8), np.uint8)
    for row in sketches.groupBy("block").applyInPandas(_merge, schema).select("block", "often").toLocalIterator():
        flags = np.zeros(2**_BLOCK_BITS, np.uint8)
        flags[_unpacked(row["often"])] = 1
        out[row["block"]] = np.packbits(flags, bitorder="little")
    return out.ravel()


class Candidates:
    """Windows of a text that the sketch takes for repeated."""

    def __init__(self, width: int, bits: int, table: np.ndarray):
        self.anchors, self.bits, self.table = Anchors(width), bits, table

    def of(self, many: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes, and the first words of the windows."""
        h, places = self.anchors.of(many)
        if not len(places):
            return h, places
        first = np.flatnonzero(np.diff(places, prepend=-1))
        cells = self.anchors.cells(h, places[first], self.bits)
        often = (self.table[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).all(0)
        return h, np.flatnonzero(np.repeat(often, np.diff(first, append=len(places))))


def sketch_size(docs: DataFrame, most: int = 29) -> tuple[int, int]:
    """Bits of the number of cells, and groups to merge in, by the amount of text.

    About one cell in four is hit as long as ``most`` (a table of 64 MB) allows that. In a
    fuller table more windows look repeated and are grouped exactly; none is lost.
    """
    letters = docs.select(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return int(np.clip(np.ceil(np.log2(1 + letters * 8 / 50)), _BLOCK_BITS + 1, most)), 1 + int((letters / 4e9) ** 0.5)


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Take every word out of ``text`` that a repeated window of ``width`` words covers.

    A window is repeated when its words, as they are, also start at another place, of the
    same document or another. All windows are judged on the given texts. ``text`` gets the
    words left over, joined by one space, and ``n_words`` and ``n_removed`` are added; texts
    without repeats stay as they are, and null texts stay null. Rows may repeat or lack a
    ``doc_id``. Other columns stay; ones of the added names are replaced.

    Windows are grouped by a 128-bit hash of their words. A window found only once
    goes back to its document, so repeated passages, however frequent, never travel twice.
    """
    bits, ways = sketch_size(docs)
    table = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, width, bits, ways))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))

    def windows():
        candidates, one, two = Candidates(width, bits, table.value), WindowHashes(width), WindowHashes(width, 1)

        def step(rows):
            parts = []
            for key, text in zip(rows["_key"], rows["text"]):
                h, at = candidates.of(words(text))
                if len(at):
                    parts.append((one.of(h)[at], two.of(h)[at], np.full(len(at), key), at))
            a, b, key, at = map(np.concatenate, zip(*parts)) if parts else [np.empty(0, np.int64)] * 4
            return {"a": a.view(np.int64), "b": b.view(np.int64), "key": key, "at": at}
        return step

    single = (map_rows(keyed.select("_key", "text"), windows, "a long, b long, key long, at int").groupBy("a", "b")
              .agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("at").alias("at")).where("n = 1")
              .groupBy(F.col("key").alias("_of")).agg(F.collect_list("at").alias("_single")))

    def cut():
        candidates = Candidates(width, bits, table.value)

        def of(text, single):
            many = words(text)
            _, at = candidates.of(many)
            if single is not None:
                at = np.setdiff1d(at, single, assume_unique=True)
            if not len(at):
                return text, len(many), 0
            edge = np.zeros(len(many) + 1, np.int64)
            edge[at] += 1
            edge[at + width] -= 1
            left = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
            return b" ".join([many[k] for k in left]).decode(), len(many), len(many) - len(left)

        def step(rows):
            made = [of(*x) for x in zip(rows["text"], rows["_single"])]
            return {name: [x[k] for x in made] for k, name in enumerate(("text", "n_words", "n_removed"))}
        return step

    joined = keyed.join(written(single, "substring"), F.col("_key") == F.col("_of"), "left")
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return with_row_results(joined, ["text", "_single"], cut, "text string, n_words long, n_removed long"
                            ).select(*names, "n_words", "n_removed")
