"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts up to ``order`` bytes long. A byte seen
after the longest known context costs what its share there says; an unseen one costs
an escape and is looked up one context shorter, down to a uniform choice of 256. The
language whose frozen statistics give a text the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.text import map_rows


def _grams(data: np.ndarray, n: int) -> np.ndarray:
    """Every run of ``n`` bytes as one number, its last byte lowest."""
    out = data[n - 1:].astype(np.uint32)
    for k in range(1, n):
        out |= data[n - 1 - k:len(data) - k].astype(np.uint32) << np.uint32(8 * k)
    return out


@dataclass
class ContextTrees:
    """Frozen statistics of all languages: code lengths in bits, by run of bytes and language.

    ``runs[n]`` holds the runs of n bytes that any language has seen, sorted, and
    ``bits[n]`` the full cost of each one's last byte after the bytes before it.
    ``contexts[n]`` and ``escapes[n]`` hold the cost of leaving a context of n bytes.
    """

    languages: list[str]
    order: int
    runs: dict[int, np.ndarray] = field(default_factory=dict)
    bits: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, np.ndarray] = field(default_factory=dict)
    escapes: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, counts: dict[tuple[int, str], tuple[np.ndarray, np.ndarray]], languages: list[str], order: int
            ) -> ContextTrees:
        """``counts``: by length of run and language, the runs and how often each was seen."""
        model = cls(languages, order)
        size = len(languages)
        for n in range(1, order + 2):
            model.runs[n] = np.unique(np.concatenate([counts[n, g][0] for g in languages]))
            model.contexts[n - 1] = np.unique(model.runs[n] >> np.uint32(8))
            model.escapes[n - 1] = np.zeros((len(model.contexts[n - 1]), size), np.float32)
            model.bits[n] = np.empty((len(model.runs[n]), size), np.float32)
            parent = np.searchsorted(model.contexts[n - 1], model.runs[n] >> np.uint32(8))
            shorter = model.cost(model.runs[n] & np.uint32((1 << 8 * (n - 1)) - 1), n - 1)
            for k, g in enumerate(languages):
                runs, times = counts[n, g]
                here = np.zeros(len(model.runs[n]))
                here[np.searchsorted(model.runs[n], runs)] = times
                total = np.bincount(parent, here, len(model.contexts[n - 1]))
                kinds = np.bincount(parent, here > 0, len(model.contexts[n - 1]))
                seen = total > 0
                model.escapes[n - 1][seen, k] = np.log2((total + kinds)[seen] / kinds[seen])
                model.bits[n][:, k] = np.where(here > 0, np.log2((total + kinds)[parent] / np.maximum(here, 1)),
                                               model.escapes[n - 1][parent, k] + shorter[:, k])
        return model

    def cost(self, runs: np.ndarray, n: int) -> np.ndarray:
        """Bits of the last byte of each run of ``n`` bytes, by language."""
        if n == 0:
            return np.full((len(runs), len(self.languages)), 8, np.float32)
        at = np.minimum(np.searchsorted(self.runs[n], runs), len(self.runs[n]) - 1)
        out = self.bits[n][at]
        new = np.flatnonzero(self.runs[n][at] != runs)
        if len(new):
            shorter = self.cost(runs[new] & np.uint32((1 << 8 * (n - 1)) - 1), n - 1)
            context = runs[new] >> np.uint32(8)
            at = np.minimum(np.searchsorted(self.contexts[n - 1], context), len(self.contexts[n - 1]) - 1)
            known = self.contexts[n - 1][at] == context
            out[new] = shorter + np.where(known[:, None], self.escapes[n - 1][at], 0)
        return out

    def code_lengths(self, text: bytes, at_once: int = 1 << 18) -> np.ndarray:
        """Bits that the whole text takes in each language."""
        data = np.frombuffer(text, np.uint8)
        total = np.zeros(len(self.languages))
        for n in range(1, min(self.order, len(data)) + 1):  # the first bytes have short contexts
            total += self.cost(_grams(data[:n], n), n)[0]
        for start in range(0, len(data) - self.order, at_once):
            part = data[start:start + at_once + self.order]
            total += self.cost(_grams(part, self.order + 1), self.order + 1).sum(0, dtype=np.float64)
        return total


def _count_runs(order: int):
    def step(rows):
        texts: dict[str, list[bytes]] = {}
        for g, t in zip(rows["lang"], rows["text"]):
            texts.setdefault(g, []).append((t or "").encode())
        out = {"lang": [], "n": [], "run": [], "times": []}
        for g, many in texts.items():
            for n in range(1, order + 2):
                found = [_grams(np.frombuffer(t, np.uint8), n) for t in many if len(t) >= n]
                runs, times = np.unique(np.concatenate(found), return_counts=True) if found else ([], [])
                out["lang"] += [g] * len(runs)
                out["n"] += [n] * len(runs)
                out["run"] += list(runs)
                out["times"] += list(times)
        return out
    return step


def learn_languages(labelled: DataFrame, order: int = 3, texts_per_language: int = 1000) -> ContextTrees | None:
    """Fit context trees to rows of ``doc_id``, ``text`` and a non-null ``lang``; None without any.

    Of a language with more rows, a sample of about ``texts_per_language`` is used, picked by
    a hash of ``doc_id``; its texts are read whole. The statistics that reach the driver are
    distinct runs of at most four bytes, whatever the size of the corpus.
    """
    if not 0 <= order <= 3:
        raise ValueError("order must be from 0 to 3")
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not rows:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for g, n in rows.items() for x in (g, texts_per_language / n)]),
                         F.col("lang"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003
    counted = (map_rows(labelled.where(drawn).drop("doc_id"), lambda: _count_runs(order),
                        "lang string, n int, run long, times long")
               .groupBy("lang", "n", "run").agg(F.sum("times").alias("times")).toPandas())
    languages = sorted(rows)
    empty = np.empty(0, np.uint32), np.empty(0, np.int64)
    counts = {(n, g): empty for n in range(1, order + 2) for g in languages}
    for (n, g), part in counted.groupby(["n", "lang"]):
        part = part.sort_values("run")
        counts[int(n), g] = part["run"].to_numpy(np.uint32), part["times"].to_numpy()
    return ContextTrees.fit(counts, languages, order)


def predict_languages(docs: DataFrame, model: ContextTrees | None, unknown: str = "und") -> DataFrame:
    """(``doc_id``, ``lang_pred``, ``score``) for every row.

    ``score`` is the winner's share of probability if all languages are equally likely
    beforehand. Texts that are null or have no letter, and all texts without a model, get
    ``unknown`` and 0. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        trees = shared.value

        def of(text):
            if trees is None or not text or not any(map(str.isalpha, text)):
                return unknown, 0.0
            bits = trees.code_lengths(text.encode())
            return trees.languages[int(bits.argmin())], float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum())

        def step(rows):
            made = [of(t) for t in rows["text"]]
            return {"doc_id": rows["doc_id"], "lang_pred": [a for a, _ in made], "score": [b for _, b in made]}
        return step

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, lang_pred string, score double")
