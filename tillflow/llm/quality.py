"""A quality classifier by attention over the passages of a document.

Labels belong to whole documents, yet often one part makes a document bad. So every
passage is encoded, a gate learned from the document labels weighs the passages, and
the weighted mean of their codes is scored (attention-based multiple-instance learning).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.columns import with_row_results
from tillflow.llm.text import map_rows

PASSAGE_WORDS = 64
N_FEATURES = 256 + 5


def passage_features(text: str | None) -> np.ndarray:
    """One row per passage of 64 words: its byte shares and how varied and how new its words are.

    A text without words, or null, is one passage of zeros.
    """
    words = (text or "").encode().split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), N_FEATURES), np.float32)
    seen: set[tuple[bytes, bytes]] = set()
    for k in range(0, len(words), PASSAGE_WORDS):
        part = words[k:k + PASSAGE_WORDS]
        row, joined = out[k // PASSAGE_WORDS], b" ".join(part)
        row[:256] = np.sqrt(np.bincount(np.frombuffer(joined, np.uint8), minlength=256) / len(joined))
        pairs = set(zip(part, part[1:]))
        row[256] = len(set(part)) / len(part)
        row[257] = len(pairs - seen) / len(part)
        row[258] = np.log1p(len(joined) / len(part))
        row[259] = len(part) / PASSAGE_WORDS
        row[260] = 1
        seen |= pairs
    return out


@dataclass
class GatedAttention:
    """Encoder E, gate V, U, w and scorer c of the model; features are scaled first."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @staticmethod
    def _sums(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(x, starts, axis=0)

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Score documents whose passages lie one after the other, beginning at ``starts``."""
        p, of = self.weights, np.repeat(np.arange(len(starts)), np.diff(starts, append=len(x)))
        code = np.tanh(x @ p["E"])
        t, g = np.tanh(code @ p["V"]), 1 / (1 + np.exp(-(code @ p["U"])))
        raw = (t * g) @ p["w"]
        raw = np.exp(raw - np.maximum.reduceat(raw, starts)[of])
        share = raw / self._sums(raw, starts)[of]
        whole = self._sums(share[:, None] * code, starts)
        score = 1 / (1 + np.exp(-np.clip(whole @ p["c"] + p["b"][0], -30, 30)))
        return {"of": of, "code": code, "t": t, "g": g, "share": share, "whole": whole, "score": score}

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        if not documents:
            return np.empty(0)
        starts = np.cumsum([0] + [len(d) for d in documents[:-1]])
        x = (np.concatenate(documents) - self.mean) / self.scale
        return self.forward(x, starts)["score"]

    @classmethod
    def fit(cls, documents: list[np.ndarray], labels: np.ndarray, codes: int = 24, gates: int = 12, rounds: int = 30,
            rate: float = 0.005, seed: int = 7) -> GatedAttention:
        """Minimise the log loss of the document labels by Adam over small batches."""
        r, every = np.random.default_rng(seed), np.concatenate(documents)
        scale = every.std(0) + 0.02
        p = {"E": r.normal(0, N_FEATURES**-0.5, (N_FEATURES, codes)), "V": r.normal(0, codes**-0.5, (codes, gates)),
             "U": r.normal(0, codes**-0.5, (codes, gates)), "w": r.normal(0, gates**-0.5, gates),
             "c": np.zeros(codes), "b": np.zeros(1)}
        p = {k: v.astype(np.float32) for k, v in p.items()}
        model = cls(every.mean(0), scale, p)
        m, v = ({k: np.zeros_like(x) for k, x in p.items()} for _ in range(2))
        step = 0
        for _ in range(rounds):
            for batch in np.array_split(r.permutation(len(documents)), -(-len(documents) // 64)):
                part = [documents[k] for k in batch]
                starts = np.cumsum([0] + [len(d) for d in part[:-1]])
                x = (np.concatenate(part) - model.mean) / scale
                f = model.forward(x, starts)
                error = (f["score"] - labels[batch]) / len(batch)
                to_whole = (error[:, None] * p["c"])[f["of"]]
                pull = (to_whole * f["code"]).sum(1)
                gate = f["share"] * (pull - cls._sums(f["share"] * pull, starts)[f["of"]])
                to_t, to_g = (gate[:, None] * p["w"] * y for y in (f["g"], f["t"]))
                to_t, to_g = to_t * (1 - f["t"]**2), to_g * f["g"] * (1 - f["g"])
                to_code = f["share"][:, None] * to_whole + to_t @ p["V"].T + to_g @ p["U"].T
                slope = {"E": x.T @ (to_code * (1 - f["code"]**2)), "V": f["code"].T @ to_t, "U": f["code"].T @ to_g,
                         "w": (f["t"] * f["g"]).T @ gate, "c": f["whole"].T @ error, "b": error.sum(keepdims=True)}
                step += 1
                for k, x in p.items():
                    d = slope[k] + 1e-4 * x
                    m[k] += 0.1 * (d - m[k])
                    v[k] += 0.001 * (d**2 - v[k])
                    x -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return model


def learn_quality(labelled: DataFrame, most: int = 3000) -> GatedAttention | None:
    """Fit the model to rows of ``doc_id``, ``text`` and ``quality`` (0 or 1); None without both labels.

    At most about ``most`` rows are used, drawn by a hash of ``doc_id``, each with its whole
    text. Rows with a null label don't count.
    """
    labelled = labelled.where("quality in (0, 1)").select("doc_id", "text", "quality")
    share = min(1.0, most / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def step(rows):
        made = [passage_features(t) for t in rows["text"]]
        return {"doc_id": rows["doc_id"], "quality": rows["quality"], "features": [x.astype(np.float16).tobytes() for x in made]}

    rows = sorted(map_rows(drawn, lambda: step, "doc_id long, quality int, features binary").collect(),
                  key=lambda r: (r["doc_id"] is None, r["doc_id"], r["features"]))
    labels = np.array([r["quality"] for r in rows], np.float32)
    if len(set(labels)) < 2:
        return None
    return GatedAttention.fit([np.frombuffer(r["features"], np.float16).reshape(-1, N_FEATURES).astype(np.float32)
                               for r in rows], labels)


def score_quality(docs: DataFrame, model: GatedAttention | None) -> DataFrame:
    """``docs`` with ``score``: how likely label 1 is, by the whole text; 0.5 for all without a model.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def step(rows):
            made = [passage_features(t) for t in rows["text"]]
            return {"score": np.full(len(made), 0.5) if shared.value is None else shared.value.score(made)}
        return step

    return with_row_results(docs, ["text"], make, "score double")
