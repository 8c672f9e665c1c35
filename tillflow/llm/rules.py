"""Quality rules: surface counts of each text, and lines that a host repeats across its documents."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import written
from tillflow.llm.text import WindowHashes, WordHashes, map_rows

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"


def _measures():
    hashes, triples = WordHashes(), WindowHashes(3)

    def repeated(words: list[bytes]) -> int:
        windows = triples.of(hashes.of(words))
        _, of, times = np.unique(windows, return_inverse=True, return_counts=True)
        twice = np.zeros(len(words), bool)
        starts = np.flatnonzero(times[of] > 1) if len(windows) else np.empty(0, int)
        for k in range(3):
            twice[starts + k] = True
        return int(twice.sum())

    def of(text: str | None) -> tuple:
        text = text or ""
        data = text.encode()
        words = data.split()
        seen: set[bytes] = set()
        again, lines = 0, {}
        for line in data.split(b"\n"):
            if held := line.split():
                again += line in seen
                seen.add(line)
                h = xxhash.xxh3_64_intdigest(b" ".join(held).lower()) - 2**63
                lines[h] = lines.get(h, 0) + len(held)
        return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)), again,
                repeated(words), xxhash.xxh3_64_intdigest(data) - 2**63,
                [{"line": h, "words": n} for h, n in lines.items()])

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content", "lines")

    def step(rows):
        made = list(zip(*map(of, rows["text"]))) or [()] * len(names)
        return {"doc_id": rows["doc_id"], "host": rows["host"], **dict(zip(names, made))}

    return step


def text_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """Surface counts per document, and the hashes of its distinct normalised lines with their words.

    A line is normalised by lower-casing A-Z and putting one space between words. Lines
    without a word don't count. Null and empty texts have zero counts and no lines.
    """
    return map_rows(docs.select("doc_id", F.col(host).alias("host"), "text"), _measures,
                    "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, content long, lines array<struct<line: long, words: long>>")


def frequent_lines(measures: DataFrame, share: float, least: int) -> DataFrame:
    """(``host``, ``line``) of lines in more than ``share`` of a host's documents and more than ``least``.

    Documents with equal texts count once, so that plain copies don't make their own lines frequent.
    """
    texts = measures.select("host", "content", "lines").groupBy("host", "content").agg(F.first("lines").alias("lines"))
    sizes = texts.groupBy(F.col("host").alias("_host")).agg(F.count("*").alias("_texts"))
    counts = texts.select("host", F.explode("lines.line").alias("line")).groupBy("host", "line").agg(
        F.count("*").alias("_n")).where(F.col("_n") > least)
    return counts.join(sizes, F.col("host").eqNullSafe(F.col("_host"))).where(
        F.col("_n") > share * F.col("_texts")).select("host", "line", F.col("_n").alias("documents"))


def judge_documents(docs: DataFrame, host: str = "source", share: float = 0.01, least: int = 10, fewest_words: int = 50,
                    most_repeated: float = 0.5, depleted: float = 0.5) -> DataFrame:
    """Whether each document is worth keeping, with the counts that decide.

    ``base_failed``: under ``fewest_words`` words, or over ``most_repeated`` of them in repeated
    three-word windows. Of the others, a document is rejected when removing its host's
    frequent lines leaves under ``fewest_words`` words or under ``depleted`` of them.
    ``n_boilerplate_words`` counts the words on such lines. A null host is a host of its own.
    """
    # Ids may repeat or be missing, so rows get numbers, which writing fixes.
    measures = written(text_measures(docs, host).withColumn("_row", F.monotonically_increasing_id()), "rules")
    frequent = frequent_lines(measures, share, least).select(F.col("host").alias("_host"), F.col("line").alias("_line"))
    on_lines = measures.select("_row", "host", F.explode("lines").alias("_l"))
    on_lines = on_lines.select("_row", "host", "_l.line", "_l.words")
    removed = on_lines.join(frequent, F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line"))).groupBy("_row").agg(
        F.sum("words").alias("n_boilerplate_words"))
    failed = (F.col("n_words") < fewest_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    kept = ~F.col("base_failed") & (left >= fewest_words) & (left >= depleted * F.col("n_words"))
    return (measures.drop("content", "lines", "host").join(removed, "_row", "left")
            .fillna(0, ["n_boilerplate_words"]).withColumn("base_failed", failed).withColumn("kept", kept)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "n_boilerplate_words"))
