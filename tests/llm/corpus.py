"""Small made-up corpora for the tests: invented words, copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(r, n, vocabulary=400):
    return " ".join("".join(r.choice(["ka", "lo", "mi", "ré", "su", "t", "en"]) for _ in range(r.randint(1, 4)))
                    + str(r.randrange(vocabulary) if r.random() < 0.3 else "") for _ in range(n))


def edited(r, text, times):
    many = text.split(" ")
    for _ in range(times):
        many[r.randrange(len(many))] = "edit" + str(r.randrange(10**6))
    return " ".join(many)


def odd_texts():
    """Null, empty, blank, tiny, repetitive, wide-character and very long texts."""
    return [None, "", " \n\t ", "one", "one two three", "One two\tTHREE", "la " * 90, "é漢字 😀 x y " * 12,
            "\n".join(["same line here"] * 30), "x" * 3000, prose(random.Random(5), 30_000)]


def documents(spark, seed=1, n=60):
    """Rows with unique ids: odd texts, originals, exact and near copies, and a passage that many share."""
    r = random.Random(seed)
    texts = odd_texts() + [prose(r, r.randint(5, 300)) for _ in range(n)]
    base, passage = prose(r, 150), prose(r, 60)
    texts += [base] * 5 + [edited(r, base, k % 9) for k in range(40)]
    texts += [f"{prose(r, 40)} {passage}\n{prose(r, 70)}" for _ in range(12)]
    r.shuffle(texts)
    rows = [(k, t, None if k % 11 == 0 else "ab"[k % 2], None if k % 7 == 0 else f"s{k % 3}", None)
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
