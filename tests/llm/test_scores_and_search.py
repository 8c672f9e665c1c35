"""Classifiers on held-out rows, and rules, licences and vector search against plain versions."""

import random
from collections import Counter

from pyspark.sql import functions as F

from corpus import SCHEMA, documents, odd_texts, prose
from tillflow.llm import language, licenses, quality, rules, topk


def test_quality_separates_held_out_documents(spark):
    r = random.Random(4)
    rows = [(k, prose(r, 120) if k % 3 else " ".join(w.upper() + "!!" for w in prose(r, 120).split()), int(k % 3 > 0))
            for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(docs.where("doc_id < 200"))
    for x in quality.score_quality(docs.where("doc_id >= 200"), model).collect():
        assert (x["score"] >= 0.5) == (x["quality"] == 1)
    odd = documents(spark).withColumn("score", F.lit("old"))
    scored = quality.score_quality(odd, model)
    assert scored.count() == odd.count() and scored.where("score between 0 and 1").count() == odd.count()
    one_label = quality.learn_quality(docs.where("quality = 1"))
    assert one_label is None and quality.score_quality(docs, one_label).where("score != 0.5").count() == 0


def test_languages_of_held_out_documents(spark):
    r = random.Random(6)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["st", "er", "ung"], "cc": ["ção", "ei", "nh"]}
    rows = [(k, " ".join("".join(r.choice(parts[g]) for _ in range(3)) for _ in range(30)), g)
            for k in range(90) for g in [list(parts)[k % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 45"))
    found = {x["doc_id"]: x for x in language.predict_languages(docs, model).collect()}
    assert all(found[k]["lang_pred"] == g and 0 <= found[k]["score"] <= 1 for k, _, g in rows)
    odd = spark.createDataFrame(list(enumerate([*odd_texts(), "12 !?", "k"])), "doc_id long, text string")
    for x in language.predict_languages(odd, model).join(odd, "doc_id").collect():
        assert (x["lang_pred"] == "und") == (not any(map(str.isalpha, x["text"] or "")))
    assert language.learn_languages(docs.limit(0)) is None


def test_code_lengths_of_a_known_context():
    import numpy as np
    counts = {(1, "x"): (np.array([97, 98], np.uint32), np.array([3, 1]))}
    model = language.ContextTrees.fit(counts, ["x"], 0)
    # Four bytes of two kinds were seen: a known one costs log2(6 / times), an escape log2(6 / 2).
    assert np.allclose(model.code_lengths(b"ab"), np.log2(6 / 3) + np.log2(6 / 1))
    assert np.allclose(model.code_lengths(b"z"), np.log2(6 / 2) + 8)


def _measures(text):
    words, lines = (text or "").encode().split(), (text or "").split("\n")
    lines = [x for x in lines if x.encode().split()]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    again = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(again))


def test_rules_count_and_reject(spark):
    r = random.Random(9)
    common = prose(r, 60)
    rows = [(k, f"{prose(r, 55)}\n{common.upper() if k % 2 else common}", "h") for k in range(30)]
    rows += [(100 + k, prose(r, 80), "h") for k in range(20)] + [(200 + k, t, None) for k, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {x["doc_id"]: x for x in rules.judge_documents(docs).collect()}
    assert len(out) == len(rows)
    for k, text, _ in rows:
        x = out[k]
        n, _, _, _, repeated = expected = _measures(text)
        assert (x["n_words"], x["word_chars"], x["n_symbols"], x["n_dup_lines"], x["n_repeat_words"]) == expected
        assert x["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        if k < 200:
            assert x["kept"] == (k >= 100) and x["n_boilerplate_words"] == (60 if k < 100 else 0)
    assert rules.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rules_judge_every_row_by_its_own_lines(spark):
    r = random.Random(12)
    common = prose(r, 60)
    rows = [(k, f"{prose(r, 140)}\n{common}", "h") for k in range(20)]  # 30 % of the words are on the frequent line
    rows += [(None, f"{prose(r, 55)}\n{common}", "h") for _ in range(5)] + [(None, prose(r, 80), "h")]
    docs = spark.createDataFrame([*rows, rows[0], rows[0]], "doc_id long, text string, source string")
    out = Counter((x["doc_id"], x["n_words"], x["n_boilerplate_words"], x["kept"]) for x in rules.judge_documents(docs).collect())
    assert out == Counter({**{(k, 200, 60, True): 1 for k in range(1, 20)}, (0, 200, 60, True): 3,
                           (None, 115, 60, False): 5, (None, 80, 0, True): 1})


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
           "The above copyright notice and this permission notice shall be included in all copies.\n"
           "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND.")
    cases = [(mit, ["MIT"], 0), ("Text.\nReleased under the MIT License.\nMore", ["MIT"], 0),
             ("Licensed under the Apache License, Version 2.0. This was as is.", ["Apache-2.0"], 0),
             ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"], 0), ("The license of a driver", [], 0),
             ("This software is provided as is", [], 1), *[(t, [], 0) for t in odd_texts()]]
    docs = spark.createDataFrame([(k, t, "x") for k, (t, _, _) in enumerate(cases)], "doc_id long, text string, licenses string")
    for x in licenses.find_licenses(docs).collect():
        assert (x["licenses"], x["n_unmatched"]) == cases[x["doc_id"]][1:], x


def _licenses(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [x["licenses"] for x in licenses.find_licenses(docs).orderBy("doc_id").collect()]


MIT = """MIT License

Copyright (c) the authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED.
"""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
"""


def test_wrapped_licence_texts(spark):
    texts = {MIT: "MIT", BSD_2: "BSD-2-Clause", BSD_3: "BSD-3-Clause", ISC: "ISC"}
    changes = [str, lambda t: t.replace("\n", "\r\n"), lambda t: "-- " + t.replace("\n", "\n-- "),
               lambda t: "/*\n * " + t.replace("\n", "\n * ") + "*/\nint x;"]
    cases = [(change(t), [name]) for t, name in texts.items() for change in changes]
    # Notices on lines of their own, without a full stop.
    cases += [("Notes\nReleased under the MIT License\nLicensed under CC BY 4.0\nHome", ["MIT", "CC-BY"]),
              ("Licensed under CC BY-ND 4.0\nHome", ["CC-BY-ND"]), ("software released into the public\ndomain", []),
              ("This is free and unencumbered software released into the public\ndomain.", ["Unlicense"])]
    assert _licenses(spark, [t for t, _ in cases]) == [names for _, names in cases]


def _gpl(name, version, mark=","):
    return (f"you can redistribute it and/or modify it under the terms of the GNU {name}General Public License as\n"
            f"published by the Free Software Foundation{mark} either version {version} of the License, or (at your option)\n"
            "any later version.")


WORDINGS = {
    "SPDX": "// SPDX-License-Identifier: MIT",
    "MIT_NAME": "This project is licensed under the terms of the MIT license.",
    "APACHE2_NAME": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "APACHE2_USE": "you may not use this file except in compliance with the License.",
    "APACHE2_TITLE": "Apache License\n        Version 2.0, January 2004\n     http://www.apache.org/licenses/",
    "GPL3_NAME": _gpl("", 3),
    "GPL3_TITLE": "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007",
    "GPL2_NAME": _gpl("", 2, ";"),
    "GPL2_TITLE": "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991",
    "GPL_NAME": "It is distributed under the GNU General Public License.",
    "LGPL_NAME": _gpl("Lesser ", 3),
    "LGPL_TITLE": "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999",
    "AGPL_NAME": _gpl("Affero ", 3),
    "AGPL_TITLE": "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007",
    "MPL2_NAME": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy",
    "EPL2_NAME": "made available under the terms of the Eclipse Public License 2.0 which is available at",
    "EPL2_TITLE": "Eclipse Public License - v 2.0",
    "EPL1_NAME": "made available under the terms of the Eclipse Public License v1.0",
    "EPL1_TITLE": "Eclipse Public License - v 1.0",
    "BOOST_NAME": "Distributed under the Boost Software License, Version 1.0.",
    "BOOST_TITLE": "Boost Software License - Version 1.0 - August 17th, 2003",
    "BSD3_NAME": "Licensed under the 3-Clause BSD License.",
    "BSD2_NAME": "Licensed under the Simplified BSD License.",
    "BSD_NAME": "Use of this source code is governed by terms of a BSD license that can be found in the LICENSE file.",
    "ISC_NAME": "License: ISC",
    "CC0_NAME": "The data are available under CC0.",
    "CC0_TITLE": "CC0 1.0 Universal",
    "GFDL_TITLE": "GNU Free Documentation License\n   Version 1.3, 3 November 2008",
    "PSF_TITLE": "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2",
    "CC_BY_NC_SA_NAME": "licensed under CC BY-NC-SA 4.0",
    "CC_BY_NC_ND_NAME": "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "CC_BY_NC_NAME": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC_BY_SA_NAME": "licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC_BY_ND_NAME": "licensed under CC-BY-ND-4.0",
    "CC_BY_NAME": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MIT_GRANT": MIT.split("\n\n")[2],
    "MIT_NOTICE": MIT.split("\n\n")[3],
    "AS_IS": BSD_3.split("\n\n")[-1],
    "BSD_GRANT": BSD_3.split("\n\n")[0],
    "BSD_SOURCE": BSD_3.split("\n\n")[1],
    "BSD_BINARY": BSD_3.split("\n\n")[2],
    "BSD_NAMES": BSD_3.split("\n\n")[3],
    "ISC_GRANT": ISC.split("\n\n")[0],
    "0BSD_GRANT": ISC.split("\n\n")[0].split(", provided")[0] + ".",
    "ZLIB_GRANT": "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and",
    "ZLIB_ORIGIN": "1. The origin of this software must not be misrepresented; you must not",
    "UNLICENSE": "This is free and unencumbered software released into the public domain.",
}


def test_every_known_sentence_and_rule_in_its_usual_wording(spark):
    assert set(WORDINGS) == {*licenses.SENTENCES, *licenses.NAMES}
    docs = spark.createDataFrame(list(WORDINGS.items()), "name string, text string")
    assert {x["name"]: x["sentence_ids"] for x in licenses.find_licenses(docs).collect()} == {k: [k] for k in WORDINGS}
    rules = [(name, parts) for name, parts in licenses.RULES if name != "SPDX"]
    texts = ["\n\n".join(WORDINGS[s] for s in parts) for _, parts in rules]
    assert _licenses(spark, texts) == [[name] for name, _ in rules]
    others = ["The SPDX-License-Identifier is a tag", "GNU General Public License for more details", "SPDX-License-Identifier:"]
    assert _licenses(spark, others) == [[], [], []]


def test_tags_name_their_licences(spark):
    cases = {"SPDX-License-Identifier: MIT": ["MIT"],
             "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-or-later WITH Classpath-exception-2.0\nint x;":
                 ["MIT", "Apache-2.0", "GPL-2.0"],
             "/* SPDX-License-Identifier: GPL-2.0+ */": ["GPL-2.0"], "SPDX-License-Identifier: LGPL-2.1-only.": ["LGPL"],
             "SPDX-License-Identifier: CC-BY-SA-4.0 and more": ["CC-BY-SA"], "SPDX-License-Identifier: NONE": [],
             "SPDX-License-Identifier: MIT\nA\n\nspdx-license-identifier: Zlib": ["MIT", "Zlib"],
             "SPDX-License-Identifier:\nint x;": []}
    assert _licenses(spark, list(cases)) == list(cases.values())


def test_names_count_where_a_text_is_put_under_them(spark):
    cases = {"Licensed under GPLv3.": ["GPL-3.0"], "licensed under the GPL-3.0 license": ["GPL-3.0"],
             "This project uses the MIT license.": ["MIT"], "Licensed under the BSD 3-Clause License.": ["BSD-3-Clause"],
             "licensed under CC-BY-4.0": ["CC-BY"], "License: MIT": ["MIT"],
             "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["MIT", "Apache-2.0"],
             "dual licensed under the MIT and GPLv2 licenses": ["MIT", "GPL-2.0"],
             "the film was released into the public domain": [], "licensed research under MIT supervision": [],
             "The license server ran under Apache 2.4 there": [], "Unlike the GPL version 3, it has no such clause": []}
    assert _licenses(spark, list(cases)) == list(cases.values())


def test_top_products_match_all_pairs(spark):
    r = random.Random(3)
    rows = [(k, [r.gauss(k % 3, 1) for _ in range(8)]) for k in range(400)]
    rows += [(400 + k, [0.5] * 8) for k in range(60)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8),
                                                        (903, [float("inf")] + [0.0] * 7), (904, [1.0]), (None, [1.0] * 8)]
    vectors = spark.createDataFrame([*rows, rows[0]], "vec_id long, e array<float>").select(
        "vec_id", topk.quantised("e").alias("v"))
    held = {x["vec_id"]: x["v"] for x in vectors.collect() if x["v"] is not None and x["vec_id"] is not None}
    assert len(held) == 461
    found = topk.top_products(vectors, F.col("vec_id") % 20 == 0, pivots=6, cell_rows=30, query_rows=10).collect()
    expected = []
    for q in (k for k in held if k % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(held[q], v)), k) for k, v in held.items() if k != q)[:10]
        expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert topk.top_products(vectors.limit(0), F.lit(True)).count() == 0
    assert topk.top_products(vectors.where("vec_id = 5"), F.lit(True)).count() == 0


def test_vectors_travel_only_to_blocks_that_ask_for_them(spark):
    placed = spark.createDataFrame([(k, k % 3, k % 2) for k in range(12)], "vec_id long, cell int, part int")
    sent = spark.createDataFrame([(0, 0, 5), (0, 0, 5), (0, 0, 7), (2, 1, 5)], "cell int, part int, block long")
    copies = sorted((x["vec_id"], x["block"]) for x in topk.asked_for(placed, sent).collect())
    assert copies == [(0, 5), (0, 7), (5, 5), (6, 5), (6, 7), (11, 5)]
