"""Licence recognition by sentences, with built-in SQL functions only.

A text is cut into sentences, each sentence is normalised and searched for the phrases
by which the sentences of known licences are told, and the sequence of recognised ones is
matched against ordered rules. Rules for whole licence texts come before those for
single notices, and a sentence that one rule used is not used again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every known sentence has one of these words, so sentences without them need no comparison.
HINTS = (r"licen[cs]e|copyright|permission|warrant|redistribut|public\W+domain|liable|as\W+is|misrepresented|gpl|\bbsd\b"
         r"|\bapache\b|\bcc0|\bcc[ -]by|under\W+(?:the\W+)?mit\b")

# Sentences end at punctuation and at lines without a letter or digit. Other line breaks only wrap them. Semicolons
# stand inside of notices, as do the full stop of "v. 2.0" and the colons of "License: MIT" and of an SPDX tag, whose
# value is on the same line.
ENDS = (r"\n[^\p{L}\p{N}\n]*\n|(?<=spdx-license-identifier:)[^\p{L}\p{N}\n]*\n"
        r"|[.:!?](?<!\bv\.|\blicen[cs]e:|spdx-license-identifier:)[\"')]*\s+")

# What becomes one space in a normalised sentence: a line break with the comment signs around it, or other signs.
SIGNS = r"[^\p{L}\p{N}.:-]*\n[^\p{L}\p{N}]*|[^\p{L}\p{N}.:-]+"

# An identifier in an SPDX tag, and the whole expression, as in "(MIT OR Apache-2.0) AND BSD-3-Clause".
_ID = r"[a-zA-Z0-9](?:[a-zA-Z0-9.:-]*[a-zA-Z0-9])?\+?"
TAG = rf"(?i:SPDX-License-Identifier):[ \t]*(\(*{_ID}\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*{_ID}\)*)*)"


def _version(number: str) -> str:
    return rf"[ -]*(?:version |v\.? ?)?{number}(?:\.0)?(?!\.?\d)"


def _gnu(short: str, long: str = "") -> str:
    return (rf"(?:gnu )?(?:{short}|{long}general public licen[cs]e)(?: {short})?"
            r"(?: as published by the free software foundation)?(?: either)?")


_LICENCE = r"licen[cs]e"
_CC = r"(?:cc|creative commons)[ -](?:by|attribution)"
_NC, _SA, _ND = r"[ -]*(?:nc|non-?commercial)\b", r"[ -]*(?:sa|share-?alike)\b", r"[ -]*(?:nd|no-?deriv[a-z]*)\b"
_ALONE = rf"(?= {_LICENCE}|[. ]*(?:\n|$)| (?:or|and) (?:the )?(?:apache|bsd|gpl|lgpl|mit))"

# A licence's name counts only where a text puts something under it, or after another name and "or" or "and".
UNDER = (r"(\b(?:under|uses|using|terms of|covered by|licen[cs]e:)(?: (?:a|an|the|either|both|of|terms|conditions|and))* "
         rf"|_NAME>(?: {_LICENCE})? (?:or|and)(?: the)? )")

# Identifier of a naming and the name's pattern in normalised text (lower case; letters, digits, dots, colons and
# hyphens, single spaces). What one pattern found is not searched by those after it.
NAMES = {
    "MIT_NAME": rf"(?:mit|expat){_ALONE}",
    "APACHE2_NAME": rf"apache(?: software)?(?: {_LICENCE})?{_version('2')}",
    "LGPL_NAME": _gnu("lgpl", "(?:lesser |library )"),
    "AGPL_NAME": _gnu("agpl", "affero "),
    "GPL3_NAME": _gnu("gpl") + _version("3"),
    "GPL2_NAME": _gnu("gpl") + _version("2"),
    "GPL_NAME": r"(?:gnu )?(?:gpl|general public licen[cs]e)\b",
    "MPL2_NAME": rf"(?:mozilla public {_LICENCE}|mpl){_version('2')}",
    "EPL2_NAME": rf"(?:eclipse public {_LICENCE}|epl){_version('2')}",
    "EPL1_NAME": rf"(?:eclipse public {_LICENCE}|epl){_version('1')}",
    "BOOST_NAME": rf"(?:boost software {_LICENCE}|boost {_LICENCE}|bsl-1\.0)",
    "BSD3_NAME": r"(?:(?:3|three)[ -]clause bsd|bsd[ -](?:3|three)[ -]clause|(?:new|modified|revised) bsd)\b",
    "BSD2_NAME": r"(?:(?:2|two)[ -]clause bsd|bsd[ -](?:2|two)[ -]clause|simplified bsd)\b",
    "BSD_NAME": rf"bsd{_ALONE}",
    "ISC_NAME": rf"isc{_ALONE}",
    "CC0_NAME": r"(?:creative commons )?(?:cc0|zero)\b",
    "CC_BY_NC_SA_NAME": _CC + _NC + _SA,
    "CC_BY_NC_ND_NAME": _CC + _NC + _ND,
    "CC_BY_NC_NAME": _CC + _NC,
    "CC_BY_SA_NAME": _CC + _SA,
    "CC_BY_ND_NAME": _CC + _ND,
    "CC_BY_NAME": _CC + r"\b",
}

# Identifier and pattern of the other known sentences: tags, titles and the wording of licences. Titles and notices
# without a full stop run into what follows, so patterns may start and end anywhere in a sentence.
SENTENCES = {
    "SPDX": rf"\bspdx-license-identifier: ?{_ID}(?: (?:or|and|with) {_ID})*",
    "APACHE2_TITLE": r"\bapache licen[cs]e version 2\.0 january 2004\b",
    "GPL3_TITLE": r"\bgnu general public licen[cs]e version 3 29 june 2007\b",
    "GPL2_TITLE": r"\bgnu general public licen[cs]e version 2 june 1991\b",
    "LGPL_TITLE": r"\bgnu (?:lesser|library) general public licen[cs]e version [23][.1]* (?:29 )?(?:june|february) (?:1991|1999|2007)\b",
    "AGPL_TITLE": r"\bgnu affero general public licen[cs]e version 3 19 november 2007\b",
    "EPL2_TITLE": r"\beclipse public licen[cs]e - v ?2\.0\b",
    "EPL1_TITLE": r"\beclipse public licen[cs]e - v ?1\.0\b",
    "BOOST_TITLE": r"\bboost software licen[cs]e - version 1\.0\b",
    "CC0_TITLE": r"\bcc0 1\.0 universal\b",
    "GFDL_TITLE": r"\bgnu free documentation licen[cs]e version 1\.[1-3]\b",
    "PSF_TITLE": r"\bpython software foundation licen[cs]e version 2\b",
    "MIT_GRANT": r"\bpermission is hereby granted free of charge to any person obtaining a copy of this software\b",
    "MIT_NOTICE": r"\bthe above copyright notice and this permission notice shall be included in all copies\b",
    "ZLIB_GRANT": r"\bpermission is granted to anyone to use this software for any purpose including commercial applications\b",
    "ZLIB_ORIGIN": r"\bthe origin of this software must not be misrepresented\b",
    "AS_IS": r"\b(?:the|this) software is provided (?:by [^<\n]*?)?as[ -]is\b",
    "BSD_GRANT": r"\bredistribution and use in source and binary forms with or without modification are permitted\b",
    "BSD_SOURCE": r"\bredistributions of source code must retain the above copyright notice\b",
    "BSD_BINARY": r"\bredistributions in binary form must reproduce the above copyright notice\b",
    "BSD_NAMES": r"\bmay be used to endorse or promote products derived from this software without [^<\n]*?permission\b",
    "0BSD_GRANT": (r"\bpermission to use copy modify and\W?(?:or )?distribute this software for any purpose "
                   r"with or without fee is hereby granted\b(?! provided)"),
    "ISC_GRANT": r"\bpermission to use copy modify and\W?(?:or )?distribute this software for any purpose\b",
    "APACHE2_USE": r"\byou may not use this file except in compliance with the licen[cs]e\b",
    "UNLICENSE": r"\bthis is free and unencumbered software released into the public domain\b",
}

# Licence and the sentences that state it, in order. Sentences between them don't matter.
RULES = [
    ("BSD-3-Clause", ["BSD_GRANT", "BSD_SOURCE", "BSD_BINARY", "BSD_NAMES", "AS_IS"]),
    ("BSD-3-Clause", ["BSD_GRANT", "BSD_SOURCE", "BSD_BINARY", "BSD_NAMES"]),
    ("BSD-2-Clause", ["BSD_GRANT", "BSD_SOURCE", "BSD_BINARY", "AS_IS"]),
    ("BSD-2-Clause", ["BSD_GRANT", "BSD_SOURCE", "BSD_BINARY"]),
    ("MIT", ["MIT_GRANT", "MIT_NOTICE", "AS_IS"]),
    ("ISC", ["ISC_GRANT", "AS_IS"]),
    ("0BSD", ["0BSD_GRANT", "AS_IS"]),
    ("Zlib", ["AS_IS", "ZLIB_GRANT", "ZLIB_ORIGIN"]),
    ("Unlicense", ["UNLICENSE", "AS_IS"]),
    ("Apache-2.0", ["APACHE2_NAME", "APACHE2_USE"]),
    ("Apache-2.0", ["APACHE2_TITLE"]),
    ("GPL-2.0", ["GPL2_TITLE", "LGPL_NAME"]),  # the texts of some licences name others
    ("LGPL", ["LGPL_TITLE", "GPL_NAME"]),
    ("GFDL", ["GFDL_TITLE", "CC_BY_SA_NAME"]),
    ("GFDL", ["GFDL_TITLE"]),
    ("PSF-2.0", ["PSF_TITLE"]),
    ("GPL-3.0", ["GPL3_TITLE"]),
    ("GPL-2.0", ["GPL2_TITLE"]),
    ("LGPL", ["LGPL_TITLE"]),
    ("AGPL-3.0", ["AGPL_TITLE"]),
    ("EPL-2.0", ["EPL2_TITLE"]),
    ("EPL-1.0", ["EPL1_TITLE"]),
    ("BSL-1.0", ["BOOST_TITLE"]),
    ("CC0-1.0", ["CC0_TITLE"]),
    ("MIT", ["MIT_NAME"]),
    ("Apache-2.0", ["APACHE2_NAME"]),
    ("AGPL-3.0", ["AGPL_NAME"]),
    ("LGPL", ["LGPL_NAME"]),
    ("GPL-3.0", ["GPL3_NAME"]),
    ("GPL-2.0", ["GPL2_NAME"]),
    ("GPL", ["GPL_NAME"]),
    ("MPL-2.0", ["MPL2_NAME"]),
    ("EPL-2.0", ["EPL2_NAME"]),
    ("EPL-1.0", ["EPL1_NAME"]),
    ("BSL-1.0", ["BOOST_NAME"]),
    ("BSD-3-Clause", ["BSD3_NAME"]),
    ("BSD-2-Clause", ["BSD2_NAME"]),
    ("BSD", ["BSD_NAME"]),
    ("ISC", ["ISC_NAME"]),
    ("CC0-1.0", ["CC0_NAME"]),
    ("CC-BY-NC-SA", ["CC_BY_NC_SA_NAME"]),
    ("CC-BY-NC-ND", ["CC_BY_NC_ND_NAME"]),
    ("CC-BY-NC", ["CC_BY_NC_NAME"]),
    ("CC-BY-SA", ["CC_BY_SA_NAME"]),
    ("CC-BY-ND", ["CC_BY_ND_NAME"]),
    ("CC-BY", ["CC_BY_NAME"]),
    ("Unlicense", ["UNLICENSE"]),
    ("SPDX", ["SPDX"]),  # stands for the licences that the tags name
]


def tagged(text: Column) -> Column:
    """The licences that the SPDX tags of a text name, in order, without exceptions.

    "or later" and "only" are left out, and so are the versions of licences that ``RULES`` has without one.
    """
    terms = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TAG), F.lit(1)), lambda x: F.split(
        F.regexp_replace(x, r"\s+WITH\s+[^\s()]+", ""), r"[()]*\s+(?:OR|AND)\s+[()]*|[()]+")))
    plain = F.transform(terms, lambda x: F.regexp_replace(F.regexp_replace(
        x, r"(?i)(?:-only|-or-later|\+)$", ""), r"(?i)^(LGPL|CC-BY(?:-[A-Z]+)*)-\d.*", "$1"))
    return F.filter(plain, lambda x: ~F.upper(x).isin("", "NONE", "NOASSERTION"))


def sentences(text: Column) -> Column:
    """Normalised sentences that may belong to a licence, in order, one per line."""
    hinted = F.filter(F.split(F.lower(text), ENDS), lambda s: s.rlike(HINTS))
    return F.array_join(F.transform(hinted, lambda s: F.regexp_replace(s, SIGNS, " ")), "\n")


def recognised(lines: Column) -> Column:
    """The identifiers of all known sentences in normalised ones, in order."""
    for name, pattern in SENTENCES.items():
        lines = F.regexp_replace(lines, pattern, f"<{name}>")
    for name, pattern in [*NAMES.items()] * 2:  # the second time finds names before which another one was found since
        lines = F.regexp_replace(lines, UNDER + pattern, f"$1<{name}>")
    return F.regexp_extract_all(lines, F.lit("<([A-Z0-9_]+)>"), F.lit(1))


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sentence_ids``, ``licenses`` and ``n_unmatched`` to every row.

    ``sentence_ids`` are the recognised licence sentences in order, ``licenses`` the
    distinct licences whose rules they fulfil, in rule order, then those that SPDX tags name, and ``n_unmatched`` counts
    the recognised sentences that no rule used. Texts without any, and null texts, get empty
    arrays and 0. Columns of these names are replaced; all others stay.
    """
    # What stands between a rule's sentences is kept for later rules.
    rules = F.array(*[F.struct(
        F.lit(name).alias("name"), F.lit("(.*?)".join(f"<{s}>" for s in parts)).alias("pattern"),
        F.lit("".join(f"${k}" for k in range(1, len(parts)))).alias("rest")) for name, parts in RULES])
    names = docs.drop("sentence_ids", "licenses", "n_unmatched").columns
    has_hint = F.coalesce(F.lower(F.col(text)).rlike(HINTS), F.lit(False))
    found = recognised(sentences(F.col(text)))
    listed = docs.select(*names, F.when(has_hint, found).otherwise(F.array().cast("array<string>")).alias("sentence_ids"))
    sequence = F.array_join(F.transform("sentence_ids", lambda s: F.concat(
        F.lit("<"), s, F.lit(">"))), "")
    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))
    matched = F.when(F.size("sentence_ids") > 0, F.aggregate(rules, start, lambda state, rule: F.struct(
        F.regexp_replace(state["left"], rule["pattern"], rule["rest"]).alias("left"),
        F.when(F.regexp_like(state["left"], rule["pattern"]), F.array_append(state["found"], rule["name"]))
        .otherwise(state["found"]).alias("found"))))
    stated = F.flatten(F.transform("_m.found", lambda name: F.when(name == "SPDX", tagged(F.col(text))).otherwise(F.array(name))))
    return listed.withColumn("_m", matched).select(
        *names, "sentence_ids", F.coalesce(F.array_distinct(stated), F.array().cast("array<string>")).alias("licenses"),
        F.coalesce(F.regexp_count("_m.left", F.lit("<")), F.lit(0)).alias("n_unmatched"))
