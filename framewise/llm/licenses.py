"""Licence notices in texts, found by ordered signature rules.

Texts are compared as lower-case words of letters and digits.  A cheap search
for a few keywords passes over most texts; in the others, only rules whose own
keyword occurs are tried.  There are rules for SPDX tags, for characteristic
sentences of licence texts and notices, and for licences' names, after words that
grant a licence or bare.  Where detections overlap, one that
lies within another of the same or a higher rank gives way.  Everything is
worked out per row by built-in functions.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.quality_rules import let

#: Phrases that always count, wherever their words stand next to each other.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

L = "licen[cs]e"
V = "(?:version |v ?)?"
#: What stands before "by" in short names of Creative Commons licences, with a keyword.
CC = (("cc by", "cc"), ("creative commons", "creative commons"), ("licen", f"(?:cc|creative commons) {L}"))
CC_TERMS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
BY = "creative commons attribution"
NC = (("noncommercial", "noncommercial"), ("non commercial", "non commercial"))
SA = (("sharealike", "sharealike"), ("share alike", "share alike"))
ND = (("noderiv", "noderiv(?:ative)?s?"), ("no deriv", "no deriv(?:ative)?s?(?: works)?"))
END = f"(?: \\d \\d)?(?: international| unported)?(?: {L})?"
#: label, keyword, and the licence's name as a pattern over single-spaced words.
#: The keyword starts a word in every spelling that the pattern accepts.
LICENSES = (
    ("mit", "mit", f"(?:mit|mit x11|mit expat) {L}"),
    ("mit-0", "mit 0", "mit 0"),
    ("mit-0", "mit no attribution", "mit no attribution"),
    ("x11", "x11", f"x11 {L}"),
    ("apache-2", "apache", f"apache(?: software)?(?: {L})? {V}2(?: 0)?"),
    ("apache-2", "asl", f"asl {V}2(?: 0)?"),
    ("apache-1.1", "apache", f"apache(?: software)?(?: {L})? {V}1 1"),
    ("apache-1.0", "apache", f"apache(?: software)?(?: {L})? {V}1 0"),
    ("bsd-0-clause", "0bsd", f"0bsd(?: {L})?"),
    ("bsd-0-clause", "bsd", f"(?:zero clause bsd|bsd zero clause)(?: {L})?"),
    ("bsd-2-clause", "bsd", f"(?:(?:simplified|freebsd|2 clause|two clause) bsd|bsd (?:2|two) clause)(?: {L})?"),
    ("bsd-2-clause", "freebsd", f"freebsd {L}"),
    ("bsd-3-clause", "bsd", f"(?:(?:new|revised|modified|3 clause|three clause) bsd|bsd (?:3|three) clause)(?: {L})?"),
    ("bsd-4-clause", "bsd", f"(?:(?:original|old|4 clause|four clause) bsd|bsd (?:4|four) clause)(?: {L})?"),
    ("bsd", "bsd", f"bsd(?: style)? {L}"),
    ("isc", "isc", f"isc {L}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {L}"),
    ("libpng", "libpng", f"libpng {L}"),
    ("boost-1.0", "boost", f"boost software {L}(?: {V}1 0)?"),
    ("gpl-1", "general public", f"gnu general public {L} {V}1(?: 0)?"),
    ("gpl-2", "general public", f"gnu general public {L} {V}2(?: 0)?(?: or (?:any )?later(?: version)?)?"),
    ("gpl-3", "general public", f"gnu general public {L} {V}3(?: 0)?(?: or (?:any )?later(?: version)?)?"),
    ("gpl", "general public", f"gnu general public {L}"),
    ("gpl-2", "gpl", "(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?v?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lesser general", f"gnu lesser general public {L} {V}2 1"),
    ("lgpl-3", "lesser general", f"gnu lesser general public {L} {V}3(?: 0)?"),
    ("lgpl", "lesser general", f"gnu lesser general public {L}"),
    ("lgpl-2", "library general", f"gnu library general public {L}(?: {V}2(?: 0)?)?"),
    ("agpl-3", "affero", f"gnu affero general public {L}(?: {V}3(?: 0)?)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl ?v?3(?: 0)?"),
    ("gfdl", "free documentation", f"gnu free documentation {L}(?: {V}1 [123])?"),
    ("mpl-1.1", "mozilla", f"mozilla public {L} {V}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {L}(?: {V}2(?: 0)?)?"),
    ("epl-1.0", "eclipse", f"eclipse public {L} {V}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {L}(?: {V}2(?: 0)?)?"),
    ("cddl-1.0", "common development", f"common development and distribution {L}(?: {V}1(?: [01])?)?"),
    ("cpl-1.0", "common public", f"common public {L}(?: {V}1 0)?"),
    ("eupl", "european union", f"european union public {L}(?: {V}1 [12])?"),
    ("osl-3.0", "open software", f"open software {L}(?: {V}3 0)?"),
    ("afl-3.0", "academic free", f"academic free {L}(?: {V}3 0)?"),
    ("artistic-2.0", "artistic", f"artistic {L} {V}2(?: 0)?"),
    ("artistic", "artistic", f"artistic {L}"),
    ("psf", "python", f"python software foundation {L}(?: {V}2)?"),
    ("psf", "psf", f"psf {L}(?: {V}2)?"),
    ("php-3.01", "php", f"php {L}(?: {V}3 0 ?1)?"),
    ("ruby", "ruby", f"ruby {L}"),
    ("postgresql", "postgresql", f"postgresql {L}"),
    ("openssl", "openssl", f"openssl {L}"),
    ("unicode", "unicode", f"unicode {L}(?: agreement)?"),
    ("ofl-1.1", "open font", f"(?:sil )?open font {L}(?: {V}1 1)?"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", f"wtfpl(?: {L})?"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    *[(f"cc {terms}".replace(" ", "-"), key, f"{before} {terms}(?: \\d \\d)?") for terms in CC_TERMS for key, before in CC],
    *[("cc-by-nc-sa", key, f"{BY} non ?commercial {sa}{END}") for key, sa in SA],
    *[("cc-by-nc-nd", key, f"{BY} non ?commercial {nd}{END}") for key, nd in ND],
    *[("cc-by-nc", key, f"{BY} {nc}{END}") for key, nc in NC],
    *[("cc-by-sa", key, f"{BY} {sa}{END}") for key, sa in SA],
    *[("cc-by-nd", key, f"{BY} {nd}{END}") for key, nd in ND],
    ("cc-by", BY, f"{BY}{END}"),
    ("odbl", "open database", f"open (?:data commons )?(?:open )?database {L}"),
)

#: label and the SPDX identifiers that stand for it.
SPDX = {
    "mit": "MIT", "mit-0": "MIT-0", "x11": "X11", "isc": "ISC", "zlib": "Zlib zlib-acknowledgement", "libpng": "Libpng libpng-2.0",
    "apache-2": "Apache-2.0", "apache-1.1": "Apache-1.1", "apache-1.0": "Apache-1.0", "boost-1.0": "BSL-1.0",
    "bsd-0-clause": "0BSD", "bsd-2-clause": "BSD-2-Clause BSD-2-Clause-Patent", "bsd-3-clause": "BSD-3-Clause BSD-3-Clause-Clear",
    "bsd-4-clause": "BSD-4-Clause", "bsd-1-clause": "BSD-1-Clause",
    "gpl-1": "GPL-1.0 GPL-1.0-only GPL-1.0-or-later", "gpl-2": "GPL-2.0 GPL-2.0-only GPL-2.0-or-later",
    "gpl-3": "GPL-3.0 GPL-3.0-only GPL-3.0-or-later", "lgpl-2": "LGPL-2.0 LGPL-2.0-only LGPL-2.0-or-later",
    "lgpl-2.1": "LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later", "lgpl-3": "LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later",
    "agpl-3": "AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later",
    "gfdl": "GFDL-1.1 GFDL-1.2 GFDL-1.3 GFDL-1.1-only GFDL-1.2-only GFDL-1.3-only GFDL-1.1-or-later GFDL-1.2-or-later GFDL-1.3-or-later",
    "mpl-1.0": "MPL-1.0", "mpl-1.1": "MPL-1.1", "mpl-2.0": "MPL-2.0 MPL-2.0-no-copyleft-exception", "epl-1.0": "EPL-1.0", "epl-2.0": "EPL-2.0",
    "cddl-1.0": "CDDL-1.0", "cddl-1.1": "CDDL-1.1", "cpl-1.0": "CPL-1.0", "eupl": "EUPL-1.0 EUPL-1.1 EUPL-1.2", "osl-3.0": "OSL-3.0",
    "afl-3.0": "AFL-3.0", "artistic": "Artistic-1.0 Artistic-1.0-Perl", "artistic-2.0": "Artistic-2.0", "psf": "PSF-2.0 Python-2.0",
    "php-3.01": "PHP-3.01", "ruby": "Ruby", "postgresql": "PostgreSQL", "openssl": "OpenSSL", "unicode": "Unicode-3.0 Unicode-DFS-2016",
    "ofl-1.1": "OFL-1.1 OFL-1.1-RFN OFL-1.1-no-RFN", "unlicense": "Unlicense", "wtfpl": "WTFPL", "cc0": "CC0-1.0", "odbl": "ODbL-1.0",
    **{f"cc {t}".replace(" ", "-"): " ".join(f"CC-{t.upper().replace(' ', '-')}-{v}" for v in ("1.0", "2.0", "2.5", "3.0", "4.0")) for t in CC_TERMS},
}

#: label and a sentence part that only this licence's text or standard notice has, in words.
SENTENCES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("bsd-0-clause", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("boost-1.0", "obtaining a copy of the software and accompanying documentation covered by this license"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("apache-2", "www apache org licenses license 2 0"),
    ("apache-2", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("gpl", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-2", "gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-2", "gnu general public license as published by the free software foundation version 2"),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3 of the license"),
    ("gpl-3", "gnu general public license as published by the free software foundation version 3"),
    ("lgpl-2.1", "gnu lesser general public license as published by the free software foundation either version 2 1 of the license"),
    ("lgpl-3", "gnu lesser general public license as published by the free software foundation either version 3 of the license"),
    ("lgpl-3", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("agpl-3", "gnu affero general public license as published by the free software foundation either version 3 of the license"),
    ("agpl-3", "specifically designed to ensure cooperation with the community in the case of network server software"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2.0", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    ("epl-1.0", "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0"),
    ("cddl-1.0", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "you just do what the fuck you want to"),
    ("cc0", "has waived all copyright and related or neighboring rights to"),
    ("ofl-1.1", "the font software may be sold as part of a larger software package"),
    ("ofl-1.1", "this font software is licensed under the sil open font license version 1 1"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("openssl", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("php-3.01", "this product includes php software freely available from"),
    ("artistic-2.0", "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed preamble this license establishes the terms"),
    *[(f"cc {t}".replace(" ", "-"), f"creativecommons org licenses {t}") for t in CC_TERMS],
    ("cc0", "creativecommons org publicdomain zero"),
    ("mit", "opensource org licenses mit"),
    ("unlicense", "unlicense org"),
)

TERMS = "(?:the )?(?:terms (?:and conditions )?of (?:the )?)?"
#: rank, confidence, and what stands before a licence's name.
FORMS = (
    (1, 0.95, f"(?:licen[cs]ed|released|distributed|redistributed|available|provided|published|shared) under {TERMS}"),
    (2, 0.8, f"(?:under|subject to|governed by|covered by|according to) {TERMS}"),
    (3, 0.5, ""),
)
RANKS = range(4)

#: Stands before each identifier of an SPDX expression while rules are tried; no text has this code point.
TAGGED = "\uffff"
#: What stands before an identifier: the tag, or the identifier before it and an operator.
BEFORE_IDENTIFIER = r"((?:spdx-licen[cs]e-identifier:?|\G(?!^)[a-z0-9.:+-]+[\s()]+(?:or|and|with)(?![a-z0-9.:+-]))[\s()]*)(?=[a-z0-9])"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPANS = "array<struct<first:int,last:int>>"


def whole(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


def places(text: Column, pattern: Column) -> Column:
    """First and last word of each match of ``pattern`` in a text of words with one space around each."""

    def spaces(part: Column) -> Column:
        return F.char_length(part) - F.char_length(F.replace(part, F.lit(" "), F.lit("")))

    def located(found: Column, between: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            first = s["at"] + spaces(F.get(between, i)) - 1
            last = first + spaces(F.get(found, i))
            span = F.struct(first.alias("first"), last.alias("last"))
            return F.struct((last + 1).alias("at"), F.concat(s["spans"], F.array(span)).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step)["spans"]

    def nonempty(found: Column) -> Column:
        parts = let(F.split(text, pattern, -1), lambda between: located(found, between))
        return F.when(F.size(found) > 0, parts).otherwise(F.array().cast(SPANS))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), nonempty)


def rule_table() -> list[dict]:
    """All rules, each with its keyword, pattern, rank, label and confidence, and the words that a text needs at least."""
    table = []

    def add(label: str, keyword: str, pattern: str, rank: int, confidence: float, needs: str) -> None:
        table.append({"keyword": f" {keyword}", "pattern": whole(pattern), "rank": rank, "label": label, "confidence": confidence, "needs": needs})

    tags = {re.sub("[-.]", " ", i.lower()): label for label, ids in SPDX.items() for i in ids.split()}
    for words, label in tags.items():
        add(label, TAGGED + words, TAGGED + words, 0, 1.0, "spdx")
    for label, words in SENTENCES:
        add(label, words, words, 1, 0.9, words)
    for label, keyword, name in LICENSES:
        needs = "licen" if L in name.replace(f"(?: {L})?", "") else keyword
        for rank, confidence, before in FORMS:
            add(label, keyword, before + f"(?:{name})", rank, confidence, needs)
    return table


def may_match(lower: Column) -> Column:
    """False for lower-case texts in which no rule and no base phrase can match."""
    gate = F.lit(False)
    for needs in sorted({*(r["needs"] for r in rule_table()), *BASE_PHRASES}, key=lambda n: (len(n), n)):
        if "licen" in needs and needs != "licen":
            continue  # covered by the shorter word
        words = needs.split()
        found = F.contains(lower, F.lit(max(words, key=len)))
        gate |= found & lower.rlike(BETWEEN.join(words)) if len(words) > 1 else found
    return gate


def detections(text: Column, prefilter: bool = True) -> Column:
    """What the rules find in ``text``, without detections inside others of the same or a higher rank."""

    def tried(rule: Column) -> Column:
        def named(span: Column) -> Column:
            # Sorts by start, longer first, then by rank.
            return F.struct(span["first"].alias("first"), (-span["last"]).alias("end"), *[rule[c].alias(c) for c in ("rank", "label", "confidence")])

        return F.transform(places(text, rule["pattern"]), named)

    table = [{k: v for k, v in r.items() if k != "needs"} for r in rule_table()]
    rules = F.from_json(F.lit(json.dumps(table)), "array<struct<keyword:string,pattern:string,rank:int,label:string,confidence:double>>")
    # Rules share keywords: each is looked for once.
    keywords = F.split(F.lit(",".join(sorted({r["keyword"] for r in table}))), ",")
    present = F.filter(keywords, lambda k: F.contains(text, k))
    gated = let(present, lambda p: F.filter(rules, lambda r: F.array_contains(p, r["keyword"]))) if prefilter else rules
    found = F.sort_array(F.flatten(F.transform(gated, tried)))

    def step(s: Column, d: Column) -> Column:
        last = -d["end"]
        inside = F.greatest(*[F.when(d["rank"] >= r, s[f"reach{r}"]).otherwise(-1) for r in RANKS]) >= last
        reach = [F.greatest(s[f"reach{r}"], F.when(d["rank"] == r, last)).alias(f"reach{r}") for r in RANKS]
        kept = F.struct(d["first"].alias("first"), last.alias("last"), d["label"].alias("label"), d["confidence"].alias("confidence"))
        return F.struct(*reach, F.when(inside, s["kept"]).otherwise(F.concat(s["kept"], F.array(kept))).alias("kept"))

    none = F.array().cast("array<struct<first:int,last:int,label:string,confidence:double>>")
    return F.aggregate(found, F.struct(*[F.lit(-1).alias(f"reach{r}") for r in RANKS], none.alias("kept")), step)["kept"]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with its word count, places of the base phrases, all labels and ``detections``.

    ``score`` is the confidence of the surest detection, 0 without any.  Words count
    from 0.  A null text has no words, and texts of any length are searched whole.
    Texts are taken one by one, so repeated rows get equal results, and an empty table
    stays empty.  Existing columns with the names of the added ones are replaced.
    """
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(text, UPPER, LOWER)
    tagged = F.when(F.contains(lower, F.lit("spdx")), F.regexp_replace(lower, BEFORE_IDENTIFIER, "$1" + TAGGED)).otherwise(lower)
    flat = F.concat(F.lit(" "), F.trim(F.regexp_replace(tagged, BETWEEN, " ")), F.lit(" "))
    phrases = F.array(*[F.struct(F.lit(whole(p)).alias("pattern"), F.lit(label).alias("label")) for p, label in BASE_PHRASES.items()])

    def base(t: Column) -> Column:
        return F.flatten(F.transform(phrases, lambda p: F.transform(places(t, p["pattern"]), lambda s: F.struct(s["first"].alias("first"), p["label"].alias("label")))))

    out = (
        docs.drop(*added)
        .withColumn("n_words", F.regexp_count(text, F.lit(LETTERS)).cast("long"))
        .withColumn("_found", F.when(may_match(F.lower(text)), let(flat, lambda t: F.struct(base(F.replace(t, F.lit(TAGGED), F.lit(""))).alias("base"), detections(t).alias("all")))))
    )
    starts = F.transform("_found.base", lambda b: b["first"])
    base_labels = F.coalesce(F.transform("_found.base", lambda b: b["label"]), F.array().cast("array<string>"))
    own_labels = F.coalesce(F.transform("_found.all", lambda d: d["label"]), F.array().cast("array<string>"))
    out = out.withColumns({
        "n_base": F.coalesce(F.size(F.col("_found.base")), F.lit(0)).cast("long"),
        "first_word": F.array_min(starts).cast("long"),
        "last_word": F.array_max(starts).cast("long"),
        "base_labels": F.array_join(F.sort_array(F.array_distinct(base_labels)), ","),
        "labels": F.array_join(F.sort_array(F.array_union(base_labels, own_labels)), ","),
        "score": F.coalesce(F.array_max(F.transform("_found.all", lambda d: d["confidence"])), F.lit(0.0)),
        "detections": F.col("_found.all"),
    })
    return out.select(*[c for c in docs.columns if c not in added], *added)
