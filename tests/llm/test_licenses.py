import re

from pyspark.sql import functions as F

from framewise.llm.licenses import BASE_PHRASES, SENTENCES, SPDX, detections, scan_licenses
from tests.llm.conftest import ODD_TEXTS

TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "under the MIT license under the mit-license\nUnder The MIT License",
    "Some words first. CC BY-NC 4.0 cc by nc and CC BY-NC-SA 4.0",
    "SPDX-License-Identifier: MIT license; released under the terms of the GNU General Public License v3 or later",
    "mit dem Apache spielen; xcc by nc; under the mit licenses; apache license version 20",
    "The Mozilla Public License 2.0 is mentioned. " * 300,
    "apache license version 2" + "\x00é",
]


def test_base_phrases_equal_a_word_by_word_search(spark, documents):
    texts = TEXTS + ODD_TEXTS
    docs = documents(texts).withColumn("labels", F.lit("clash"))
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts, 1):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        found = [(k, label) for p, label in BASE_PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(found)), text
        assert (row.first_word, row.last_word) == (min(found)[0] if found else None, max(found)[0] if found else None)
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


def test_rules_rank_and_suppress_overlapping_detections(spark, documents):
    got = {r.doc_id: r for r in scan_licenses(documents(TEXTS)).collect()}
    assert [(d.first, d["last"], d.label) for d in got[1].detections] == [(0, 7, "apache-2")]
    assert got[3].labels == "cc-by-nc,cc-by-nc-sa"
    assert (got[4].labels, got[4].score) == ("gpl-3,mit", 1.0)
    assert (got[5].labels, got[5].score) == ("", 0.0)
    assert len(got[6].detections) == 300 and got[6].labels == "mpl-2.0"
    assert scan_licenses(documents([])).count() == 0


#: Names in spellings that rules accept, with their labels.
SPELLINGS = {
    "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
    "Creative Commons Attribution-Non-Commercial": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
    "CC BY-SA 3.0": "cc-by-sa",
    "0BSD": "bsd-0-clause",
    "ASL 2.0": "apache-2",
    "PSF license": "psf",
    "Released under MIT-0": "mit-0",
    "FreeBSD license": "bsd-2-clause",
    "GPLv3": "gpl-3",
}


def test_prefilters_lose_no_match(spark, documents):
    texts = list(SPELLINGS) + [words for _, words in SENTENCES]
    docs = documents(texts)
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert [got[i].labels for i in range(1, len(SPELLINGS) + 1)] == list(SPELLINGS.values())
    flat = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " ")), F.lit(" "))
    for r in docs.select("doc_id", detections(flat, prefilter=False).alias("all")).collect():
        assert got[r.doc_id].detections == r["all"], texts[r.doc_id - 1]
    for i, (label, words) in enumerate(SENTENCES, len(SPELLINGS) + 1):
        assert label in got[i].labels.split(","), words


def test_spdx_tags(spark, documents):
    tags = [(label, i) for label, ids in SPDX.items() for i in ids.split()]
    texts = [f"# SPDX-License-Identifier: {i}\nimport os" for _, i in tags] + ["// SPDX-License-Identifier: (MPL-2.0 OR ISC)"]
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(documents(texts)).collect()}
    wrong = [(i, got[n]) for n, (label, i) in enumerate(tags, 1) if label not in got[n][0].split(",") or got[n][1] != 1.0]
    assert wrong == []
    assert got[len(texts)] == ("isc,mpl-2.0", 1.0)


def test_spdx_expressions_of_any_length(spark, documents):
    expressions = {
        "MIT OR ISC OR Zlib OR X11 OR BSL-1.0": "boost-1.0,isc,mit,x11,zlib",
        "LicenseRef-Own OR ISC": "isc",
        "GPL-2.0-only WITH Classpath-exception-2.0 OR ISC": "gpl-2,isc",
        "(MIT AND (ISC OR Zlib)) AND Apache-2.0\nor gpl": "apache-2,isc,mit,zlib",
        "MIT or so, and ISC as well": "mit",
    }
    got = scan_licenses(documents([f"SPDX-License-Identifier: {e}" for e in expressions])).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate(expressions.values(), 1))
