import random
import re
from collections import Counter, defaultdict

import pytest

from framewise.llm.collocations import collocations
from tests.llm.conftest import ODD_TEXTS


def plain_collocations(rows, max_words, least, top, longer_percent):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, max_words + 1):
                counts[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in chosen.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        ranked = []
        for p, a in chosen.items():
            if 100 * inside[p] >= longer_percent * a:
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def made_up_texts(rng):
    """Sentences of few words with all stops and gaps, and many copies of some texts."""
    vocabulary = ["New", "york", "City", "is", "a", "big", "é", "ΣΑΣ", "don't", "x-y", "of", "the", "\x1c"]
    text = lambda: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", ";", "\x0b"]) for _ in range(rng.randrange(120)))
    texts = [text() for _ in range(120)]
    return texts + [texts[0]] * 40 + ["new york city"] * 30 + ODD_TEXTS


@pytest.mark.parametrize(("max_words", "top"), [(3, 2000), (2, 5), (4, 17)])
def test_phrases_equal_a_plain_count(spark, documents, max_words, top):
    texts = made_up_texts(random.Random(max_words))
    docs = documents(texts).withColumnRenamed("source", "phrase").withColumnRenamed("n_chars", "n")
    got = collocations(docs, max_words=max_words, least=5, top=top).collect()
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], max_words, 5, top, 50)
    assert sorted(map(tuple, got)) == expected
    assert len({lang for lang, *_ in expected}) == 3


def test_empty_table_and_wordless_texts(spark, documents):
    assert collocations(documents([])).count() == 0
    assert collocations(documents([None, "", " .\n"])).count() == 0
