import re
from collections import Counter

from pyspark.sql import functions as F

from framewise.llm.quality_rules import distance, judge, measure, repeated_trigram_words, split_words
from tests.llm.conftest import ODD_TEXTS


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, covered = Counter(grams), set()
    for i, g in enumerate(grams):
        if seen[g] > 1:
            covered.update(range(i, i + 3))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_follow_their_definitions(spark, documents, prose):
    texts = [" ".join(prose(n, v)) for n, v in ((400, 6), (300, 40), (60, 5000), (2, 3), (3, 1), (900, 15))]
    texts += ["line one\nline one\n \n\nline two\nline one\n", "a b c a b c a", "x " * 500, "# a | <b> " * 30] + ODD_TEXTS
    got = {r.doc_id: r for r in judge(measure(documents(texts).withColumn("kept", F.lit(1)))).collect()}
    for i, text in enumerate(texts, 1):
        r, expected = got[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_windows_with_nearly_equal_hashes_are_told_apart(spark):
    # The hashes of "x y 13413527" and "x y 9865567" differ in their last 18 bits only.
    words = [f"w{i}" for i in range(1 << 17)] + "x y 13413527 x y 9865567 a b c a b c".split()
    table = spark.createDataFrame([(" ".join(words),)], "text string")
    assert table.select(repeated_trigram_words(split_words(table.text))).first()[0] == 6


def test_text_unlike_its_language_is_rejected(spark, documents, prose):
    good = [" ".join(f"the {w} of" if k % 3 else w.upper() for k, w in enumerate(prose(100))) + "." for _ in range(60)]
    bad = [" ".join(w + "$%&#" for w in prose(100)), " ".join(prose(100)).upper().replace("W", "WORD!! ")]
    docs = documents(good + bad).withColumn("lang", F.lit("en"))
    kept = {r.doc_id: r.kept for r in judge(measure(docs)).collect()}
    assert [i for i, k in kept.items() if not k] == [61, 62]
    assert judge(measure(documents([]))).count() == 0


def test_copies_and_an_odd_source_do_not_move_what_is_usual(spark, documents, prose):
    # Made-up pages: a third of the rows copies one page in capitals, a few of another source are all numbers.
    good = [" ".join(["the", "of", *prose(100)]).replace("w", "word ") + "." for _ in range(60)]
    capitals = [" ".join(prose(100)).upper().replace("W", "SHOUTED")] * 40
    numbers = [" ".join(w[1:] * 3 for w in prose(100)) for _ in range(20)]
    docs = documents(good + capitals + numbers).withColumn("lang", F.lit("en"))
    kept = {r.doc_id for r in judge(measure(docs)).where("kept").collect()}
    assert kept == set(range(1, 61))


def test_distance_of_histograms(spark):
    table = spark.createDataFrame([([1.0, 0.0], [0.0, 1.0]), ([0.5, 0.5], [0.5, 0.5])], "p array<double>, q array<double>")
    assert [r[0] for r in table.select(distance(table.p, table.q)).collect()] == [1.0, 0.0]
