"""Quality rules: repetition limits, then divergence from the look of a language.

A document's characters by class and its commonest words form two histograms.
Each is compared with the usual histogram of its language by the Jensen-Shannon
distance: prose lies close, markup, shouting, tables and word salad lie far.
What is usual is told by most of the language's different texts, so neither
copies nor one odd source move it.  Texts too short for a stable histogram pass
that test.
Everything is worked out per row by built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.sources.tables import staged

# Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to a in is that it for was on with as be at by an "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine "
    "de la le et les du en un une que est pour qui dans par "
    "el los se las por con no su al lo"
).split()

#: A text is far from its language if its characters are, or if both histograms are somewhat off.
FAR_CHARACTERS = 0.24
OFF_CHARACTERS = 0.145
OFF_WORDS = 0.27
MIN_CHARACTERS = 200
#: Tables with one row per language are sent to every task up to so many rows.
FEW_LANGUAGES = 10_000
MIN_WORDS = 50


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, also inside lambda functions."""
    return F.transform(F.array(value), use)[0]


def repeated_trigram_words(words: Column) -> Column:
    """Number of words in 3-word windows that occur at least twice in ``words``.

    Windows are compared by hashes of 64 bits.
    """

    zero = F.lit(0).cast("long")

    def covered(hashes: Column) -> Column:
        # Equal windows sort together, each with its place.
        places = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at")))
        found = let(F.sort_array(places), repeated)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), zero).otherwise(let(found, words_in))

    def repeated(places: Column) -> Column:
        """Places of the windows whose neighbour in sorted order has the same hash."""

        def paired(x: Column, i: Column) -> Column:
            return x["hash"].eqNullSafe(F.get(places, i + 1)["hash"]) | x["hash"].eqNullSafe(F.get(places, i - 1)["hash"])

        return F.sort_array(F.transform(F.filter(places, paired), lambda x: x["at"]))

    def words_in(starts: Column) -> Column:
        state = F.struct(zero.alias("n"), F.lit(-3).cast("long").alias("last"))
        add = lambda s, i: F.struct((s["n"] + F.least(F.lit(3).cast("long"), i - s["last"])).alias("n"), i.alias("last"))
        return F.aggregate(starts, state, add)["n"]

    def trigrams(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return let(words, lambda w: F.when(F.size(w) < 3, zero).otherwise(let(trigrams(w), covered)))


def removed_chars(text: Column, pattern: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def shares(counts: Column, total: Column) -> Column:
    """Histogram of an array of counts and the remainder up to ``total``, as shares of ``total``."""

    def with_rest(c: Column) -> Column:
        return F.concat(c, F.array(total - F.aggregate(c, F.lit(0).cast("long"), lambda s, x: s + x)))

    return F.transform(let(counts.cast("array<bigint>"), with_rest), lambda c: c / F.greatest(total, F.lit(1)))


def split_words(text: Column) -> Column:
    """Words of a text as an array; a null text has none."""
    spaced = F.coalesce(text, F.lit(""))
    for gap in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def common_word_counts(words: Column) -> Column:
    """How often each of COMMON_WORDS occurs in ``words``."""
    found = F.filter(words, lambda w: w.isin(COMMON_WORDS))
    return let(found, lambda f: F.array(*[F.size(f) - F.size(F.array_remove(f, w)) for w in COMMON_WORDS]))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1."""

    def part(a: Column, b: Column) -> Column:
        middle = (a + b) / 2
        return F.when(a > 0, a * F.log2(a / middle)).otherwise(0.0) + F.when(b > 0, b * F.log2(b / middle)).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, part), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with the counts that the rules use and the text's two histograms.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, characters and
    common, in place of columns with these names.  A null text has no words.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "common"]
    text, words = F.coalesce("text", F.lit("")), F.col("_words")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # What is left without lower-case letters and gaps is short.
    rest = F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "")
    out = (
        docs.drop(*added)
        .withColumns({"_words": split_words(F.col("text")), "_rest": rest})
        .withColumns({"n_words": F.size(words).cast("long"), "word_chars": F.char_length(F.array_join(words, "")).cast("long")})
    )
    upper, digits, stops = (removed_chars(F.col("_rest"), p) for p in (r"\p{Lu}+", r"\p{Nd}+", r"[.,;:!?'\"()-]+"))
    lower, gaps = F.col("word_chars") - F.char_length("_rest"), F.greatest(F.col("n_words") - 1, F.lit(0))
    return out.withColumns({
        "n_symbols": removed_chars(F.col("_rest"), "[#*$%&|<>]+").cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_trigram_words(words),
        "characters": shares(F.array(lower, gaps, upper, digits, stops), F.col("word_chars") + gaps),
        "common": shares(common_word_counts(words), F.col("n_words")),
    }).drop("_words", "_rest")


def by_language(table: DataFrame, name: str) -> DataFrame:
    """``table``, one short row per language, written and ready to be joined to texts.

    A join dealt by language would put all texts of one into one task.
    """
    table = staged(table, name)
    return F.broadcast(table) if table.count() <= FEW_LANGUAGES else table


def usual_histograms(rows: DataFrame) -> DataFrame:
    """(_language, _usual_characters, _usual_common): mean histograms of the texts near their language's median.

    Texts with equal histograms count once, and texts far from the median not at
    all: up to nearly half of a language's different texts can be odd.  Medians are
    taken of shares in thousandths, which bounds what a language needs in memory.
    """
    bins = {"characters": 6, "common": len(COMMON_WORDS) + 1}
    looks = rows.select("_language", *bins).distinct()
    middle = F.array(*[F.percentile(F.round(F.col("characters")[i], 3), 0.5) for i in range(bins["characters"])])
    medians = by_language(looks.groupBy("_language").agg(middle.alias("_median")), "median-histograms")
    near = looks.join(medians, "_language").where(distance(F.col("characters"), F.col("_median")) <= FAR_CHARACTERS)
    means = [F.array(*[F.avg(F.col(c)[i]) for i in range(n)]).alias(f"_usual_{c}") for c, n in bins.items()]
    return near.groupBy("_language").agg(*means)


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` (from ``measure``, with lang) with base_failed, the two distances, and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with over half their
    words in repeated 3-word windows.  ``kept`` is false for those and for texts
    far from the usual histograms of their language.  A null language is a
    language of its own.  Rows are judged one by one, so repeated rows get equal
    verdicts.  The measured table is written once, as two steps read it.
    """
    added = ["base_failed", "character_distance", "word_distance", "kept"]
    rows = staged(measured.drop(*added), "measured").withColumn("_language", F.coalesce("lang", F.lit("")))
    long_enough = (F.col("n_words") >= MIN_WORDS) & (F.col("word_chars") >= MIN_CHARACTERS)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = by_language(usual_histograms(rows.where(long_enough & ~base_failed)), "usual-histograms")
    characters, common = F.col("character_distance"), F.col("word_distance")
    far = (characters > FAR_CHARACTERS) | ((characters > OFF_CHARACTERS) & (common > OFF_WORDS))
    return (
        rows.join(usual, "_language", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("character_distance", distance(F.col("characters"), F.col("_usual_characters")))
        .withColumn("word_distance", distance(F.col("common"), F.col("_usual_common")))
        .withColumn("kept", ~F.col("base_failed") & ~(long_enough & F.coalesce(far, F.lit(False))))
        .drop("_language", "_usual_characters", "_usual_common", "characters", "common")
    )
