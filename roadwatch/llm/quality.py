"""Quality rules: plain text counts, and how far a document diverges from its language.

Every document gets a histogram over character classes and one over common
words. The references are the mean histograms of all long enough texts of
the same language, each different text counted once, together with a few
typical texts, which decide where there are hardly any others. A document whose Jensen-Shannon distance from either
reference is too large is no ordinary prose: strings of symbols, shouted
text, or menus and keyword lists without function words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.texts import let, total, whole_text, words_of
from roadwatch.sources.storage import stored

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Documents with fewer words are too short for a histogram to say much.
MIN_WORDS_TO_COMPARE = 80
#: The typical histograms below count as many texts in each reference.
TYPICAL_TEXTS = 20
MAX_CLASS_DISTANCE = 0.19
MAX_WORD_DISTANCE = 0.29

#: Character classes of the histogram; every other character falls in the last, unnamed class.
CHARACTER_CLASSES = [r"\p{Lu}+", r"\p{L}+", r"\p{Nd}+", r"[.,;:!?'\x22()-]+"]

#: Frequent function words by language code.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "with", "for", "on", "was"],
    "de": ["der", "die", "das", "und", "in", "den", "von", "zu", "mit", "ist", "nicht", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "pour"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por"],
}


#: Shares of the character classes in ordinary prose, and of the words of each frequency rank, the rest last.
TYPICAL_CLASSES = [0.03, 0.77, 0.005, 0.025, 0.17]
TYPICAL_WORDS = [0.06, 0.035, 0.027, 0.02, 0.018, 0.013, 0.012, 0.01, 0.008, 0.008, 0.007, 0.007, 0.775]
#: All languages without a list of common words share one reference, for character classes alone.
OTHER = ""


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the same text holds twice or more.

    Runs are compared by a 64-bit hash of their words' hashes.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = F.when(
        F.size(words) >= window,
        let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - window + 1), lambda i: F.xxhash64(F.slice(h, i, window)))),
    )

    def covered(runs: Column) -> Column:
        by_hash = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            by_hash, lambda s: F.filter(s, lambda r, k: (r["h"] == F.get(s, k + 1)["h"]) | (F.when(k > 0, r["h"] == F.get(s, k - 1)["h"])))
        )
        starts = F.sort_array(F.transform(twice, lambda r: r["i"]))
        gaps = let(starts, lambda s: F.transform(s, lambda at, k: F.least(F.lit(window), F.coalesce(F.get(s, k + 1) - at, F.lit(window))).cast("long")))
        return total(gaps)

    found = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)))
    return F.coalesce(found, F.lit(0)).cast("long")


def class_histogram(text: Column) -> Column:
    """How many characters fall in each character class, the rest last."""
    rest, counts = text, []
    for pattern in CHARACTER_CLASSES:
        left = F.regexp_replace(rest, pattern, "")
        counts.append(F.length(rest) - F.length(left))
        rest = left
    return F.array(*[c.cast("double") for c in [*counts, F.length(rest)]])


def common_word_histogram(text: Column, n_words: Column, common: dict[str, list[str]] = COMMON_WORDS) -> Column:
    """How often the words of each frequency rank occur in the text, and last all other words.

    A word counts under its best rank in any language, so that a text which
    mixes languages still looks like prose.
    """
    ranks: dict[str, int] = {}
    for words in common.values():
        for rank, word in enumerate(words):
            ranks[word] = min(rank, ranks.get(word, rank))
    pattern = r"(?<![\p{L}\p{N}])(?i:" + "|".join(sorted(ranks, key=len, reverse=True)) + r")(?![\p{L}\p{N}])"
    found = F.concat(F.lit(" "), F.lower(F.array_join(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), "  ")), F.lit(" "))

    def count(listed: Column, word: str) -> Column:
        return ((F.length(listed) - F.length(F.replace(listed, F.lit(f" {word} "), F.lit("")))) / (len(word) + 2)).cast("double")

    def by_rank(listed: Column) -> Column:
        return F.array(*[sum((count(listed, w) for w in ranks if ranks[w] == k), F.lit(0.0)) for k in sorted({*ranks.values()})])

    return let(let(found, by_rank), lambda c: F.array_append(c, F.greatest(F.lit(0.0), n_words - F.aggregate(c, F.lit(0.0), lambda a, x: a + x))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two histograms of the same length; null if one is empty."""

    def shares(h: Column) -> Column:
        return let(F.aggregate(h, F.lit(0.0), lambda a, x: a + x), lambda n: F.when(n > 0, F.transform(h, lambda x: x / n)))

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(shares(p), shares(q), lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def text_counts(text: Column, words: Column) -> dict[str, Column]:
    """The plain counts: word characters, symbols, repeated lines and repeated words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "word_chars": total(F.transform(words, lambda w: F.length(w).cast("long"))),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def measure(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each row as the struct ``row``, beside the counts and histograms of its text."""
    rows = docs.select(F.struct("*").alias("row"), whole_text(text).alias("whole"), F.col(lang).alias("lang"))
    rows = rows.withColumn("words", words_of(F.col("whole")))
    counted = rows.withColumns({"n_words": F.size("words").cast("long"), **text_counts(F.col("whole"), F.col("words"))}).drop("words")
    return counted.withColumns(
        {
            "language": let(F.lower(F.col("lang").cast("string")), lambda lang: F.when(lang.isin(*COMMON_WORDS), lang).otherwise(OTHER)),
            "text_hash": F.xxhash64("whole", F.crc32("whole")),
            "classes": class_histogram(F.col("whole")),
            "common": common_word_histogram(F.col("whole"), F.col("n_words")),
        }
    ).drop("whole", "lang")


def language_references(measured: DataFrame) -> DataFrame:
    """The mean histograms of each language with common words listed, and of all others together: a row for each.

    Every different text with enough words counts once, whatever its length
    and however many copies there are: a text that is repeated often must not
    decide what is normal. ``TYPICAL_TEXTS`` typical ones are always among them.
    """

    def sums_of(name: str, size: int) -> Column:
        whole = F.aggregate(F.col(name), F.lit(0.0), lambda a, x: a + x)
        return F.array(*[F.sum(F.get(F.col(name), F.lit(i)) / whole) for i in range(size)]).alias(name)

    def mean_of(name: str, typical: list[float]) -> Column:
        sums = [F.coalesce(F.get(F.col(name), F.lit(i)), F.lit(0.0)) + TYPICAL_TEXTS * share for i, share in enumerate(typical)]
        return F.array(*[total / (F.coalesce("n", F.lit(0)) + TYPICAL_TEXTS) for total in sums]).alias(f"{name}_reference")

    texts = measured.where(F.col("n_words") >= MIN_WORDS_TO_COMPARE).select("language", "text_hash", "classes", "common").distinct()
    sums = texts.groupBy("language").agg(F.count("*").alias("n"), sums_of("classes", len(TYPICAL_CLASSES)), sums_of("common", len(TYPICAL_WORDS)))
    every = measured.sparkSession.range(1).select(F.explode(F.lit([*COMMON_WORDS, OTHER])).alias("language"))
    return every.join(sums, "language", "left").select("language", mean_of("classes", TYPICAL_CLASSES), mean_of("common", TYPICAL_WORDS))


def judge(measured: DataFrame, references: DataFrame) -> DataFrame:
    """Adds the distances from the language, base_failed and kept.

    base_failed marks texts with too few words or too many repeated ones;
    they are never kept. Other documents are dropped only for a distance over
    its limit. Short documents have null distances and are kept; documents
    whose language is null or has no common words listed have no distance of
    words.
    """
    compared = measured.join(F.broadcast(references), "language", "left")
    long_enough = F.col("n_words") >= MIN_WORDS_TO_COMPARE
    listed = F.col("language") != OTHER
    compared = compared.withColumns(
        {
            "class_distance": F.when(long_enough, jensen_shannon(F.col("classes"), F.col("classes_reference"))),
            "word_distance": F.when(long_enough & listed, jensen_shannon(F.col("common"), F.col("common_reference"))),
            "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        }
    )
    ordinary = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return compared.withColumn("kept", ~F.col("base_failed") & ordinary).drop("classes", "common", "classes_reference", "common_reference")


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that pass every quality rule, with the columns of ``docs``.

    A null text counts as empty and fails. Repeated rows are judged alike.
    """
    measured = stored(measure(docs, text, lang), "quality")
    return judge(measured, language_references(measured)).where("kept").select("row.*")
