"""Quality rules for documents, in built-in SQL functions only.

Base rules look at length and repetition. Documents that pass them are compared
with their language: the mix of character classes and the use of the language's
most common words, each as a histogram, must lie within a Jensen-Shannon distance
of the language's reference. Short texts give unreliable histograms, so each
comparison needs a minimum length and passes below it.

The language is the one whose common words the text uses most, whatever the table
says; a text without any is only held to the character classes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
WINDOW = 5

# Common words and their share of all uses of the list, in written text of the language.
COMMON_WORDS = {
    "en": {"the": 0.26, "of": 0.15, "and": 0.12, "to": 0.11, "in": 0.09, "a": 0.09, "is": 0.05, "that": 0.05,
           "for": 0.04, "with": 0.04},
    "fr": {"de": 0.28, "la": 0.16, "le": 0.12, "et": 0.11, "les": 0.10, "des": 0.08, "en": 0.06, "un": 0.05,
           "du": 0.04},
    "de": {"der": 0.22, "die": 0.20, "und": 0.17, "in": 0.11, "den": 0.08, "von": 0.07, "zu": 0.06, "das": 0.05,
           "mit": 0.04},
    "es": {"de": 0.26, "la": 0.17, "que": 0.13, "el": 0.11, "en": 0.10, "y": 0.10, "los": 0.07, "se": 0.06},
}
# Patterns of the character classes, and their share of the characters of written text. Digits aren't compared:
# a short text with a phone number or a key is no worse for it.
DIGITS = "[0-9]+"
CHARACTER_CLASSES = {
    r"[a-z[^\x00-\x7F]]+": 0.81, r"[\x20\x09-\x0D]+": 0.15, "[A-Z]+": 0.02, "[.,;:!?'\"()-]+": 0.02, DIGITS: 0.0,
}


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_chars_for_classes: int = 200
    max_class_distance: float = 0.17
    min_common_words: int = 30
    max_word_distance: float = 0.45


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def words_of(text: Column) -> Column:
    """Words between white space; splitting at a single character is much faster than at a pattern."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur twice or more in the text, the first time included."""

    def covered(starts: Column) -> Column:
        following = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.element_at(starts, -1) + WINDOW))
        return F.aggregate(
            F.zip_with(starts, following, lambda a, b: F.least(b - a, F.lit(WINDOW))), F.lit(0), lambda a, b: a + b
        )

    def repeated_starts(windows: Column) -> Column:
        at = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return let(F.sort_array(at), lambda rows: F.sort_array(F.transform(
            F.filter(rows, lambda r, i: (r["h"] == F.get(rows, i - 1)["h"]) | (r["h"] == F.get(rows, i + 1)["h"])),
            lambda r: r["i"],
        )))

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(repeated_starts(windows), covered)
        )

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(hashed, count)).cast("long")


def divergence(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between counts and a reference distribution."""
    whole = sum(reference)
    expected = F.array(*[F.lit(r / whole) for r in reference])

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def distance(shares: Column) -> Column:
        return F.sqrt(F.greatest(total(F.zip_with(shares, expected, lambda p, q: part(p, q) + part(q, p))) / 2, F.lit(0.0)))

    shares = let(F.greatest(total(counts), F.lit(1.0)), lambda n: F.transform(counts, lambda c: c / n))
    return let(shares, distance)


def class_distance(lengths: Column) -> Column:
    """Distance of the text's character classes from those of written text.

    ``lengths`` holds what is left of the text after each class was taken out,
    the whole length first.
    """
    counts = F.zip_with(lengths, F.slice(lengths, 2, len(CHARACTER_CLASSES)), lambda a, b: a - F.coalesce(b, F.lit(0)))
    compared = F.filter(counts, lambda c, i: i != list(CHARACTER_CLASSES).index(DIGITS))
    shares = [share for pattern, share in CHARACTER_CLASSES.items() if pattern != DIGITS]
    return divergence(F.transform(compared, lambda c: c.cast("double")), [*shares, 0.0])


def word_distance(common: Column, rules: QualityRules) -> Column:
    """Distance of the text's common words from those of the language it uses most."""

    def uses(words: list[str]) -> Column:
        return F.size(F.filter(common, lambda w: w.isin(*words))).cast("double")

    def distance(language: str) -> Column:
        counts = [uses([word]) for word in COMMON_WORDS[language]]
        return let(F.array(*counts), lambda c: divergence(c, list(COMMON_WORDS[language].values())))

    def nearest(found: Column) -> Column:
        out = F.lit(None).cast("double")
        for i, language in enumerate(COMMON_WORDS):
            out = F.when((found[i] == F.array_max(found)) & (found[i] >= rules.min_common_words), distance(language)
                         ).otherwise(out)
        return out

    return let(F.array(*[uses(list(words)) for words in COMMON_WORDS.values()]), nearest)


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the rules' measures and the verdict ``kept`` to every document.

    A null or empty text has no words, so it fails the base rules. Distances are
    null for texts below the minimum lengths, and null distances pass. Columns
    that already have one of the added names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    every_word = sorted({form for words in COMMON_WORDS.values() for w in words for form in (w, w.title(), w.upper())})
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(NOT_WHITE_SPACE))
    # Classes go one after the other, the commonest first, so that little text is read twice.
    split = docs.withColumn("__words", words_of(body)).withColumn("__body", body)
    split = split.withColumn("__left_0", F.col("__body"))
    for i, pattern in enumerate(CHARACTER_CLASSES):
        split = split.withColumn(f"__left_{i + 1}", F.regexp_replace(f"__left_{i}", pattern, ""))
    left = [F.col(f"__left_{i}") for i in range(len(CHARACTER_CLASSES) + 1)]
    measured = split.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": (F.length(left[-1]) - F.length(F.regexp_replace(left[-1], "[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("__words")),
        "class_distance": F.when(F.length("__body") >= rules.min_chars_for_classes, class_distance(F.array(*map(F.length, left)))),
        "word_distance": let(
            F.transform(F.filter("__words", lambda w: w.isin(*every_word)), lambda w: F.lower(w)),
            lambda common: word_distance(common, rules),
        ),
    }).drop("__words", "__body", *[f"__left_{i}" for i in range(len(left))])
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    unlike = (F.coalesce("class_distance", F.lit(0.0)) > rules.max_class_distance) | (
        F.coalesce("word_distance", F.lit(0.0)) > rules.max_word_distance
    )
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~unlike)
