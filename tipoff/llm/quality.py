"""Quality rules by distribution divergence, in SQL functions alone.

A document's histograms of character classes and of common words are compared
with references for each language by the Jensen-Shannon distance (0 to 1). The
nearest language counts, so a wrong or missing language label does no harm.
Texts of lists, symbols or shouting lie far from every reference. Short texts
have unsteady histograms, so each comparison asks for a least length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import SEPARATORS, let

#: Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for der die und den von zu das mit le la les et des en un que pour el los las una por se con"
).split()
SYMBOLS = "#*$%&|<>"
CAPITALS = "".join(c for c in map(chr, range(65, 0x180)) if c.isupper())
SMALL = "".join(c for c in map(chr, range(48, 0x180)) if c.islower() or c.isdigit())
SENTENCE_MARKS = ".,;:?'\"()-"
ODD_MARKS = SYMBOLS + "!=^~`\\/{}[]_"
WINDOW = 8


@dataclass(frozen=True)
class References:
    """For each language a histogram of character classes and one of common words."""

    classes: list[list[float]]
    words: list[list[float]]


def split_words(text: Column) -> Column:
    """Words between separators. Most texts have only blanks and newlines, which need no pattern."""
    words = F.when(text.rlike(r"[\t\x0b\f\r]"), F.split(text, f"[{SEPARATORS}]+")).otherwise(F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "))
    return F.array_remove(words, "")


def repeated_words(words: Column) -> Column:
    """How many words lie in 8-word windows that the text holds twice or more."""

    def covered(starts: Column) -> Column:
        reach = lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1), p + WINDOW) - p)
        return F.aggregate(F.transform(starts, reach), F.lit(0), lambda a, b: a + b)

    def repeats(windows: Column) -> Column:
        same = lambda x, y: F.coalesce(x["window"] == y["window"], F.lit(False))
        twice = lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)))
        found = let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("window"), i.alias("at")))), twice)
        return let(F.sort_array(F.transform(found, lambda x: x["at"])), covered)

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    # most texts repeat no window and need no sorting
    some = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeats(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, some).otherwise(0)


def marks_only(text: Column) -> Column:
    """The text without small Latin letters and digits: a fifth of it, from which all classes are counted."""
    return F.translate(text, SMALL, "")


def _count(marks: Column, which: str) -> Column:
    return F.length(marks) - F.length(F.translate(marks, which, ""))


def class_shares(length: Column, marks: Column) -> Column:
    """Shares of white space, Latin capitals, sentence marks, symbols, and all else, from `marks_only` of a text."""
    counts = F.array(*[_count(marks, which) for which in (SEPARATORS, CAPITALS, SENTENCE_MARKS, ODD_MARKS)])
    return let(counts, lambda c: F.transform(F.array(*[c[i] for i in range(4)], length - c[0] - c[1] - c[2] - c[3]), lambda x: x / F.greatest(length, F.lit(1))))


def word_shares(words: Column) -> Column:
    """Shares of each common word and of all other words."""
    n = F.greatest(F.size(words), F.lit(1))
    count = lambda found: F.array(*[F.size(found) - F.size(F.array_remove(found, w)) for w in COMMON_WORDS], F.size(words) - F.size(found))
    return F.transform(let(F.filter(words, lambda w: w.isin(COMMON_WORDS)), count), lambda x: x / n)


def divergence(shares: Column, references: list[list[float]]) -> Column:
    """The Jensen-Shannon distance to the nearest reference."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    term = lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2)
    total = lambda r: F.aggregate(F.zip_with(shares, r, term), F.lit(0.0), lambda a, b: a + b)
    table = F.array(*[F.array(*map(F.lit, r)) for r in references])
    return F.sqrt(F.greatest(F.array_min(F.transform(table, total)) / 2, F.lit(0.0)))


def learn_references(docs: DataFrame, text: str = "text", lang: str = "lang", least_share: float = 0.001) -> References:
    """Histograms of each language: medians for classes, which junk doesn't move, means for words.

    Every document with a language and a text counts. Languages with less than
    `least_share` of them are left out, so there are at most 1/least_share references.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.where(F.col(lang).isNotNull() & (F.trim(text) != "")).select(
        F.col(lang).alias("lang"),
        let(marks_only(whole), lambda m: class_shares(F.length(whole), m)).alias("classes"),
        let(split_words(whole), word_shares).alias("words"),
    )
    sums = rows.groupBy("lang").agg(
        F.count("*").alias("n"),
        F.array(*[F.percentile_approx(F.col("classes")[i], 0.5, 1000) for i in range(5)]).alias("classes"),
        F.array(*[F.avg(F.col("words")[i]) for i in range(len(COMMON_WORDS) + 1)]).alias("words"),
    )
    found = sums.orderBy(F.desc("n"), "lang").limit(round(1 / least_share)).collect()
    enough = [r for r in found if r["n"] >= least_share * sum(x["n"] for x in found)]
    scaled = lambda v: [float(x) / max(sum(v), 1e-9) for x in v]
    return References([scaled(r["classes"]) for r in enough], [scaled(r["words"]) for r in enough])


def judge_quality(
    docs: DataFrame, references: References, text: str = "text",
    most_class_divergence: float = 0.18, most_word_divergence: float = 0.35, least_chars: int = 100, least_words: int = 50,
) -> DataFrame:
    """`docs` with counts, both divergences and the verdict `kept`; columns of these names are replaced.

    base_failed: fewer than 20 words, or over 30 of 100 words in repeated
    windows. Otherwise a document is kept unless a histogram lies further from
    every reference than allowed; a text shorter than `least_chars` or
    `least_words` isn't held to that comparison. A null or empty text has no
    words and fails. Without references only the base rules decide.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SEPARATORS}]"))
    of_marks = lambda m: F.struct(
        (F.length(whole) - _count(m, SEPARATORS)).cast("long").alias("word_chars"),
        _count(m, SYMBOLS).cast("long").alias("n_symbols"),
        (let(class_shares(F.length(whole), m), lambda s: divergence(s, references.classes)) if references.classes else F.lit(0.0)).alias("class_divergence"),
    )
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        (let(word_shares(w), lambda s: divergence(s, references.words)) if references.words else F.lit(0.0)).alias("word_divergence"),
    )
    judged = docs.withColumns({"_w": let(split_words(whole), of_words), "_m": let(marks_only(whole), of_marks)}).withColumns({
        "n_words": F.col("_w.n_words"),
        "word_chars": F.col("_m.word_chars"),
        "n_symbols": F.col("_m.n_symbols"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_w.n_repeat_words"),
        "class_divergence": F.col("_m.class_divergence"),
        "word_divergence": F.col("_w.word_divergence"),
    })
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    far = (F.length(whole) >= least_chars) & (F.col("class_divergence") > most_class_divergence)
    far = far | (F.col("n_words") >= least_words) & (F.col("word_divergence") > most_word_divergence)
    return judged.withColumns({"base_failed": failed, "kept": ~failed & ~far}).drop("_w", "_m")
