"""Language identification in two steps: the family, then the language within it.

A text is the mean of hashed byte pairs and triples of its lower-cased
letters. Linear classifiers with squared hinge loss pick the family first, one
against one, and then separate the languages of that family the same way, so
close relatives are told apart by classifiers that saw nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Families by two-letter language code. A code that is not here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa sa si ur",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt ti",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"
_SIZE = 4096  # hashed features


def _features(text: str) -> np.ndarray:
    """Feature numbers of all byte pairs and triples of the text's words, each word between blanks."""
    letters = "".join([c if c.isalpha() else " " for c in text]) if not text.isascii() else text
    b = np.frombuffer(f" {' '.join(letters.lower().split())} ".encode(), np.uint8).astype(np.uint32)
    if text.isascii():
        b[(b < 97) | (b > 122)] = 32
    pairs = b[:-1] * np.uint32(257) + b[1:]
    return np.concatenate([pairs * np.uint32(2654435761) >> np.uint32(20), (pairs[:-1] * np.uint32(263) + b[2:] + np.uint32(7)) * np.uint32(2246822519) >> np.uint32(20)])


@dataclass(frozen=True)
class LanguageModel:
    """`weights` has a column for each pair of families and for each pair of languages of one family."""

    languages: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is, from 0 to 1; `und` with 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = np.bincount(_features(text), minlength=_SIZE)
        margins = dict(zip(self.pairs, (counts / np.sqrt((counts.astype(float) ** 2).sum())) @ self.weights + self.bias))
        family, sure = _vote(sorted({family_of(x) for x in self.languages}), margins)
        language, surer = _vote([x for x in self.languages if family_of(x) == family], margins)
        return language, min(sure, surer)


def family_of(language: str) -> str:
    return "family:" + _FAMILY.get(language.lower().split("-")[0], language)


def _vote(names: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
    """The name that wins most duels, and the chance of its narrowest one."""
    wins = {n: [] for n in names}
    for a, b in combinations(names, 2):
        chance = 1 / (1 + np.exp(-4 * np.clip(margins[a, b], -50, 50)))
        wins[a].append(chance)
        wins[b].append(1 - chance)
    best = max(names, key=lambda n: (sum(c > 0.5 for c in wins[n]), sum(wins[n])))
    return best, float(min(wins[best], default=1.0))


def _separate(x: np.ndarray, y: np.ndarray, steps: int = 80, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss) by accelerated gradient steps; y is 1 or -1, classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    rate = 1 / (2 * 2 + penalty)  # rows have length one, and the constant adds one
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * slack))
        w, ahead = new, new + t / (t + 3) * (new - w)
    return w[:-1], float(w[-1])


def _pieces(text: str) -> list[str]:
    """The text and short cuts of it, so that short texts are learned as well."""
    words = text.split()
    return [text, *(" ".join(words[i : i + n]) for i, n in ((0, 1), (1, 2), (3, 4), (7, 10)) if len(words) > i)]


def train(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = 800, seed: int = 7) -> LanguageModel:
    """Fits the classifiers on about `sample` labelled rows in all (twice as many at most), spread over the languages.

    The sample is drawn by a hash of the text, so it is the same on every run.
    Rows without text or language teach nothing. Without labelled rows the
    model knows no language and finds every text unknown.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    # one row for each language; copies count once, as they are taken once
    rows = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()
    if not rows:
        return LanguageModel((), (), np.zeros((_SIZE, 0)), np.zeros(0))
    each = max(1, sample // len(rows))
    chance = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000))
    keep = F.lit(0)
    for r in rows:
        keep = F.when(F.col("lang") == r["lang"], F.lit(max(1, round(1_000_000 * each / max(1, r["texts"]))))).otherwise(keep)
    # copies of one text share its hash: they are taken once
    taught = labelled.where(chance < keep).dropDuplicates(["lang", "text"]).limit(2 * sample).collect()
    names, x = [], []
    for r in taught:
        for piece in _pieces(r["text"]):
            if any(map(str.isalpha, piece)):
                counts = np.bincount(_features(piece), minlength=_SIZE).astype(np.float32)
                names.append(r["lang"])
                x.append(counts / np.sqrt((counts**2).sum()))
    if not x:
        return LanguageModel((), (), np.zeros((_SIZE, 0)), np.zeros(0))
    x, names = np.array(x), np.array(names)
    families = np.array([family_of(n) for n in names])
    languages = tuple(sorted(set(names.tolist())))
    duels = [(p, families) for p in combinations(sorted(set(families.tolist())), 2)]
    duels += [(p, names) for p in combinations(languages, 2) if family_of(p[0]) == family_of(p[1])]
    fits = [_separate(x[m], np.where(of[m] == a, 1, -1).astype(np.float32)) for (a, b), of in duels for m in [(of == a) | (of == b)]]
    weights = np.array([w for w, _ in fits], np.float32).reshape(len(fits), _SIZE).T
    return LanguageModel(languages, tuple(p for p, _ in duels), weights, np.array([b for _, b in fits], np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`docs` with lang_pred and score (0 to 1) from each whole text; columns of these names are replaced.

    A null text and one without any letter are `und` with score 0. Only the
    text is looked at, and nothing is shuffled.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "score"])

    found = F.pandas_udf(predict, "lang_pred string, score double")(F.col(text))
    return docs.withColumn("_found", found).withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
