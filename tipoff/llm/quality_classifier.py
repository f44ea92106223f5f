"""Document quality by logistic regression on hashed word n-grams.

The weights are trained one document at a time with follow-the-regularised-
leader updates: each weight has its own learning rate, and weights that never
earn their place stay zero. A score is the sparse dot product of the weights
with the shares of the document's words and word pairs; one more feature is
the share of pairs that repeat, since loops of any words are poor text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fingerprints import slices, split_words

_BITS = 18  # of a feature's number
_SCALE = 20.0  # keeps the shares of words in longer texts from vanishing beside the constant


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every word and word pair. A pair that its text held before also counts as the feature 0, whatever its words."""
    words = split_words(texts)
    single, double = words.firsts(1), words.firsts(2)
    pairs = words.ngrams(double, 2)
    again = np.ones(len(pairs), bool)
    again[np.unique(pairs ^ words.texts[double].astype(np.uint64), return_index=True)[1]] = False
    numbers = np.concatenate([words.ngrams(single, 1), pairs]) >> np.uint64(64 - _BITS)
    return words.texts[np.concatenate([single, double, double[again]])], np.concatenate([numbers.astype(np.int64), np.zeros(again.sum(), np.int64)])


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance of a good label for every text; the constant alone decides on a text without words."""
        text, feature = _features(texts)
        total = np.bincount(text, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + _SCALE * total / np.maximum(1, np.bincount(text, minlength=len(texts))), -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, float]], passes: int = 5, rate: float = 1.0, damping: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> QualityModel:
    """Follow-the-regularised-leader over rows of (feature numbers, values, label from 0 to 1), in the given order."""
    size = 1 << _BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last place is the constant, whose value is 1
    least = np.full(size + 1, l1)
    least[size] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - least[at], 0)
        return -pull / ((damping + np.sqrt(n[at])) / rate + l2)

    for _ in range(passes):
        for features, values, label in rows:
            at, x = np.append(features, size), np.append(values, 1.0)
            w = weights(at)
            step = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += step - (np.sqrt(n[at] + step**2) - np.sqrt(n[at])) / rate * w
            n[at] += step**2
    found = weights(slice(None))
    return QualityModel(found[:size].astype(np.float32), float(found[size]))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 10_000, seed: int = 11) -> QualityModel:
    """Fits the model on the documents of about `sample` rows of `labels` (1 good, 0 bad), drawn by a hash of the key.

    Equal texts count once, with their mean label. Rows with a null key, text
    or label teach nothing; without any labelled text every score is 0.5. Only
    feature counts of the sample reach the driver, never texts.
    """
    labels = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where("key is not null and label is not null")
    share = min(1.0, sample / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1_000_000_000)) < int(share * 1_000_000_000))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    # the drawn labels are at most the sample, so every task can hold them and no text is shuffled
    taught = texts.join(F.broadcast(drawn), "key").select("text", "label", F.xxhash64("text").alias("same"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, feature = _features(part.column("text"))
                pairs, times = np.unique(text << _BITS | feature, return_counts=True)
                cuts = np.searchsorted(pairs >> _BITS, np.arange(1, part.num_rows))
                features, times = np.split((pairs & ((1 << _BITS) - 1)).astype(np.int32), cuts), np.split(times.astype(np.int32), cuts)
                yield pa.RecordBatch.from_pydict({"same": part.column("same"), "label": part.column("label"), "features": pa.array(features, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int32()))})

    counted = taught.mapInArrow(count, "same long, label double, features array<int>, times array<int>")
    rows = counted.groupBy("same").agg(F.avg("label").alias("label"), F.any_value("features").alias("features"), F.any_value("times").alias("times")).toArrow()
    features, times = (rows.column(c).combine_chunks() for c in ("features", "times"))
    cuts = np.cumsum(features.value_lengths())[:-1]
    taught = zip(rows.column("same").to_pylist(), np.split(features.flatten().to_numpy(), cuts), np.split(times.flatten().to_numpy(), cuts), rows.column("label").to_pylist())
    return fit([(f, _SCALE * t / max(1, t.sum()), y) for _, f, t, y in sorted(taught, key=lambda row: row[0])])


def quality_score(text: Column, model: QualityModel) -> Column:
    """The chance (0 to 1) that a text is good; a null text counts as empty. Whole texts are read, and nothing is shuffled."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
            yield pd.Series(np.concatenate([np.zeros(0), *(model.score(part.column("text")) for part in slices(batch, "text"))]))

    return F.pandas_udf(score, "double")(text)
