"""The quality classifier on held-out labels and odd rows. All texts of the small tables are made up for the tests."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tipoff.llm import jobs
from tipoff.llm import quality_classifier as classifier


def area(score, label):
    """Area under the ROC curve, by the mean rank of the good rows."""
    ranks = np.argsort(np.argsort(score)) + 1
    good = label == 1
    return (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_held_out_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null")
    found = jobs.quality_scores(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    assert area(found["score"], found["quality"]) > 0.98
    assert (found["predicted"] == found["quality"]).mean() > 0.98


def test_sparse_scores_match_a_dense_model(spark):
    texts = ["a b a b a b", "The river, the RIVER", "", None, "one"]
    model = classifier.QualityModel(np.random.default_rng(2).standard_normal(1 << 18).astype(np.float32), 0.3)
    for text, score in zip(texts, model.score(pa.array(texts))):
        w = (text or "").lower().split()
        pairs = list(zip(w, w[1:]))
        repeats = len(pairs) - len(set(pairs))
        number = lambda phrase: classifier._features(pa.array([" ".join(phrase)]))[1][-1]
        features = [number([x]) for x in w] + [number(p) for p in pairs] + [0] * repeats
        share = sum(float(model.weights[f]) for f in features) / max(1, len(features))
        assert score == pytest.approx(1 / (1 + np.exp(-(0.3 + 20 * share))))
    frame = spark.createDataFrame([(t,) for t in texts], "text string").select(classifier.quality_score(F.col("text"), model).alias("s"))
    assert sorted(r["s"] for r in frame.collect()) == pytest.approx(sorted(model.score(pa.array(texts))))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good clean words"), (1, "good clean words"), (2, "bad bad bad"), (None, "x"), (3, None), (4, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 0), (3, 1), (4, None)], "doc_id long, quality int")
    model = classifier.train(docs, labels)
    good, bad = model.score(pa.array(["good clean words", "bad bad bad"]))
    assert good > 0.5 > bad
    untaught = classifier.train(docs, labels.limit(0))
    assert set(untaught.score(pa.array(["good", None]))) == {0.5}
