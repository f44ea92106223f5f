"""The corpus operators over a folder of tables: documents, pages, benchmark.

Each job takes (spark, root) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import collocations, decontaminate, html_text, language_id, line_dedup, lm_score, ngram_join, packing, quality, quality_classifier, token_count, url_filter, whitening
from .url_filter import Rule

#: Which pages may be used, by host and path.
URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int, held: int) -> Column:
    """Whether a document is held out from training, by a checksum of its id; never for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held, F.lit(False))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return token_count.count_tokens(docs, vocabulary()).drop("text")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items stand in which documents, also reworded with other values."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages, html_text.learn_weights(pages)).select("page_id", "url", "text", "n_chars")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under models that learn from nine tenths of them."""
    docs, held_out = _table(spark, root, "documents").select("doc_id", "text"), _fold(10, 0)
    return lm_score.score(docs, lm_score.train(docs.where(~held_out)), held_out)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that the corpus holds earlier, exactly or nearly."""
    return line_dedup.remove_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, divergence from the language references and verdict of every document."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    judged = quality.judge_quality(docs, quality.learn_references(docs)).drop("text", "lang")
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*counts, *[c for c in judged.columns if c not in counts])


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id among its near-duplicates."""
    return ngram_join.similar_documents(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut into pieces that fill sequences of 2048 tokens."""
    return packing.pack(_table(spark, root, "documents"), vocabulary())


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs, held_out = _table(spark, root, "documents").select("doc_id", "text", "lang"), _fold(4, 2)
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened components of every embedding, with each component's share of the variance."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding")
    model, error = whitening.fit(vectors)
    shares = F.array(*[F.lit(float(value / model.trace)) for value in model.values]).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    docs = _table(spark, root, "documents").select("text", "lang")
    return collocations.collocations(collocations.frequent_phrases(docs))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality, learned from two thirds of the labels."""
    docs, held_out = _table(spark, root, "documents").select("doc_id", "text"), _fold(3, 1)
    model = quality_classifier.train(docs.where(~held_out), _table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
