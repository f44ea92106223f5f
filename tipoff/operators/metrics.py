"""Evaluation metrics over any table of (label, probability) rows.

All metrics are aggregates, so they run distributed with partial
aggregation; nothing is collected to the driver. The exact ROC-AUC groups
rows by distinct score (a shuffle of at most one row per distinct score)
and takes running sums in score order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

CONFIDENCE = 0.62


def predicted(p: str = "p") -> F.Column:
    return F.when(F.col(p) > 0.5, 1).otherwise(0)


def accuracy(scored: DataFrame, label: str = "label", p: str = "p") -> DataFrame:
    return scored.agg(
        F.count("*").alias("games"),
        F.avg(F.when(predicted(p) == F.col(label), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(F.col(label).cast("double")).alias("home_win_rate"),
    )


SCORE_BUCKETS = 1 << 16


def roc_auc(scored: DataFrame, keys: list[str], label: str = "label", p: str = "p") -> DataFrame:
    """Exact AUC per key; ties count one half. NULL if a class is absent.

    AUC = (sum over positives of [negatives with a lower score + half the
    tied negatives]) / (positives * negatives).

    "Negatives with a lower score" is a running sum in score order. It is
    computed without ordering all scores in one task: scores fall into
    2^16 equal-width buckets; a small table of negatives per bucket gives the
    count below each bucket, and a window per (key, bucket) gives the count
    below each score inside its bucket.
    """
    bucket = F.least(F.greatest(F.floor(F.col(p) * SCORE_BUCKETS), F.lit(0)), F.lit(SCORE_BUCKETS - 1)).cast("int")
    by_score = scored.groupBy(*keys, p).agg(
        F.sum(F.col(label)).cast("double").alias("_pos"),
        F.sum(1 - F.col(label)).cast("double").alias("_neg"),
    ).withColumn("_b", bucket)
    # both branches below read the distinct scores; checkpointing them (in the
    # shared work folder) keeps the scoring plan from running twice
    work_dir(scored.sparkSession)
    by_score = by_score.checkpoint(eager=True)
    per_bucket = by_score.groupBy(*keys, "_b").agg(F.sum("_neg").alias("_bneg"))
    below_bucket = per_bucket.withColumn(
        "_neg_before", F.coalesce(
            F.sum("_bneg").over(Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0.0),
        )
    ).drop("_bneg").select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_b").alias("_kb"), "_neg_before")
    inside = Window.partitionBy(*keys, "_b").orderBy(p).rowsBetween(Window.unboundedPreceding, -1)
    on = F.col("_b") == F.col("_kb")
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    ranked = by_score.join(below_bucket, on).withColumn(
        "_neg_below", F.col("_neg_before") + F.coalesce(F.sum("_neg").over(inside), F.lit(0.0))
    )
    agg = ranked.groupBy(*keys).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_u"),
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
    )
    return agg.select(
        *keys,
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("auc"),
        "positives", "negatives",
    )


def roc_auc_with_total(scored: DataFrame, key: str = "league_id", label: str = "label", p: str = "p") -> DataFrame:
    """Per-key AUC plus one overall row whose key is NULL, in one pass over the scores.

    Each row is counted twice, once under its key and once under the overall
    row, so the scored input is read once.
    """
    dtype = scored.schema[key].dataType
    both = scored.select(
        label, p,
        F.inline(F.array(
            F.struct(F.col(key).alias(key), F.lit(False).alias("_total")),
            F.struct(F.lit(None).cast(dtype).alias(key), F.lit(True).alias("_total")),
        )),
    )
    return roc_auc(both, [key, "_total"], label, p).drop("_total")


def class_report(scored: DataFrame, label: str = "label", p: str = "p") -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means."""
    pred = predicted(p)
    c = scored.agg(
        F.count_if((pred == 1) & (F.col(label) == 1)).alias("tp"),
        F.count_if((pred == 1) & (F.col(label) == 0)).alias("fp"),
        F.count_if((pred == 0) & (F.col(label) == 1)).alias("fn"),
        F.count_if((pred == 0) & (F.col(label) == 0)).alias("tn"),
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(pr, rc):
        return F.coalesce(F.try_divide(2 * pr * rc, pr + rc), F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = (tp + fn).cast("long"), (tn + fp).cast("long")
    per = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
    )
    n = F.col("s0") + F.col("s1")

    def wavg(a, b):
        return F.coalesce(F.try_divide(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n.cast("double")), F.lit(0.0))

    def row(name, pr, rc, f, support):
        return F.struct(
            F.lit(name).alias("row"), pr.alias("precision"), rc.alias("recall"), f.alias("f1"),
            support.cast("long").alias("support"),
        )

    col = F.col
    rows = F.array(
        row("0", col("p0"), col("r0"), col("f0"), col("s0")),
        row("1", col("p1"), col("r1"), col("f1"), col("s1")),
        row("macro avg", (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2, (col("f0") + col("f1")) / 2, n),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), n),
    )
    return per.select(F.inline(rows)).select("row", "precision", "recall", "f1", F.col("support").cast("long"))


def confident_picks(scored: DataFrame, threshold: float = CONFIDENCE, label: str = "label", p: str = "p") -> DataFrame:
    conf = (F.col(p) > threshold) | (F.col(p) < 1 - threshold)
    correct = predicted(p) == F.col(label)
    agg = scored.agg(
        F.count("*").alias("games"),
        F.count_if(conf).alias("confident"),
        F.avg(F.when(conf, F.when(correct, 1.0).otherwise(0.0))).alias("_ca"),
        F.avg(F.when(correct, 1.0).otherwise(0.0)).alias("overall_accuracy"),
    )
    return agg.select(
        "games", "confident",
        F.coalesce(F.try_divide(F.col("confident").cast("double"), F.col("games").cast("double")), F.lit(0.0)).alias("coverage"),
        F.coalesce("_ca", F.lit(0.0)).alias("confident_accuracy"),
        "overall_accuracy",
        (F.coalesce("_ca", F.lit(0.0)) - F.col("overall_accuracy")).alias("gain"),
    )


def calibration_table(scored: DataFrame, bins: int = 10, label: str = "label", p: str = "p") -> DataFrame:
    """Equal-width probability bins 1..bins; p = 1 joins the top bin."""
    b = F.least(F.floor(F.col(p) * bins) + 1, F.lit(bins)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count("*").alias("games"), F.avg(p).alias("mean_p"), F.avg(F.col(label).cast("double")).alias("win_rate")
    )
