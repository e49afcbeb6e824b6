"""Evaluation of scored records: confusion counts, report, ROC curve and AUC.

Inputs are frames with an integer ``label`` (0/1), a double ``score`` and/or an
integer ``prediction``. Scores are first reduced to one row per distinct value with
its class counts (combined map-side), and running sums over the descending score
order come from the distributed two-level ranking, so neither a class nor the whole
table ever lands in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.operators.ordering import ranked


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def classification_report(scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means.

    Columns: ``class, precision, recall, f1, support``; 0/0 gives 0; the accuracy row
    has null precision and recall and carries the share correct in ``f1``.
    """
    y, p = F.col(label), F.col(prediction)
    c = scored.agg(
        F.sum(((y == 1) & (p == 1)).cast("bigint")).alias("tp1"),
        F.sum(((y == 0) & (p == 1)).cast("bigint")).alias("fp1"),
        F.sum(((y == 1) & (p == 0)).cast("bigint")).alias("fn1"),
        F.sum(((y == 0) & (p == 0)).cast("bigint")).alias("tn1"),
    ).select(*[F.coalesce(F.col(x), F.lit(0)).cast("double").alias(x)
               for x in ("tp1", "fp1", "fn1", "tn1")])

    def div(a, b):
        return F.coalesce(F.try_divide(a, F.when(b != 0, b)), F.lit(0.0))

    def per_class(tp, fp, fn):
        prec = div(tp, tp + fp)
        rec = div(tp, tp + fn)
        return prec, rec, div(2 * prec * rec, prec + rec), tp + fn

    tp1, fp1, fn1, tn1 = (F.col(x) for x in ("tp1", "fp1", "fn1", "tn1"))
    p1, r1, f1, s1 = per_class(tp1, fp1, fn1)
    p0, r0, f0, s0 = per_class(tn1, fn1, fp1)
    n = s0 + s1
    rows = [
        ("0", p0, r0, f0, s0),
        ("1", p1, r1, f1, s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"),
         div(tp1 + tn1, n), n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        ("weighted avg", div(p0 * s0 + p1 * s1, n), div(r0 * s0 + r1 * s1, n),
         div(f0 * s0 + f1 * s1, n), n),
    ]
    structs = [F.struct(F.lit(name).alias("class"), a.alias("precision"), b.alias("recall"),
                        d.alias("f1"), e.cast("bigint").alias("support"))
               for name, a, b, d, e in rows]
    return c.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def score_steps(scored: DataFrame, label: str = "label", score: str = "score",
                by: list[str] | None = None) -> DataFrame:
    """One row per distinct score (per group of ``by``) in descending order: ``idx``
    (1-based), ``score``, ``pos``/``neg`` at that score and cumulative ``tp``/``fp``
    (rows scoring at least it)."""
    by = by or []
    per = scored.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum((F.col(label) == 1).cast("bigint")).alias("pos"),
        F.sum((F.col(label) == 0).cast("bigint")).alias("neg"))
    r = ranked(per, [F.col("score").desc()], by=by, sums=["pos", "neg"], rank_col="idx")
    return r.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score",
            by: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC with ties counting one half: ``auc, n_pos, n_neg`` (one row per
    group of ``by``)."""
    by = by or []
    steps = score_steps(scored, label, score, by)
    # sum_s pos(s) * (N - fp(s) + neg(s)/2) = N*P - sum pos*fp + sum pos*neg/2
    agg = steps.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos").cast("double")
              * (F.col("neg").cast("double") * 0.5 - F.col("fp").cast("double"))).alias("_a"))
    P, N = F.coalesce(F.col("P"), F.lit(0)), F.coalesce(F.col("N"), F.lit(0))
    auc = (N.cast("double") * P.cast("double") + F.col("_a")) / (P.cast("double") * N.cast("double"))
    return agg.select(*by, F.when((P > 0) & (N > 0), auc).alias("auc"),
                      P.cast("bigint").alias("n_pos"), N.cast("bigint").alias("n_neg"))


def column_aucs(df: DataFrame, columns: list[str], label: str = "label") -> DataFrame:
    """ROC AUC of each numeric column taken as a score by itself: ``feature, rows, auc``.

    Missing values are left out; a column without any value has no row, and auc is null
    where only one class has values."""
    long = df.select(label, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        label, columns, "feature", "score").where("score is not null and not isnan(score)")
    return roc_auc(long, label, by=["feature"]).select(
        "feature", (F.col("n_pos") + F.col("n_neg")).alias("rows"), "auc")


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """ROC points ``threshold, fpr, tpr`` from (0, 0) at +infinity, dropping inner points
    where the second differences of both cumulative counts are zero."""
    steps = score_steps(scored, label, score).select("idx", "score", "tp", "fp")
    prev = steps.select((F.col("idx") + 1).alias("idx"), F.col("tp").alias("tp_p"),
                        F.col("fp").alias("fp_p"))
    nxt = steps.select((F.col("idx") - 1).alias("idx"), F.col("tp").alias("tp_n"),
                       F.col("fp").alias("fp_n"))
    j = steps.join(prev, "idx", "left").join(nxt, "idx", "left")
    keep = (F.col("tp_p").isNull() | F.col("tp_n").isNull()
            | ((F.col("tp_n") - 2 * F.col("tp") + F.col("tp_p")) != 0)
            | ((F.col("fp_n") - 2 * F.col("fp") + F.col("fp_p")) != 0))
    totals = scored.agg(F.sum((F.col(label) == 1).cast("double")).alias("P"),
                        F.sum((F.col(label) == 0).cast("double")).alias("N")).first()
    pos, neg = totals["P"] or 0.0, totals["N"] or 0.0
    pts = j.where(keep).select(F.col("score").cast("double").alias("threshold"), "tp", "fp")
    start = scored.sparkSession.createDataFrame([(float("inf"), 0, 0)],
                                                "threshold double, tp bigint, fp bigint")
    allp = pts.unionByName(start)
    return allp.select("threshold",
                       F.try_divide(F.col("fp").cast("double"), F.lit(neg)).alias("fpr"),
                       F.try_divide(F.col("tp").cast("double"), F.lit(pos)).alias("tpr"))


def roc_auc_approx(scored: DataFrame, label: str = "label", score: str = "score",
                   bins: int = 1000) -> DataFrame:
    """Approximate AUC from class counts in ``bins`` classes of scores of about equal size.

    Their bounds come from a mergeable quantile sketch, so they follow the scores wherever those
    lie, even if nearly all share a narrow band. Scores in one class count as ties, which moves
    the AUC by less than 2 / ``bins``. ``auc, n_pos, n_neg``."""
    steps = [i / bins for i in range(1, bins)]
    bounds = scored.agg(F.percentile_approx(score, steps, 20 * bins).alias("b")).first()["b"] or []
    splits = [-math.inf, *sorted({float(b) for b in bounds}), math.inf]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    binned = Bucketizer(splits=splits, inputCol="_score", outputCol="_class").transform(
        scored.select(F.col(label), F.col(score).cast("double").alias("_score")))
    return roc_auc(binned, label, "_class")
