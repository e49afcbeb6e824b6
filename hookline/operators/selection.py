"""Feature statistics and selection: correlations, pruning, ANOVA F, k best, scaling.

Statistics are computed in one distributed pass each; only per-column figures (a
correlation matrix over the feature columns, a few moments per class) reach the
driver, so their size depends on the number of columns, never on the rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.operators.prepare import column_means


def correlation_pairs(df: DataFrame, columns: list[str]) -> list[tuple[str, str, float | None]]:
    """Absolute Pearson r for every pair (a before b); None for a constant column."""
    vec = VectorAssembler(inputCols=columns, outputCol="_v", handleInvalid="keep").transform(
        df.select(*[F.col(c).cast("double") for c in columns]))
    m = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    out = []
    for i, a in enumerate(columns):
        for j in range(i + 1, len(columns)):
            r = float(m[i, j])
            out.append((a, columns[j], None if math.isnan(r) else min(abs(r), 1.0)))
    return out


def feature_correlations(spark: SparkSession, df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs table ``feature_a, feature_b, abs_r`` in column order."""
    return spark.createDataFrame(correlation_pairs(df, columns),
                                 "feature_a string, feature_b string, abs_r double")


def prune_correlated(pairs: DataFrame, columns: list[str], threshold: float = 0.8) -> DataFrame:
    """``position, feature, kept``: a column is dropped when any earlier column has
    abs_r above ``threshold`` with it, even an earlier column that is itself dropped.
    Null correlations never exceed, so constant columns are kept."""
    spark = pairs.sparkSession
    dropped = (pairs.where(F.col("abs_r") > threshold)
                    .select(F.col("feature_b").alias("_f")).distinct())
    cols = spark.createDataFrame([(i + 1, c) for i, c in enumerate(columns)],
                                 "position int, feature string")
    j = cols.join(F.broadcast(dropped), cols["feature"] == dropped["_f"], "left")
    return j.select("position", "feature", F.col("_f").isNull().alias("kept"))


def kept_columns(pruned: DataFrame) -> list[str]:
    return [r["feature"] for r in pruned.where("kept").orderBy("position").collect()]


def anova_f(df: DataFrame, columns: list[str], label: str = "label") -> DataFrame:
    """One-way ANOVA F of each column across classes: ``position, feature, f_score``.

    F = (SSB / (k - 1)) / (SSW / (n - k)); +infinity when only SSW is 0, null when both
    are 0 or there are fewer than two classes. One grouped pass gives count, mean and
    population variance per class; the rest is arithmetic on that small table.
    """
    spark = df.sparkSession
    per = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.var_pop(F.col(c).cast("double")).alias(f"v_{i}") for i, c in enumerate(columns)],
        *[F.min(F.col(c).cast("double")).alias(f"lo_{i}") for i, c in enumerate(columns)],
        *[F.max(F.col(c).cast("double")).alias(f"hi_{i}") for i, c in enumerate(columns)],
    ).collect()
    k = len(per)
    n = sum(r["_n"] for r in per)
    rows = []
    for i, c in enumerate(columns):
        score = None
        if k >= 2 and n > k:
            groups = [(r["_n"], r[f"m_{i}"], r[f"v_{i}"]) for r in per]
            if all(m is not None for _, m, _ in groups):
                grand = sum(g * m for g, m, _ in groups) / n
                ssb = sum(g * (m - grand) ** 2 for g, m, _ in groups)
                ssw = sum(g * v for g, _, v in groups)
                # Equal values can leave rounding errors in both sums.
                if all(r[f"lo_{i}"] == r[f"hi_{i}"] for r in per):
                    ssw = 0
                    if len({r[f"lo_{i}"] for r in per}) == 1:
                        ssb = 0
                if ssw == 0 and ssb == 0:
                    score = None
                elif ssw == 0:
                    score = math.inf
                else:
                    score = (ssb / (k - 1)) / (ssw / (n - k))
        rows.append((i + 1, c, score))
    return spark.createDataFrame(rows, "position int, feature string, f_score double")


def select_k_best(scores: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` features by F (nulls last; on ties the later position wins), returned
    in original order: ``position, feature``."""
    top = scores.orderBy(F.desc_nulls_last("f_score"), F.desc("position")).limit(k)
    return top.select("position", "feature").orderBy("position")


def top_by_score(scores: DataFrame, score: str, k: int = 10, name: str = "feature") -> DataFrame:
    """The ``k`` highest scores, descending, ties by name: ``rank, <name>, <score>``."""
    top = scores.orderBy(F.desc_nulls_last(score), F.asc(name)).limit(k).collect()
    spark = scores.sparkSession
    rows = [(i + 1, r[name], r[score]) for i, r in enumerate(top)]
    return spark.createDataFrame(rows, f"rank int, {name} string, {score} double")


def scaling_stats(fit: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population standard deviation per column of the fitting rows
    (a zero deviation is replaced by 1)."""
    means = column_means(fit, columns)
    row = fit.agg(*[F.when(F.min(F.col(c)) < F.max(F.col(c)), F.stddev_pop(F.col(c).cast("double"))).alias(f"s_{i}")
                    for i, c in enumerate(columns)]).first()
    return {c: (means[c], row[f"s_{i}"] or 1.0) for i, c in enumerate(columns)}


def standardize(df: DataFrame, stats: dict, suffix: str = "") -> DataFrame:
    """Z-score columns with fitted ``stats``; with ``suffix`` the scaled values are
    added as new columns instead of replacing the originals."""
    out = df
    for c, (m, s) in stats.items():
        z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        out = out.withColumn(c + suffix, z)
    return out


def stack_features(df: DataFrame, selected: list[str], stats: dict,
                   out_col: str = "features") -> DataFrame:
    """Array of raw selected values followed by their standardized values."""
    raw = [F.col(c).cast("double") for c in selected]
    z = [(F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in selected]
    return df.withColumn(out_col, F.array(*raw, *z))

