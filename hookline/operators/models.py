"""The soft-voting ensemble: balanced forest, boosted trees and elastic-net logistic.

The trees are Spark MLlib estimators, the regression is this library's own; all are
distributed jobs on the same cached rows. MLlib has no voting ensemble, so :class:`SoftVotingEnsemble`
fits the three and :class:`SoftVotingModel` averages their class-1 probabilities.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.operators.logistic import fit_elastic_net


def balanced_weights(df: DataFrame, label: str = "label", weight: str = "weight") -> DataFrame:
    """Add ``weight = n / (k * n_c)``: n rows, k classes present, n_c rows of the class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc")).collect()
    n = sum(r["_nc"] for r in counts)
    k = len(counts)
    w = None
    for r in counts:
        val = n / (k * r["_nc"])
        cond = F.col(label) == r[label]
        w = F.when(cond, F.lit(val)) if w is None else w.when(cond, F.lit(val))
    return df.withColumn(weight, w.cast("double") if w is not None else F.lit(None).cast("double"))


ROWS_PER_PARTITION = 200_000


def right_sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Cache ``df`` on as many partitions as its row count needs.

    Iterative learners run one distributed job per iteration; a small training set
    spread over many partitions pays task overhead on every one of them, while a
    large one keeps its parallelism. Rows are placed and ordered by their content, on which
    the learners' random draws depend, and not by where they came from."""
    want = max(1, -(-df.count() // rows_per_partition))
    content = F.xxhash64(*df.columns)
    return df.repartition(want, content).sortWithinPartitions(content).persist()


def with_vector(df: DataFrame, array_col: str = "features", out: str = "_fv") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


@dataclass
class EnsembleParams:
    trees: int = 100
    forest_depth: int = 10
    rounds: int = 100
    boost_depth: int = 6
    rate: float = 0.1
    l1_ratio: float = 0.5
    inverse_strength: float = 1.0
    max_iter: int = 10000
    # largest move of a logistic coefficient (of standardized features) that ends its fit
    tol: float = 1e-8
    seed: int = 42
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)


def fit_forest(train: DataFrame, p: EnsembleParams = EnsembleParams(), label: str = "label",
               features: str = "_fv"):
    """Class-balanced random forest (square-root feature subsets per split)."""
    w = balanced_weights(train, label, "_w")
    rf = RandomForestClassifier(labelCol=label, featuresCol=features, weightCol="_w",
                                numTrees=p.trees, maxDepth=p.forest_depth,
                                featureSubsetStrategy="sqrt", seed=p.seed,
                                probabilityCol="_prob_rf", rawPredictionCol="_raw_rf",
                                predictionCol="_pred_rf")
    return rf.fit(w)


def fit_boosted(train: DataFrame, p: EnsembleParams = EnsembleParams(), label: str = "label",
                features: str = "_fv"):
    """Gradient-boosted trees with logistic loss, unweighted rows."""
    gbt = GBTClassifier(labelCol=label, featuresCol=features, maxIter=p.rounds,
                        maxDepth=p.boost_depth, stepSize=p.rate, lossType="logistic",
                        seed=p.seed, predictionCol="_pred_gb")
    gbt.setProbabilityCol("_prob_gb").setRawPredictionCol("_raw_gb")
    return gbt.fit(train)


def fit_logistic(train: DataFrame, p: EnsembleParams = EnsembleParams(), label: str = "label",
                 features: str = "_fv"):
    """Class-balanced elastic-net logistic regression.

    Minimises sum_i w_i logloss_i + C^-1 (l1_ratio |b|_1 + (1 - l1_ratio)/2 |b|^2).
    """
    w = balanced_weights(train, label, "_w")
    return fit_elastic_net(w, label, "_w", features, p.l1_ratio / p.inverse_strength,
                           (1 - p.l1_ratio) / p.inverse_strength, p.tol, p.max_iter)


def class1(prob_col: str) -> F.Column:
    return vector_to_array(F.col(prob_col))[1]


@dataclass
class SoftVotingModel:
    forest: object
    boosted: object
    logistic: object
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)

    def transform(self, df: DataFrame, features: str = "_fv") -> DataFrame:
        """Add ``p_forest, p_boosted, p_logistic``, the weighted ``score`` and
        ``prediction`` (1 when the score is above one half; a tie gives 0)."""
        out = self.forest.transform(df)
        out = self.boosted.transform(out)
        out = self.logistic.transform(out)
        a, b, c = self.weights
        out = (out.withColumn("p_forest", class1("_prob_rf"))
                  .withColumn("p_boosted", class1("_prob_gb")))
        return soft_vote(out, ["p_forest", "p_boosted", "p_logistic"], (a, b, c)).drop(
            "_prob_rf", "_raw_rf", "_pred_rf", "_prob_gb", "_raw_gb", "_pred_gb")


def soft_vote(df: DataFrame, prob_cols: list[str], weights=(1.0, 1.0, 1.0),
              score: str = "score", prediction: str = "prediction") -> DataFrame:
    """Weighted mean of class-1 probabilities and the 0/1 vote (ties give 0)."""
    total = float(sum(weights))
    s = sum(F.col(c) * F.lit(float(w)) for c, w in zip(prob_cols, weights)) / F.lit(total)
    return df.withColumn(score, s).withColumn(prediction, (F.col(score) > 0.5).cast("int"))


class SoftVotingEnsemble:
    """Fits the forest, boosted and logistic models on the same rows."""

    def __init__(self, params: EnsembleParams = EnsembleParams(), label: str = "label",
                 features: str = "_fv"):
        self.params = params
        self.label = label
        self.features = features

    def fit(self, train: DataFrame) -> SoftVotingModel:
        """Fit the three models on the same cached rows as concurrent Spark jobs."""
        train = right_sized(train.select(self.label, self.features))
        try:
            with ThreadPoolExecutor(max_workers=3) as pool:
                futures = [pool.submit(f, train, self.params, self.label, self.features)
                           for f in (fit_forest, fit_boosted, fit_logistic)]
                f, b, lg = (x.result() for x in futures)
        finally:
            train.unpersist()
        return SoftVotingModel(f, b, lg, self.params.weights)


def mean_importances(forest, boosted) -> list[float]:
    """Average of the two models' normalised feature importances."""
    a = forest.featureImportances.toArray()
    b = boosted.featureImportances.toArray()
    sa, sb = a.sum(), b.sum()
    a = a / sa if sa > 0 else a
    b = b / sb if sb > 0 else b
    return [float(x) for x in (a + b) / 2]
