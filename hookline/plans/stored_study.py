"""The fitted study in storage: written once, loaded to score any number of rows without a fit.

A folder holds ``state`` (one row: chosen features, scaling, means and the regression),
``codes`` (text values and their codes) and the two tree models.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.operators import models as MO
from hookline.operators import prepare as PR
from hookline.operators import selection as SE
from hookline.operators.crawl import judge_urls
from hookline.operators.logistic import LogisticModel
from hookline.plans.study import Preparation, StudyFit, design_matrix, fit_split, split_rows, training_rows
from hookline.schema import ATTRIBUTE_NAMES, FEATURE_NAMES
from hookline.session import scratch_path
from hookline.sources.tables import read_crawled_pages, read_robots_files, read_tls_certs, read_url_records


@dataclass
class StoredStudy:
    """All that scoring needs."""
    preparation: Preparation
    selected: list[str]
    scaling: dict[str, tuple[float, float]]
    model: MO.SoftVotingModel

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` to rows with the 42 page features and the 53 listed
        attributes, which are dropped; gaps are filled with zeros as before training."""
        inputs = [*FEATURE_NAMES, *ATTRIBUTE_NAMES]
        kept = [c for c in rows.columns if c not in inputs]
        held = rows.select(F.struct(*kept).alias("_kept"), *inputs)
        design = self.preparation.design(PR.zero_fill(held, skip=("_kept",)))
        stacked = MO.with_vector(SE.stack_features(design, self.selected, self.scaling)).select("_kept", "_fv")
        return self.model.transform(stacked).select("_kept.*", "score", "prediction")


def save_study(fit: StudyFit, preparation: Preparation, path: str) -> None:
    """Write a fitted study below ``path``, a folder that does not exist yet."""
    spark = fit.rows.sparkSession
    line = fit.model.logistic
    state = (fit.selected, [list(map(float, fit.scaling[c])) for c in fit.selected], preparation.means,
             float(line.intercept), line.coefficients.tolist(), list(map(float, fit.model.weights)))
    spark.createDataFrame([state], "selected array<string>, scaling array<array<double>>, means map<string, double>, "
                                   "intercept double, coefficients array<double>, weights array<double>"
                          ).coalesce(1).write.parquet(f"{path}/state")
    for column, codes in preparation.codes.items():
        codes.select(F.lit(column).alias("column"), F.col("_v").alias("value"), F.col("_code").alias("code")).write.mode(
            "append").parquet(f"{path}/codes")
    fit.model.forest.save(f"{path}/forest")
    fit.model.boosted.save(f"{path}/boosted")


def load_study(spark: SparkSession, path: str) -> StoredStudy:
    """Load what ``save_study`` wrote."""
    state = spark.read.parquet(f"{path}/state").first()
    codes = spark.read.parquet(f"{path}/codes")
    by_column = {r["column"]: codes.where(F.col("column") == r["column"]).select(F.col("value").alias("_v"), F.col("code").alias("_code"))
                 for r in codes.select("column").distinct().collect()}
    model = MO.SoftVotingModel(
        RandomForestClassificationModel.load(f"{path}/forest"), GBTClassificationModel.load(f"{path}/boosted"),
        LogisticModel(state["intercept"], np.array(state["coefficients"]), "_fv"), tuple(state["weights"]))
    return StoredStudy(Preparation(by_column, state["means"]), state["selected"],
                       {c: tuple(s) for c, s in zip(state["selected"], state["scaling"])}, model)


def store_fitted_study(spark: SparkSession, folder: str, path: str, params: MO.EnsembleParams = MO.EnsembleParams()) -> None:
    """Fit the study on the tables of ``folder`` and write it below ``path``."""
    design, features, preparation = design_matrix(training_rows(spark, folder))
    save_study(fit_split(split_rows(design, features), features, params), preparation, path)


def score_listed_urls(spark: SparkSession, folder: str, study: StoredStudy) -> DataFrame:
    """Score every listed URL by its attributes and, where it was crawled ok, its page."""
    judged = judge_urls(read_url_records(spark, folder), read_robots_files(spark, folder),
                        read_crawled_pages(spark, folder), read_tls_certs(spark, folder))
    rows = judged.select("record_id", "label", "status", *FEATURE_NAMES, *ATTRIBUTE_NAMES)
    return study.score(rows)


def score_url_list(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store the study, then score the whole list from storage."""
    path = scratch_path(spark, "study")
    store_fitted_study(spark, folder, path)
    return score_listed_urls(spark, folder, load_study(spark, path))
