"""The analysis stages as jobs: sample and featurise, build the training table,
prepare the design matrix, select and scale features, fit and evaluate the ensemble.

Also the statistics jobs over the labelled list (quotas, splits, folds,
correlations, F scores, scaling, stacked inputs and single-model fits).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hookline.functions.urls import url_domain
from hookline.operators import many_fits as MF
from hookline.operators import metrics as ME
from hookline.operators import models as MO
from hookline.operators import prepare as PR
from hookline.operators import sampling as SA
from hookline.operators import selection as SE
from hookline.operators.crawl import judge_urls
from hookline.operators.ordering import ranked
from hookline.operators.pages import latest_page_features
from hookline.schema import (
    ATTRIBUTE_NAMES,
    ATTRIBUTES,
    FEATURE_NAMES,
    FEATURES,
    NUMERIC_ATTRIBUTES,
    SUSPECT_ATTRIBUTES,
)
from hookline.session import materialize
from hookline.sources.csv_io import read_back_text, write_csv
from hookline.sources.tables import (
    read_crawled_pages,
    read_robots_files,
    read_tls_certs,
    read_url_records,
)

SAMPLE_SIZE = 10000
SEED = 42
# Columns of the two hand-off files, in order.
FEATURES_FILE = ["URL", "label", *FEATURE_NAMES]
TRAINING_FILE = [*FEATURES_FILE, *ATTRIBUTE_NAMES]
TEXT_FEATURES = ["ssl_certificate_issuer", "Domain", "TLD", "Title"]


# ---------------------------------------------------------------- sampling

def class_quotas(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class sample sizes for a stratified sample of 10,000 URLs."""
    return SA.class_quotas(read_url_records(spark, folder), SAMPLE_SIZE)


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """An exact stratified sample of listed records (seed 42)."""
    return SA.stratified_sample(read_url_records(spark, folder).select("record_id", "label"),
                                SAMPLE_SIZE, SEED)


def seeded_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """The class-1 then class-0 sample rows in one seeded random order."""
    s = SA.stratified_sample(read_url_records(spark, folder).select("record_id", "label"),
                             SAMPLE_SIZE, SEED)
    both = s.where("label = 1").unionByName(s.where("label = 0"))
    return SA.seeded_shuffle(both, SEED)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """60/20/20 stratified train, validation and hold-out split of the list (seed 42)."""
    return SA.stratified_split(read_url_records(spark, folder).select("record_id", "label"),
                               seed=SEED)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five unshuffled stratified folds of the list in record order."""
    return SA.stratified_folds(read_url_records(spark, folder).select("record_id", "label"))


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Class-balanced row weight of every listed record."""
    return MO.balanced_weights(read_url_records(spark, folder).select("record_id", "label"))


# ------------------------------------------------------- list statistics

def _imputed(spark: SparkSession, folder: str) -> DataFrame:
    df = read_url_records(spark, folder).select("record_id", "label", *NUMERIC_ATTRIBUTES)
    return PR.impute_mean(df, NUMERIC_ATTRIBUTES)


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute Pearson correlation of every pair of numeric attributes."""
    return SE.feature_correlations(spark, _imputed(spark, folder), NUMERIC_ATTRIBUTES)


def prune_correlated(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric attributes kept or dropped by correlation pruning at 0.8."""
    pairs = SE.feature_correlations(spark, _imputed(spark, folder), NUMERIC_ATTRIBUTES)
    return SE.prune_correlated(pairs, NUMERIC_ATTRIBUTES, 0.8)


def anova_f_scores(spark: SparkSession, folder: str) -> DataFrame:
    """ANOVA F of every numeric attribute across the two classes."""
    return SE.anova_f(_imputed(spark, folder), NUMERIC_ATTRIBUTES)


def select_k_best(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 numeric attributes with the highest F scores, in original order."""
    return SE.select_k_best(SE.anova_f(_imputed(spark, folder), NUMERIC_ATTRIBUTES), 20)


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten attributes with the highest F scores, ranked."""
    return SE.top_by_score(SE.anova_f(_imputed(spark, folder), NUMERIC_ATTRIBUTES), "f_score", 10)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric attributes z-scored with whole-list means and population deviations."""
    df = _imputed(spark, folder)
    stats = SE.scaling_stats(df, NUMERIC_ATTRIBUTES)
    return SE.standardize(df, stats).select("record_id", *NUMERIC_ATTRIBUTES)


def _list_design(spark: SparkSession, folder: str) -> DataFrame:
    df = _imputed(spark, folder)
    selected = [r["feature"] for r in SE.select_k_best(SE.anova_f(df, NUMERIC_ATTRIBUTES),
                                                       20).collect()]
    stats = SE.scaling_stats(df, selected)
    return materialize(SE.stack_features(df, selected, stats).select("record_id", "label",
                                                                     "features"))


def stack_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 40-value model input of every listed record: 20 selected raw, then scaled."""
    return _list_design(spark, folder)


def _list_folds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    design = _list_design(spark, folder)
    folds = SA.stratified_folds(design)
    v = MO.with_vector(folds)
    return v.where("fold <> 0"), v.where("fold = 0")


def fit_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced forest fitted on folds 1-4 of the list, scoring fold 0."""
    train, test = _list_folds(spark, folder)
    m = MO.fit_forest(MO.right_sized(train.select("label", "_fv")))
    return m.transform(test).select("record_id", "label", MO.class1("_prob_rf").alias("p1"))


def fit_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees fitted on folds 1-4 of the list, scoring fold 0."""
    train, test = _list_folds(spark, folder)
    m = MO.fit_boosted(MO.right_sized(train.select("label", "_fv")))
    return m.transform(test).select("record_id", "label", MO.class1("_prob_gb").alias("p1"))


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the balanced elastic-net logistic fit on folds 1-4 (0 = intercept)."""
    train, _ = _list_folds(spark, folder)
    m = MO.fit_logistic(MO.right_sized(train.select("label", "_fv")))
    rows = list(enumerate([m.intercept, *m.coefficients.tolist()]))
    return spark.createDataFrame(rows, "position int, coefficient double")


def fit_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """The three models fitted on folds 1-4 of the list, fold 0 scored by soft vote."""
    train, test = _list_folds(spark, folder)
    model = MO.SoftVotingEnsemble().fit(train)
    return model.transform(test).select("record_id", "label", "p_forest", "p_boosted",
                                        "p_logistic", "score", "prediction")


# ---------------------------------------------------------------- stages

def sample_features(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE,
                    seed: int = SEED) -> DataFrame:
    """Stage one rows: sampled records with status and the 42 features."""
    urls = read_url_records(spark, folder)
    sample = materialize(SA.stratified_sample(urls.select("record_id", "URL", "label"), n, seed))
    judged = judge_urls(sample, read_robots_files(spark, folder),
                        read_crawled_pages(spark, folder), read_tls_certs(spark, folder),
                        keys_bounded=True)
    return judged.select("record_id", "URL", "label", "status", *FEATURE_NAMES)


def crawl_sample_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stage one: stratified sample, robots policy, stored pages and certificates, features.

    Also writes the features table as headed CSV."""
    rows = materialize(sample_features(spark, folder))
    write_csv(spark, rows.select(*FEATURES_FILE), None, "features")
    return rows


def write_features_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the sample's feature rows as headed CSV (URL, label, 42 features) and
    return the file read back with every field as text."""
    path = write_csv(spark, sample_features(spark, folder).select(*FEATURES_FILE), out, "features")
    return read_back_text(spark, path, FEATURES_FILE)


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stages one to three: sample features joined to the 53 attributes on URL and
    zero-filled; 97 columns, then record_id and status."""
    feats = sample_features(spark, folder)
    attrs = PR.select_attributes(read_url_records(spark, folder))
    joined = PR.enrich(feats, attrs, left_key="URL", right_key="URL", small_left=True)
    filled = PR.zero_fill(joined, skip=("record_id", "label"))
    return filled.select("URL", "label", *FEATURE_NAMES, *ATTRIBUTE_NAMES, "record_id", "status")


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The zero-filled 97-column training table (plus record_id and status), also written as
    headed CSV."""
    rows = materialize(training_rows(spark, folder))
    write_csv(spark, rows.select(*TRAINING_FILE), None, "training")
    return rows


def export_training_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the 97-column training table as headed CSV and read it back as text."""
    path = write_csv(spark, training_rows(spark, folder).select(*TRAINING_FILE), out, "training")
    return read_back_text(spark, path, TRAINING_FILE)


def enrich_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Page features of every judged page left-joined to the listed attributes on URL."""
    pf = latest_page_features(read_crawled_pages(spark, folder), read_tls_certs(spark, folder)).drop("fetch_id", "fetched_at")
    attrs = PR.select_attributes(read_url_records(spark, folder))
    return PR.enrich(pf, attrs, left_key="url", right_key="URL")


def column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Kind (text or numeric) of each training-table feature column, in order."""
    types = {**dict(FEATURES), **dict(ATTRIBUTES)}
    table = spark.createDataFrame([], T.StructType([T.StructField(c, types[c]) for c in types]))
    return PR.column_kinds_frame(spark, table)


@dataclass
class Preparation:
    """What turning table rows into numbers needs: text codes and means, by column."""
    codes: dict[str, DataFrame]
    means: dict[str, float | None]

    def design(self, table: DataFrame) -> DataFrame:
        """The design matrix of ``table``: encoded text, filled gaps, no suspect columns. A text
        that was not there in fitting counts as a gap."""
        df = PR.label_encode(PR.fill_categorical(table, TEXT_FEATURES), list(self.codes), self.codes)
        return PR.drop_leaky(PR.impute_mean(df, [*FEATURE_NAMES, *ATTRIBUTE_NAMES], self.means))


def fit_preparation(table: DataFrame) -> Preparation:
    """Codes and means from all rows of ``table``, for the columns that the design keeps."""
    text = [c for c in TEXT_FEATURES if c not in SUSPECT_ATTRIBUTES]
    filled = PR.fill_categorical(table, text)
    codes = {c: materialize(PR.value_codes(filled, c)) for c in text}
    kept = [c for c in [*FEATURE_NAMES, *ATTRIBUTE_NAMES] if c not in SUSPECT_ATTRIBUTES]
    return Preparation(codes, PR.column_means(PR.label_encode(filled, text, codes), kept))


def design_matrix(table: DataFrame) -> tuple[DataFrame, list[str], Preparation]:
    """Encode text, impute numbers, drop suspect columns: the 72-column design matrix.

    Fitted on all rows of ``table``. Returns the frame (carried columns first), the
    feature names in order and what was fitted."""
    features = [*FEATURE_NAMES, *ATTRIBUTE_NAMES]
    carried = [c for c in ("record_id", "URL", "label", "status") if c in table.columns]
    df = materialize(table.select(*carried, *features))
    fitted = fit_preparation(df)
    kept = [c for c in features if c not in SUSPECT_ATTRIBUTES]
    return fitted.design(df).select(*carried, *kept), kept, fitted


def prepare_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric design matrix of the training table (72 double features)."""
    return design_matrix(training_rows(spark, folder))[0]


@dataclass
class StudyInput:
    """Design rows with their ``split``, the chosen features and what scales them."""
    rows: DataFrame
    selected: list[str]
    scaling: dict[str, tuple[float, float]]

    def part(self, split: str) -> DataFrame:
        return self.rows.where(F.col("split") == split)


@dataclass
class StudyFit(StudyInput):
    """The study's input with the ensemble fitted on its train split."""
    model: MO.SoftVotingModel

    def scored(self, split: str) -> DataFrame:
        return self.model.transform(self.part(split))


def split_rows(design: DataFrame, features: list[str]) -> DataFrame:
    """The design matrix with each row's split."""
    return materialize(SA.stratified_split(design.select("record_id", "label", *features), seed=SEED))


def split_design(table: DataFrame) -> tuple[DataFrame, list[str]]:
    """The design matrix of ``table`` with each row's split, and the names of its features."""
    design, features, _ = design_matrix(table)
    return split_rows(design, features), features


def choose_features(split: DataFrame, candidates: list[str]) -> StudyInput:
    """Prune correlated ``candidates`` on all rows, then choose 20 and fit their scaling on train rows.

    ``features`` holds the chosen values, then the same scaled; ``_fv`` is the vector of both."""
    pairs = SE.feature_correlations(split.sparkSession, split, candidates)
    kept = SE.kept_columns(SE.prune_correlated(pairs, candidates, 0.8))
    train = split.where("split = 'train'")
    selected = [r["feature"] for r in SE.select_k_best(SE.anova_f(train, kept), 20).collect()]
    scaling = SE.scaling_stats(train, selected)
    stacked = MO.with_vector(SE.stack_features(split, selected, scaling))
    return StudyInput(stacked.select("record_id", "label", "split", "features", "_fv", *selected), selected, scaling)


def fit_split(split: DataFrame, candidates: list[str], params: MO.EnsembleParams = MO.EnsembleParams()) -> StudyFit:
    """Choose features among ``candidates`` and fit the ensemble on the train rows."""
    found = choose_features(split, candidates)
    model = MO.SoftVotingEnsemble(params).fit(found.part("train"))
    return StudyFit(found.rows, found.selected, found.scaling, model)


def fit_study(spark: SparkSession, folder: str,
              params: MO.EnsembleParams = MO.EnsembleParams()) -> StudyFit:
    """Stage four up to the fitted ensemble: prepare and prune on all rows, split,
    select 20 and scale on train, stack and fit the three models on train."""
    return fit_split(*split_design(training_rows(spark, folder)), params)


def evaluate(fit: StudyFit) -> DataFrame:
    """Report rows and ROC AUC of a fitted study on its validation and hold-out rows."""
    parts = []
    for name in ("validation", "holdout"):
        scored = materialize(fit.scored(name).select("label", "score", "prediction"))
        rep = ME.classification_report(scored)
        long = rep.unpivot(["class", "support"], ["precision", "recall", "f1"], "metric", "value")
        auc = ME.roc_auc(scored).select(F.lit("all").alias("class"), F.lit("roc_auc").alias("metric"),
                                        F.col("auc").alias("value"),
                                        (F.col("n_pos") + F.col("n_neg")).alias("support"))
        parts.append(long.unionByName(auc).withColumn("split", F.lit(name)))
    out = parts[0].unionByName(parts[1])
    return out.select("split", "class", "metric", "value", "support").where(
        ~((F.col("class") == "accuracy") & F.col("metric").isin("precision", "recall")))


def train_evaluate_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Validation and hold-out report rows and ROC AUC of the fitted ensemble."""
    return evaluate(fit_study(spark, folder))


def feature_source_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and ROC AUC of the study from extracted page features, from listed attributes
    and from both, to see what crawling adds. All three share the rows and their splits."""
    split, features = split_design(training_rows(spark, folder))
    sources = {"extracted": FEATURE_NAMES, "listed": [c for c in features if c not in FEATURE_NAMES], "both": features}

    def judged(source: str) -> DataFrame:
        fit = fit_split(split, sources[source])
        metrics = evaluate(fit).groupBy("split").agg(
            F.max("support").alias("rows"), F.max(F.when(F.col("class") == "accuracy", F.col("value"))).alias("accuracy"),
            F.max(F.when(F.col("metric") == "roc_auc", F.col("value"))).alias("roc_auc"))
        return metrics.select(F.lit(source).alias("source"), "split", F.lit(len(fit.selected)).alias("features"),
                              "rows", "accuracy", "roc_auc")

    with ThreadPoolExecutor(len(sources)) as pool:
        extracted, listed, both = pool.map(judged, sources)
    return extracted.unionByName(listed).unionByName(both)


def ensemble_validation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the fitted ensemble and its members for every validation and hold-out row,
    to choose thresholds and check calibration."""
    fit = fit_study(spark, folder)
    return fit.model.transform(fit.rows.where("split <> 'train'")).select(
        "record_id", "split", "label", "p_forest", "p_boosted", "p_logistic", "score", "prediction")


def calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Turn ensemble scores into probabilities: the non-decreasing function of the score that comes
    closest to the labels of the validation rows, applied to them and to the hold-out rows."""
    scored = materialize(ensemble_validation_scores(spark, folder).select("record_id", "split", "label", "score"))
    curve = IsotonicRegression(featuresCol="score", labelCol="label", predictionCol="probability")
    return curve.fit(scored.where("split = 'validation'")).transform(scored)


def ensemble_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve points of the fitted ensemble on the hold-out split."""
    fit = fit_study(spark, folder)
    return ME.roc_curve(fit.scored("holdout").select("label", "score"))


LEARNING_FRACTIONS = [0.1, 0.325, 0.55, 0.775, 1.0]


def ensemble_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold learning curve of the ensemble on the train split: mean ROC AUC on the rows
    learned from and on the fold left out, for five training sizes.

    All 25 ensembles are fitted at once. Features and scaling stay those of the whole split."""
    study = choose_features(*split_design(training_rows(spark, folder)))
    train = study.part("train").select("record_id", "label", F.slice("features", 1, len(study.selected)).alias("features"))
    folds = SA.stratified_folds(train)
    for fold in range(5):
        folds = folds.withColumn(f"in_{fold}", (F.col("fold") == fold).cast("int"))
    # a row's place among the rows outside fold f is its rank less the rows of f before it
    placed = materialize(ranked(folds, [F.col("record_id"), F.xxhash64("features")], sums=[f"in_{f}" for f in range(5)], rank_col="rank"))
    others = placed.where("fold <> 0").count()
    sizes = sorted({int(share * others) for share in LEARNING_FRACTIONS} - {0})
    runs = [(fold, size) for fold in range(5) for size in sizes]
    learns = [F.when((F.col("fold") != fold) & (F.col("rank") - F.col(f"cum_in_{fold}") <= size), F.lit(i))
              for i, (fold, size) in enumerate(runs)]
    held = [F.when(F.col("fold") == fold, F.lit(i)) for i, (fold, _) in enumerate(runs)]
    rows = placed.select("record_id", "label", "features", F.array_compact(F.array(*learns)).alias("fits"),
                         F.array_compact(F.array(*held)).alias("held"))

    means, deviations = zip(*[study.scaling[c] for c in study.selected])
    one = MF.TrainingSet(list(range(len(study.selected))), list(means), list(deviations))
    models = MF.fit_many(rows, [one] * len(runs))
    scored = None
    for kind, column in (("train", "fits"), ("val", "held")):
        part = models.score(rows.select("label", "features", column), "features", column).withColumn("kind", F.lit(kind))
        scored = part if scored is None else scored.unionByName(part)
    aucs = ME.roc_auc(scored, by=["fit", "kind"])
    size_of = F.element_at(F.array(*[F.lit(size).cast("long") for _, size in runs]), F.col("fit") + 1)
    return aucs.groupBy(size_of.alias("train_size")).agg(
        *[F.avg(F.when(F.col("kind") == kind, F.col("auc"))).alias(f"{kind}_auc") for kind in ("train", "val")])


def host_disjoint_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every listed record with an ensemble that never saw its host.

    Pruning, the choice of 20 features, scaling and the three models are fitted on the other
    four folds only, the models of all folds at once."""
    listed = PR.drop_leaky(read_url_records(spark, folder))
    attributes = [c for c in ATTRIBUTE_NAMES if c in listed.columns]
    text = [c for c in attributes if c in TEXT_FEATURES]
    coded = PR.label_encode(PR.fill_categorical(listed, text), text)
    rows = PR.impute_mean(coded, attributes).fillna(0.0, attributes).withColumn("domain", url_domain(F.col("URL")))
    rows = materialize(SA.disjoint_folds(rows.select("record_id", "label", "domain", *attributes), "domain"))

    def training_set(fold: int) -> MF.TrainingSet:
        others = rows.where(F.col("fold") != fold)
        kept = SE.kept_columns(SE.prune_correlated(SE.feature_correlations(spark, others, attributes), attributes, 0.8))
        chosen = [r["feature"] for r in SE.select_k_best(SE.anova_f(others, kept), 20).collect()]
        chosen = (chosen * 20)[:20]  # a set of fewer features repeats some
        scaling = SE.scaling_stats(others, chosen)
        means, deviations = zip(*[scaling[c] for c in chosen])
        return MF.TrainingSet([attributes.index(c) for c in chosen], list(means), list(deviations))

    folds = range(5)
    with ThreadPoolExecutor(len(folds)) as pool:
        sets = list(pool.map(training_set, folds))
    inputs = rows.select("record_id", "domain", "label", "fold", F.array(*attributes).alias("features"),
                         F.array_except(F.array(*map(F.lit, folds)), F.array("fold")).alias("fits"))
    models = MF.fit_many(inputs, sets)
    scored = models.score(inputs.drop("fits").withColumn("own", F.array("fold")), "features", "own")
    return scored.select("record_id", "domain", "label", "fold", "score", (F.col("score") > 0.5).cast("int").alias("prediction"))


def ensemble_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten selected features by the mean importance of a forest and a boosted
    model refitted on the raw selected columns of the train split."""
    fit = fit_study(spark, folder)
    raw = fit.part("train").withColumn("_raw", F.slice("features", 1, len(fit.selected)))
    raw = MO.with_vector(raw, "_raw", "_rv").select("label", "_rv").persist()
    forest = MO.fit_forest(raw, features="_rv")
    boosted = MO.fit_boosted(raw, features="_rv")
    raw.unpersist()
    imp = MO.mean_importances(forest, boosted)
    table = spark.createDataFrame(list(zip(fit.selected, imp)), "feature string, importance double")
    return SE.top_by_score(table, "importance", 10)


# Reference SQL (DuckDB dialect) stating what some of these jobs return; the tests
# compare the jobs with it on small tables.

CLASS_QUOTAS_SQL = """
WITH a AS (
  SELECT count(*) AS N, avg(label::DOUBLE) AS p,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n1,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n0
  FROM url_records
), q AS (
  SELECT *, CASE WHEN 10000 >= N THEN n1 ELSE CAST(floor(p * 10000.0) AS BIGINT) END AS q1 FROM a
)
SELECT 0 AS label, CAST(CASE WHEN 10000 >= N THEN n0 ELSE 10000 - q1 END AS BIGINT) AS quota,
       CAST(n0 AS BIGINT) AS available FROM q
UNION ALL
SELECT 1, CAST(q1 AS BIGINT), CAST(n1 AS BIGINT) FROM q
"""

BALANCED_WEIGHTS_SQL = """
WITH c AS (SELECT label, count(*) AS nc FROM url_records GROUP BY label),
t AS (SELECT sum(nc) AS n, count(*) AS k FROM c)
SELECT r.record_id, r.label, CAST(t.n AS DOUBLE) / (t.k * c.nc) AS weight
FROM url_records r JOIN c ON r.label = c.label CROSS JOIN t
"""

STRATIFIED_FOLDS_SQL = """
WITH c AS (SELECT label, count(*) AS nc FROM url_records GROUP BY label),
s AS (
  SELECT label, nc,
         coalesce(sum(nc) OVER (ORDER BY label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS start
  FROM c
), f AS (
  SELECT s.label, t.i AS fold, ((t.i - s.start) % 5 + 5) % 5 AS first, s.nc FROM s, range(5) t(i)
), g AS (
  SELECT label, fold, CASE WHEN first >= nc THEN 0 ELSE (nc - 1 - first) // 5 + 1 END AS size FROM f
), b AS (
  SELECT label, fold, sum(size) OVER (PARTITION BY label ORDER BY fold) - size AS lo,
         sum(size) OVER (PARTITION BY label ORDER BY fold) AS hi
  FROM g
), r AS (
  SELECT record_id, label, row_number() OVER (PARTITION BY label ORDER BY record_id) AS rk
  FROM url_records
)
SELECT r.record_id, r.label, CAST(b.fold AS INTEGER) AS fold
FROM r JOIN b ON r.label = b.label AND r.rk > b.lo AND r.rk <= b.hi
"""
