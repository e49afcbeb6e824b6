"""Sampling, preparation, selection and evaluation operators on hand-built rows."""

import math

from pyspark.sql import functions as F

from hookline.operators import metrics as ME
from hookline.operators import prepare as PR
from hookline.operators import sampling as SA
from hookline.operators import selection as SE
from hookline.operators.models import balanced_weights, soft_vote


def test_class_quotas(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "record_id long, label int")
    q = {r["label"]: (r["quota"], r["available"]) for r in SA.class_quotas(df, 2).collect()}
    assert q == {1: (0, 1), 0: (2, 2)}
    q = {r["label"]: r["quota"] for r in SA.class_quotas(df, 10).collect()}
    assert q == {1: 1, 0: 2}


def test_sample_exact_and_partition_independent(spark):
    rows = [(i, int(i % 7 < 3)) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "record_id long, label int")
    a = SA.stratified_sample(df, 500, 42)
    b = SA.stratified_sample(df.repartition(13), 500, 42)
    ids_a = sorted(r["record_id"] for r in a.collect())
    assert ids_a == sorted(r["record_id"] for r in b.collect())
    counts = {r["label"]: r["count"] for r in a.groupBy("label").count().collect()}
    p = sum(1 for _, lab in rows if lab) / len(rows)
    assert counts[1] == math.floor(p * 500) and counts[0] == 500 - counts[1]
    assert len(set(ids_a)) == 500


def test_shuffle_is_permutation(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(1, 301)], "record_id long, label int")
    pos = sorted(r["position"] for r in SA.seeded_shuffle(df, 42).collect())
    assert pos == list(range(1, 301))


def test_split_sizes(spark):
    df = spark.createDataFrame([(i, 0 if i <= 60 else 1) for i in range(1, 101)],
                               "record_id long, label int")
    got = {(r["split"], r["label"]): r["count"]
           for r in SA.stratified_split(df, seed=42).groupBy("split", "label").count().collect()}
    assert got == {("train", 0): 36, ("train", 1): 24, ("validation", 0): 12,
                   ("validation", 1): 8, ("holdout", 0): 12, ("holdout", 1): 8}


def _sk_folds(labels, k=5):
    # unshuffled stratified folds: deal sorted labels round-robin, then fill blocks
    order = sorted(labels)
    alloc = {}
    for i in range(k):
        for lab in order[i::k]:
            alloc[(i, lab)] = alloc.get((i, lab), 0) + 1
    out = {}
    for lab in sorted(set(labels)):
        idx = [j for j, x in enumerate(labels) if x == lab]
        pos = 0
        for i in range(k):
            for j in idx[pos:pos + alloc.get((i, lab), 0)]:
                out[j] = i
            pos += alloc.get((i, lab), 0)
    return out


def test_folds_match_round_robin(spark):
    labels = [int(i % 3 == 0) for i in range(103)]
    df = spark.createDataFrame([(i + 1, x) for i, x in enumerate(labels)], "record_id long, label int")
    got = {r["record_id"] - 1: r["fold"] for r in SA.stratified_folds(df).collect()}
    assert got == _sk_folds(labels)


def test_zero_fill_impute_encode(spark):
    df = spark.createDataFrame([(1, "", 1.0), (2, " ", 2.0), (3, "x", None), (4, None, None)],
                               "record_id long, t string, v double")
    z = {r["record_id"]: (r["t"], r["v"]) for r in PR.zero_fill(df).collect()}
    assert z == {1: ("0", 1.0), 2: (" ", 2.0), 3: ("x", 0.0), 4: ("0", 0.0)}
    m = {r["record_id"]: r["v"] for r in PR.impute_mean(df, ["v"]).collect()}
    assert m == {1: 1.0, 2: 2.0, 3: 1.5, 4: 1.5}
    e = spark.createDataFrame([(1, "b"), (2, "0"), (3, "Z"), (4, "b")], "record_id long, t string")
    codes = {r["record_id"]: r["t"] for r in PR.label_encode(e, ["t"]).collect()}
    assert codes == {1: 2, 2: 0, 3: 1, 4: 2}


def test_prune_and_anova(spark):
    pairs = spark.createDataFrame([("a", "b", 0.9), ("a", "c", 0.7), ("b", "c", 0.9),
                                   ("a", "d", None), ("b", "d", None), ("c", "d", None)],
                                  "feature_a string, feature_b string, abs_r double")
    kept = {r["feature"]: r["kept"] for r in SE.prune_correlated(pairs, list("abcd")).collect()}
    assert kept == {"a": True, "b": False, "c": False, "d": True}
    df = spark.createDataFrame([(0, 1.0, 5.0), (0, 2.0, 5.0), (1, 4.0, 5.0), (1, 7.0, 5.0)],
                               "label int, x double, c double")
    f = {r["feature"]: r["f_score"] for r in SE.anova_f(df, ["x", "c"]).collect()}
    assert abs(f["x"] - 6.4) < 1e-12 and f["c"] is None


def test_standardize(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    stats = SE.scaling_stats(df, ["x"])
    assert sorted(r["x"] for r in SE.standardize(df, stats).collect()) == [-1.0, 1.0]


def test_auc_and_curve(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    auc = ME.roc_auc(df).first()
    assert auc["auc"] == 0.875 and auc["n_pos"] == 2 and auc["n_neg"] == 2
    pts = sorted((r["fpr"], r["tpr"]) for r in ME.roc_curve(df).collect())
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
    assert abs(area - 0.875) < 1e-12


def test_report_and_vote(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "label int, prediction int")
    rep = {r["class"]: r for r in ME.classification_report(df).collect()}
    assert rep["1"]["precision"] == 1.0 and rep["1"]["recall"] == 0.5
    assert rep["accuracy"]["f1"] == 0.75 and rep["accuracy"]["precision"] is None
    v = spark.createDataFrame([(0.25, 0.5, 0.75)], "a double, b double, c double")
    r = soft_vote(v, ["a", "b", "c"]).first()
    assert r["score"] == 0.5 and r["prediction"] == 0


def test_balanced_weights_sum(spark):
    df = spark.createDataFrame([(i, int(i < 3)) for i in range(10)], "record_id long, label int")
    w = balanced_weights(df).groupBy("label").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 5.0) < 1e-9 for r in w)


def test_grouped_auc_equals_per_group(spark):
    rows = [(g, i % 2, ((i * 37 + g * 11) % 17) / 17.0) for g in range(3) for i in range(40)]
    df = spark.createDataFrame(rows, "g int, label int, score double")
    grouped = {r["g"]: r["auc"] for r in ME.roc_auc(df, by=["g"]).collect()}
    for g in range(3):
        single = ME.roc_auc(df.where(F.col("g") == g)).first()["auc"]
        assert abs(grouped[g] - single) < 1e-12
