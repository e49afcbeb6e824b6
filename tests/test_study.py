"""The study in storage, many fits at once, folds by group, calibration and shared page parts,
on the smallest tables and on made-up rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from hookline.operators import metrics as ME
from hookline.operators import sampling as SA
from hookline.operators import selection as SE
from hookline.operators.crawl import judge_urls
from hookline.operators.models import EnsembleParams
from hookline.operators.pages import latest_page_per_url
from hookline.operators.prepare import enrich, impute_mean
from hookline.plans import lists, stored_study
from hookline.schema import ATTRIBUTE_NAMES, FEATURE_NAMES
from hookline.session import scratch_path
from hookline.sources.tables import read_crawled_pages, read_robots_files, read_tls_certs, read_url_records
from hookline.streaming.progress import crawl_progress, read_progress, start_progress_stream
from hookline.streaming.scores import score_fetches, start_score_stream

FEW = EnsembleParams(trees=8, forest_depth=4, rounds=6, boost_depth=3)


@pytest.fixture(scope="module")
def planted(spark):
    """Rows whose class shows in two of five features."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        y = int(rng.random() < 0.4)
        x = [rng.gauss(1.5 * y, 1), rng.random(), float(rng.randrange(3)), rng.gauss(0, 1) * (1 + 2 * y), 7.0]
        rows.append((i, y, x, [f for f in range(3) if i % 3 != f], [i % 3]))
    return spark.createDataFrame(rows, "record_id long, label int, features array<double>, fits array<int>, held array<int>").cache()


def test_folds_keep_groups_together(spark):
    sizes = {None: 40, "": 3, "big": 120} | {f"g{i}": i % 7 + 1 for i in range(60)}
    rows = [(g, n) for g, size in sizes.items() for n in range(size)]
    folds = SA.disjoint_folds(spark.createDataFrame(rows, "host string, n int"), "host").collect()
    assert len(folds) == len(rows)
    where = defaultdict(set)
    for r in folds:
        where[r["host"]].add(r["fold"])
    assert all(len(f) == 1 for f in where.values())
    assert max(Counter(r["fold"] for r in folds).values()) <= len(rows) / 5 + 120


def test_stored_study_scores_like_the_fitted_one(spark, small):
    path = scratch_path(spark, "study-test")
    stored_study.store_fitted_study(spark, small, path, FEW)
    study = stored_study.load_study(spark, path)
    scored = stored_study.score_listed_urls(spark, small, study).cache()
    urls = read_url_records(spark, small)
    assert scored.columns == ["record_id", "label", "status", "score", "prediction"]
    assert sorted(r[0] for r in scored.select("record_id").collect()) == sorted(r[0] for r in urls.select("record_id").collect())
    assert ME.roc_auc(scored).first()["auc"] > 0.75

    # in portions, with a text that was not there in fitting
    judged = judge_urls(urls, read_robots_files(spark, small), read_crawled_pages(spark, small), read_tls_certs(spark, small))
    part = judged.where("record_id % 3 = 0").select("record_id", *FEATURE_NAMES, *ATTRIBUTE_NAMES)
    whole = {r["record_id"]: r["score"] for r in scored.collect()}
    assert all(math.isclose(whole[r["record_id"]], r["score"], rel_tol=1e-12) for r in study.score(part).collect())
    assert study.score(part.withColumn("TLD", F.lit("never seen"))).count() == part.count()

    # fetches scored as they arrive: the same as at once, and as in the list
    base = scratch_path(spark, "score-test")
    for _ in range(2):
        start_score_stream(spark, small, study, f"{base}/sink", f"{base}/state").awaitTermination()
    pages = read_crawled_pages(spark, small)
    batch = score_fetches(pages, study, urls, read_robots_files(spark, small), read_tls_certs(spark, small))
    streamed = sorted(map(tuple, spark.read.parquet(f"{base}/sink").select("fetch_id", "record_id", "prediction").collect()), key=str)
    assert streamed == sorted(map(tuple, batch.select("fetch_id", "record_id", "prediction").collect()), key=str) and streamed
    latest = latest_page_per_url(pages).select("fetch_id")
    for r in spark.read.parquet(f"{base}/sink").join(latest, "fetch_id").where("record_id is not null").collect():
        assert math.isclose(r["score"], whole[r["record_id"]], rel_tol=1e-12)


def test_progress_counts_every_fetch_once(spark, small):
    pages = read_crawled_pages(spark, small)
    base = scratch_path(spark, "progress-test")
    pages.where("fetch_id % 2 = 0").coalesce(1).write.parquet(f"{base}/source")
    for rows in (pages, None):
        start_progress_stream(spark, f"{base}/source", f"{base}/report", f"{base}/state").awaitTermination()
        if rows:
            rows.repartition(2).write.mode("append").parquet(f"{base}/source")
    got = read_progress(spark, f"{base}/report")
    assert sorted(map(str, got.collect())) == sorted(map(str, crawl_progress(pages).collect()))
    assert got.agg(F.sum("fetches")).first()[0] == pages.select("fetch_id").distinct().count()


def test_approximate_auc_of_scores_in_a_narrow_band(spark):
    rng = random.Random(1)
    rows = [(y, 0.5 + 1e-9 * rng.gauss(y, 1)) for y in (0, 1) for _ in range(4000)] + [(1, -1e6), (0, 1e6), (1, 0.5), (0, 0.5)]
    scored = spark.createDataFrame(rows, "label int, score double")
    assert abs(ME.roc_auc_approx(scored).first()["auc"] - ME.roc_auc(scored).first()["auc"]) < 0.002
    assert ME.roc_auc_approx(scored.where("score = 0.5")).first()["auc"] == 0.5


def test_constant_columns_with_gaps_stay_constant(spark):
    """The mean of equal values is that value, so that no score or scale comes from rounding."""
    df = spark.createDataFrame([(i % 2, None if i % 5 == 0 else 0.1, float(i)) for i in range(1000)], "label int, a double, b double")
    filled = impute_mean(df, ["a", "b"])
    assert [r[0] for r in filled.select("a").distinct().collect()] == [0.1]
    assert SE.anova_f(filled, ["a", "b"]).where("feature = 'a'").first()["f_score"] is None
    assert SE.scaling_stats(filled, ["a"]) == {"a": (0.1, 1.0)}


def test_second_label_is_dropped_and_census_counts_judged_urls(spark, small):
    left = spark.createDataFrame([("u", 1), (None, 0)], "URL string, label int")
    right = spark.createDataFrame([("u", 0, 5), ("u", 1, 6)], "URL string, label int, x int")
    assert sorted(map(str, enrich(left, right, "URL").select("label", "x").collect())) == ["Row(label=0, x=None)", "Row(label=1, x=5)", "Row(label=1, x=6)"]
    judged = lists.url_features(spark, small).join(read_url_records(spark, small).select("record_id", "label"), "record_id")
    expected = {r[0]: r[1] for r in judged.groupBy("label").agg(F.count("is_ip_address")).collect()}
    assert {r["label"]: r["all_urls"] for r in lists.ip_host_census(spark, small).collect()} == expected
