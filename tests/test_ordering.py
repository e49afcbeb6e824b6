"""Ranks are exact whatever other columns a row carries."""

import pytest
from pyspark.sql import functions as F

from hookline.operators.ordering import ranked, seeded_key
from hookline.operators.selection import anova_f


@pytest.mark.parametrize("partitions", [3, 8])
def test_ranks_cover_every_class_once(spark, partitions):
    rows = spark.range(100_000).select("id", (F.col("id") % 3).alias("label"), F.md5(F.col("id").cast("string")).alias("other"))
    got = ranked(rows, [seeded_key(5, "test", F.col("id"))], by=["label"], partitions=partitions)
    sizes = got.groupBy("label").agg(F.count("*").alias("n"), F.count_distinct("_rank").alias("d"),
                                     F.min("_rank").alias("lo"), F.max("_rank").alias("hi")).collect()
    assert sum(r.n for r in sizes) == 100_000
    assert all(r.n == r.d == r.hi and r.lo == 1 for r in sizes)


def test_constant_column_has_no_f_score(spark):
    rows = spark.range(1000).select((F.col("id") % 3 == 0).cast("int").alias("label"), F.lit(0.1).alias("same"),
                                    (F.col("id") % 7).alias("varies"))
    scores = {r.feature: r.f_score for r in anova_f(rows, ["same", "varies"]).collect()}
    assert scores["same"] is None and scores["varies"] >= 0
