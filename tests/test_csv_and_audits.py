"""CSV input and audit operators over small rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from hookline.operators.metrics import column_aucs
from hookline.operators.prepare import enrich
from hookline.operators.robots import group_coverage
from hookline.schema import ATTRIBUTE_NAMES, URL_RECORDS_SCHEMA
from hookline.sources.csv_io import read_url_csv, write_csv


def test_csv_list_keeps_odd_text_and_types(spark, tmp_path):
    titles = ['a,b', 'say "hi"', "two\nlines", "cr\rlf\r\nend", " padded\t", "back\\slash", "0", "NA", "null", "", None, "na"]
    rows = spark.createDataFrame(list(enumerate(titles)), "record_id long, Title string")
    for field in URL_RECORDS_SCHEMA:
        if field.name not in rows.columns:
            value = {"string": "x", "double": 1.5e-7}.get(field.dataType.simpleString(), 3)
            rows = rows.withColumn(field.name, F.lit(value).cast(field.dataType))
    # another column order than the table's, and integers as written by a float column
    text = rows.select(*sorted(rows.columns)).withColumn("NoOfImage", F.lit("12.0")).withColumn("Bank", F.lit("N/A"))
    got = read_url_csv(spark, write_csv(spark, text, str(tmp_path / "list"), "list"))
    assert got.schema.simpleString() == URL_RECORDS_SCHEMA.simpleString()
    found = {r.record_id: r for r in got.collect()}
    missing = {"NA", "null", ""}
    assert [found[i].Title for i in range(len(titles))] == [None if t in missing else t for t in titles]
    assert {(r.NoOfImage, r.Bank, r.URLCharProb, r.label) for r in found.values()} == {(12, None, 1.5e-7, 3)}
    with pytest.raises(ValueError, match="Title"):
        read_url_csv(spark, write_csv(spark, text.drop("Title"), str(tmp_path / "short"), "short"))


def test_column_aucs(spark):
    rows = [(1, 2, 5.0, None), (1, 3, 5.0, None), (0, 1, 5.0, None), (0, 2, 5.0, 1)]
    df = spark.createDataFrame(rows, "label int, a int, b double, c int")
    assert {r.feature: (r.rows, r.auc) for r in column_aucs(df, ["a", "b", "c"]).collect()} == {
        "a": (4, 0.875), "b": (4, 0.5), "c": (1, None)}


def test_group_coverage(spark):
    files = {
        "star": (200, "User-agent: *\nDisallow: /a\nDisallow:"),
        "named": (200, "User-agent: *\nDisallow: /\n\nUser-agent: MyPhishing\nCrawl-delay: 3\nAllow: /x"),
        "delay": (200, "User-agent: *\nCrawl-delay: 3"), "other": (200, "User-agent: else\nDisallow: /"),
        "denied": (403, "User-agent: *\nDisallow: /"), "empty": (200, None)}
    robots = spark.createDataFrame([(o, s, b) for o, (s, b) in files.items()], "origin string, status int, body string"
                                   ).withColumn("fetched_at", F.lit("2026-03-02").cast("timestamp"))
    assert {r.origin: (r.applied_group, r.rules) for r in group_coverage(robots).collect()} == {
        "star": ("*", 2), "named": ("named", 1), "delay": ("*", 0), "other": ("none", 0), "denied": ("none", 0),
        "empty": ("none", 0)}


@pytest.mark.parametrize("small_left", [False, True])
def test_enrich_keeps_every_feature_row(spark, small_left):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "url string, f int")
    right = spark.createDataFrame([("a", 10), ("a", 11), (None, 12), ("z", 13)], "URL string, g int")
    got = enrich(left, right, "url", "URL", small_left)
    assert got.columns == ["url", "f", "g"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("a", 1, 10), ("a", 1, 11), ("b", 2, None), (None, 3, 12)], key=str)


def test_attributes_are_53():
    assert len(ATTRIBUTE_NAMES) == len(set(ATTRIBUTE_NAMES)) == 53
